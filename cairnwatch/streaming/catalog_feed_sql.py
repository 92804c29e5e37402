"""DuckDB SQL for the hut records sent to the catalog topic, excluding the raw message payload."""

from cairnwatch.plans.catalog_sql import HUT_CATALOG_BUILD, HUT_CATALOG_FROM_EXTRACT

SHIPPED_CATALOGS = f"""
WITH built AS (
    SELECT * REPLACE ('2024-06-18T12:00:00Z' AS ingestion_time) FROM ({HUT_CATALOG_BUILD})
), versions AS (
    SELECT 1 AS catalog_version, * FROM built
    UNION ALL
    SELECT 2, hut_id, name, lat, lon, region, coalesce(built.ingestion_time, fresh.ingestion_time)
    FROM ({HUT_CATALOG_FROM_EXTRACT}) AS fresh
    LEFT JOIN built USING (hut_id, name, lat, lon, region)
)
SELECT catalog_version, hut_id, 'rifugi' AS topic, ingestion_time::TIMESTAMPTZ AS record_time,
    name, lat, lon, region, ingestion_time
FROM versions
WHERE strlen(to_json(struct_pack(hut_id, name, lat, lon, region, ingestion_time))) <= 32768
"""
