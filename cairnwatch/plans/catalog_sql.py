"""DuckDB SQL for the catalog queries."""

from cairnwatch.functions.expressions_sql import (
    json_integer,
    json_number,
    json_object,
    json_text,
    strip_whitespace,
)

HUT_NODES = """(
    SELECT DISTINCT id, tags['name'] AS name, lat, lon
    FROM map_nodes
    WHERE tags['tourism'] IN ('alpine_hut', 'wilderness_hut') OR tags['shelter_type'] = 'basic_hut'
)"""

IN_BOX = "lat BETWEEN south AND north AND lon BETWEEN west AND east"

IS_MONITORED = """(
    name <> '' AND NOT regexp_matches(lower(name), 'rifugio|bivacco|malga|unknown|unnamed')
)"""

_IS_VALID = f"{strip_whitespace('name')} <> '' AND lower(name) <> 'unnamed hut' AND lat <> 0 AND lon <> 0"

_HUT_RECORD = f"""id AS hut_id, {strip_whitespace("name")} AS name, lat, lon, region,
    '2024-06-20T12:00:00Z' AS ingestion_time"""

HUT_CATALOG_BUILD = f"""
WITH answers AS (
    SELECT response_id, region, priority,
        json_extract({json_object("body")}, '$.elements[*]') AS elements
    FROM map_responses JOIN region_boxes USING (region)
    WHERE http_status = 200
), nodes AS (
    SELECT response_id, region, priority, pos,
        {json_integer("node", "id")} AS id,
        {json_text("node", "tags.name")} AS name,
        {json_number("node", "lat")} AS lat,
        {json_number("node", "lon")} AS lon
    FROM (SELECT *, unnest(elements) AS node, generate_subscripts(elements, 1) AS pos FROM answers)
), kept AS (
    FROM nodes
    WHERE id IS NOT NULL AND {_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority, response_id, pos) = 1
)
SELECT {_HUT_RECORD} FROM kept
"""

HUT_CATALOG_FROM_EXTRACT = f"""
SELECT {_HUT_RECORD}
FROM (FROM {HUT_NODES} WHERE {_IS_VALID}) JOIN region_boxes ON {IN_BOX}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority) = 1
"""

CATALOG_REFRESH_MERGE = f"""
WITH fresh AS ({HUT_CATALOG_FROM_EXTRACT}), unchanged AS (
    SELECT hut_id, name, lat, lon, region FROM huts
    INTERSECT
    SELECT hut_id, name, lat, lon, region FROM fresh
)
SELECT *, if(hut_id IN (SELECT hut_id FROM huts), 'updated', 'inserted') AS change_type
FROM fresh ANTI JOIN unchanged USING (hut_id)
UNION ALL
SELECT *, 'unchanged' FROM huts SEMI JOIN unchanged USING (hut_id)
UNION ALL
SELECT *, 'deleted' FROM huts ANTI JOIN fresh USING (hut_id)
"""

HUTS_PER_REGION = f"""
SELECT priority, region, count(hut_id) AS hut_count,
    count(*) FILTER {IS_MONITORED} AS monitored_count
FROM region_boxes LEFT JOIN huts USING (region)
GROUP BY ALL
"""
