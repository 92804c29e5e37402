"""DuckDB SQL for matching readings to huts."""

from cairnwatch.functions.expressions_sql import distance_km, normalize_key, observed
from cairnwatch.plans.messages_sql import HUT_RECORDS, WEATHER_MESSAGES
from cairnwatch.plans.readings_sql import NAMED_HUTS, NAMED_READINGS

READING_HUT_RESOLUTION = f"""
SELECT event_id, count(hut_id)::INT AS candidates,
    CASE WHEN count(km) > 0 THEN first(hut_id ORDER BY km NULLS LAST, hut_id)
        WHEN candidates = 1 THEN min(hut_id) END AS hut_id,
    min(km) AS distance_km
FROM (
    SELECT event_id, hut_id, {observed(distance_km("location", "hut"))} AS km
    FROM {NAMED_READINGS} LEFT JOIN {NAMED_HUTS} hut USING (name_key)
)
GROUP BY event_id
"""

READINGS_WITH_CATALOG_AS_OF = f"""
SELECT reading.message_id, entry.message_id AS catalog_message_id, hut_id, entry.region,
    entry.lat, entry.lon
FROM {WEATHER_MESSAGES} reading
LEFT JOIN {HUT_RECORDS} entry
    ON {normalize_key("hut_name")} = {normalize_key("name")} AND entry.broker_time <= reading.broker_time
WHERE hut_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading.message_id ORDER BY entry.broker_time DESC, entry.message_id DESC
) = 1
"""

NAMESAKE_FANOUT = f"""
WITH shared AS (
    SELECT name_key, count(*) AS hut_count, list(hut_id ORDER BY hut_id) AS hut_ids,
        count(DISTINCT region) AS region_count
    FROM {NAMED_HUTS}
    GROUP BY name_key
    HAVING count(*) > 1
)
SELECT shared.*, count(event_id) AS readings, count(event_id) * (hut_count - 1) AS extra_records
FROM shared LEFT JOIN {NAMED_READINGS} USING (name_key)
GROUP BY shared.name_key, hut_count, hut_ids, region_count
"""
