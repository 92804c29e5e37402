"""DuckDB SQL for weather collection."""

from cairnwatch.functions.expressions_sql import json_number, to_utc
from cairnwatch.plans.catalog_sql import IS_MONITORED

DISTINCT_RESPONSES = """(
    SELECT cycle_id, batch_id, fetched_at, http_status,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document]
            WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS entries
    FROM (
        SELECT DISTINCT *, if(http_status = 200, try_cast(body AS JSON), NULL) AS document
        FROM weather_responses
    )
)"""

PAIRED_ENTRIES = f"""(
    SELECT *, entries[pos + 1] AS entry
    FROM {DISTINCT_RESPONSES} JOIN polled_huts USING (batch_id) JOIN huts USING (hut_id)
    WHERE pos < len(entries)
)"""

HAS_READING = "coalesce(len(json_keys(entry, '$.current')) > 0, false)"

WEATHER_REQUEST_PLAN = f"""
SELECT place // 25 AS batch_id, count(*)::INT AS hut_count,
    list(hut_id ORDER BY place) AS hut_ids,
    string_agg(lat::VARCHAR, ',' ORDER BY place) AS latitudes,
    string_agg(lon::VARCHAR, ',' ORDER BY place) AS longitudes
FROM (
    SELECT *, row_number() OVER (ORDER BY priority NULLS LAST, hut_id) - 1 AS place
    FROM huts LEFT JOIN region_boxes USING (region)
    WHERE {IS_MONITORED}
)
GROUP BY 1
"""

WEATHER_EVENT_COLLECTION = f"""
SELECT cycle_id, hut_id,
    strftime({to_utc("fetched_at")}, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS "timestamp",
    name AS hut_name,
    coalesce(region, 'Unknown') AS region,
    {json_number("entry", "current.temperature_2m")} AS temperature,
    {json_number("entry", "current.relative_humidity_2m")} AS humidity,
    {json_number("entry", "current.wind_speed_10m")} AS wind_speed,
    {json_number("entry", "current.precipitation")} AS precipitation,
    trunc({json_number("entry", "current.weather_code")})::INT AS weather_code,
    {json_number("entry", "current.cloud_cover")} AS cloud_cover,
    struct_pack(lat, lon) AS location
FROM {PAIRED_ENTRIES}
WHERE {HAS_READING}
"""
