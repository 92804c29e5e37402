"""DuckDB SQL for the collection audits."""

from cairnwatch.functions.expressions_sql import json_number
from cairnwatch.plans.catalog_sql import IS_MONITORED
from cairnwatch.plans.collection_sql import (
    DISTINCT_RESPONSES,
    HAS_READING,
    PAIRED_ENTRIES,
)

_BATCHES = f"""(
    SELECT cycle_id, batch_id, answer.http_status, count(hut_id) AS batch_events
    FROM {DISTINCT_RESPONSES} answer
    LEFT JOIN (FROM {PAIRED_ENTRIES} WHERE {HAS_READING}) USING (cycle_id, batch_id)
    GROUP BY ALL
)"""

CYCLE_COVERAGE = f"""
SELECT *, event_count / nullif(polled_count, 0) AS coverage
FROM (
    SELECT cycle_id, count(*) AS batches,
        count(*) FILTER (http_status = 429) AS rate_limited_batches,
        sum(batch_events)::BIGINT AS event_count,
        (SELECT count(*) FROM polled_huts) AS polled_count
    FROM {_BATCHES}
    GROUP BY cycle_id
)
"""

CYCLE_PROGRESS = f"""
SELECT cycle_id, batch_id, batch_events,
    (sum(batch_events) OVER (PARTITION BY cycle_id ORDER BY batch_id))::BIGINT AS running_events
FROM {_BATCHES}
"""

MISSED_POLLS = f"""
WITH expected AS (
    SELECT *, unnest((SELECT list(DISTINCT cycle_id) FROM weather_responses)) AS cycle_id
    FROM polled_huts
), polls AS (
    SELECT *, entries[pos + 1] AS entry FROM expected LEFT JOIN {DISTINCT_RESPONSES} USING (cycle_id, batch_id)
), verdicts AS (
    SELECT cycle_id, hut_id, batch_id,
        CASE WHEN fetched_at IS NULL THEN 'not_requested'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN entries IS NULL THEN 'failed'
            WHEN pos >= len(entries) THEN 'short_answer'
            WHEN NOT {HAS_READING} THEN 'empty_reading'
            WHEN hut_id NOT IN (SELECT hut_id FROM huts) THEN 'not_in_catalog'
        END AS reason
    FROM polls
)
FROM verdicts WHERE reason IS NOT NULL
"""

RETRY_REQUEST_PLAN = f"""
SELECT cycle_id, place // 25 AS batch_id, count(*)::INT AS hut_count,
    list(hut_id ORDER BY place) AS hut_ids,
    string_agg(lat::VARCHAR, ',' ORDER BY place) AS latitudes,
    string_agg(lon::VARCHAR, ',' ORDER BY place) AS longitudes
FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY hut_id) - 1 AS place
    FROM ({MISSED_POLLS}) JOIN huts USING (hut_id)
)
GROUP BY 1, 2
"""

POLLING_LIST_DRIFT = f"""
SELECT hut_id, name, batch_id, pos, 'not_monitored' AS problem
FROM polled_huts JOIN huts USING (hut_id)
WHERE {IS_MONITORED} IS NOT TRUE
UNION ALL
SELECT hut_id, NULL, batch_id, pos, 'not_in_catalog' FROM polled_huts ANTI JOIN huts USING (hut_id)
UNION ALL
SELECT hut_id, name, NULL, NULL, 'not_polled'
FROM huts ANTI JOIN polled_huts USING (hut_id)
WHERE {IS_MONITORED}
"""

MISPAIRED_READINGS = f"""
SELECT cycle_id, hut_id, batch_id, pos,
    {json_number("entry", "latitude")} - lat AS lat_offset,
    {json_number("entry", "longitude")} - lon AS lon_offset
FROM {PAIRED_ENTRIES}
WHERE NOT isnan(lat_offset + lon_offset) AND (abs(lat_offset) > 0.05 OR abs(lon_offset) > 0.05)
"""
