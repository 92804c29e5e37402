"""DuckDB SQL for the final contents of the windowed tables."""

from cairnwatch.functions.expressions_sql import observed
from cairnwatch.plans.readings_sql import NAMED_HUTS, TIMED_READINGS

IS_LATE = "(received_at > event_time + INTERVAL 2 HOURS)"

STREAM_REGION_HOURLY_RISK = f"""
SELECT coalesce(hut.region, 'Unknown') AS region, date_trunc('hour', event_time) AS window_start,
    count(*) FILTER (NOT {IS_LATE}) AS records,
    count(*) FILTER (NOT {IS_LATE} AND risk_class = 2) AS danger_records,
    max(risk_class) FILTER (NOT {IS_LATE}) AS worst_class,
    count(*) FILTER {IS_LATE} AS late_records
FROM {TIMED_READINGS} LEFT JOIN {NAMED_HUTS} hut USING (name_key)
GROUP BY 1, 2
"""

STREAM_SLIDING_STORM_WATCH = f"""
SELECT name_key, date_trunc('hour', event_time) - to_hours(hours_back) AS window_start,
    count(*) AS readings, count(*) FILTER (risk_class = 2) AS danger_readings,
    max({observed("wind_speed")}) AS max_wind_speed
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM {TIMED_READINGS})
GROUP BY 1, 2
HAVING danger_readings > 0
"""

STREAM_REPORTING_SESSIONS = f"""
WITH marked AS (
    SELECT name_key, event_time, event_id,
        event_time > lag(event_time) OVER (PARTITION BY name_key ORDER BY event_time, event_id)
            + INTERVAL 60 MINUTES AS after_gap
    FROM {TIMED_READINGS}
), numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY name_key ORDER BY event_time, event_id)
            AS number
    FROM marked
)
SELECT name_key, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS readings
FROM numbered
GROUP BY name_key, number
"""
