"""DuckDB SQL for the feed quality reports."""

from cairnwatch.functions.expressions_sql import CLOCK, observed, round_half_up
from cairnwatch.plans.catalog_sql import IS_MONITORED
from cairnwatch.plans.readings_sql import NAMED_HUTS, NAMED_READINGS, TIMED_READINGS

_CORE_MEASURES = ", ".join(map(observed, ("temperature", "humidity", "wind_speed")))

SILENT_HUTS = f"""
SELECT hut_id, name, hut.region, max(event_time) AS last_time, count(event_id) AS readings
FROM {NAMED_HUTS} hut LEFT JOIN {TIMED_READINGS} USING (name_key)
WHERE {IS_MONITORED}
GROUP BY ALL
HAVING last_time IS NULL OR last_time < {CLOCK} - INTERVAL 2 HOURS
"""

DEFAULT_FILL_REPORT = f"""
SELECT region, measure, count(*) AS readings, count(*) - count(value) AS missing_count,
    avg(value) AS observed_mean, avg(coalesce(value, fallback)) AS filled_mean
FROM (
    SELECT coalesce(region, 'Unknown') AS region,
        unnest(['temperature', 'humidity', 'wind_speed', 'precipitation']) AS measure,
        unnest([{_CORE_MEASURES}, {observed("precipitation")}]) AS value,
        unnest([0, 50, 5, 0]) AS fallback
    FROM {NAMED_READINGS}
)
GROUP BY ALL
"""

READINGS_CARRIED_FORWARD = f"""
WITH measures AS (
    SELECT event_id, name_key, event_time,
        unnest(['temperature', 'humidity', 'wind_speed']) AS measure,
        unnest([{_CORE_MEASURES}]) AS own,
        unnest([0, 50, 5]) AS fallback
    FROM {TIMED_READINGS}
), remembered AS (
    SELECT *,
        CASE WHEN max(event_time) FILTER (own IS NOT NULL) OVER so_far
                >= event_time - INTERVAL 2 HOURS
            THEN last_value(own IGNORE NULLS) OVER so_far END AS recent
    FROM measures
    WINDOW so_far AS (PARTITION BY name_key, measure ORDER BY event_time, event_id)
)
SELECT event_id,
    max(coalesce(recent, fallback)) FILTER (measure = 'temperature') AS temperature,
    max(coalesce(recent, fallback)) FILTER (measure = 'humidity') AS humidity,
    max(coalesce(recent, fallback)) FILTER (measure = 'wind_speed') AS wind_speed,
    (count(recent) - count(own))::INT AS carried,
    (3 - count(recent))::INT AS defaulted
FROM remembered
GROUP BY event_id
"""

TEMPERATURE_OUTLIERS = f"""
SELECT *, {round_half_up("temperature - day_median", 2)} AS deviation
FROM (
    SELECT event_id, name_key, temperature,
        median(temperature) OVER (PARTITION BY name_key, event_time::DATE) AS day_median
    FROM {TIMED_READINGS}
    WHERE NOT isnan(temperature)
)
WHERE abs(deviation) > 20
"""

DELIVERY_LAG_REPORT = f"""
SELECT received_at::DATE AS received_date, count(*) AS readings,
    count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 60) AS over_minute,
    count(*) FILTER (lag > 3600) AS over_hour,
    max(lag) AS max_lag_seconds,
    count(*) FILTER (newest_before > event_time) AS out_of_order
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag,
        max(event_time) OVER (
            PARTITION BY name_key ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM {TIMED_READINGS}
)
GROUP BY 1
"""

CONFLICTING_READINGS = f"""
SELECT name_key, event_time, count(*) AS readings,
    count(DISTINCT [
        {_CORE_MEASURES}, {observed("precipitation")}, weather_code, {observed("cloud_cover")}
    ]) AS versions,
    min(risk_class) AS lowest_class, max(risk_class) AS highest_class
FROM {TIMED_READINGS}
GROUP BY 1, 2
HAVING versions > 1
"""
