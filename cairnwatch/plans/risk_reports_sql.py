"""DuckDB SQL for the risk reports."""

from cairnwatch.functions.expressions_sql import normalize_key
from cairnwatch.plans.readings_sql import NAMED_HUTS, TIMED_READINGS
from cairnwatch.plans.scoring_sql import build_assessment_sql

REGION_MONTH_RISK_ROLLUP = f"""
SELECT ['region_month', 'region', 'month', 'all'][grouping(place, period) + 1] AS "level",
    coalesce(place, 'ALL') AS region, coalesce(period, 'ALL') AS "month", count(*) AS readings,
    count(*) FILTER (risk_class = 0) AS class_0,
    count(*) FILTER (risk_class = 1) AS class_1,
    count(*) FILTER (risk_class = 2) AS class_2,
    count(DISTINCT name_key) AS hut_count,
    class_2 / readings AS danger_share
FROM (
    SELECT coalesce(region, 'Unknown') AS place, strftime(event_time, '%Y-%m') AS period,
        name_key, risk_class
    FROM {TIMED_READINGS}
)
GROUP BY CUBE (place, period)
HAVING count(*) > 0
"""

MOST_DANGEROUS_HUTS = f"""
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY danger_hours DESC, hut_id))::INT
        AS danger_rank,
    hut_id, name, danger_hours, observed_hours
FROM (
    SELECT coalesce(hut.region, 'Unknown') AS region, hut_id, name,
        count(DISTINCT date_trunc('hour', event_time)) FILTER (risk_class = 2) AS danger_hours,
        count(DISTINCT date_trunc('hour', event_time)) AS observed_hours
    FROM {NAMED_HUTS} hut JOIN {TIMED_READINGS} USING (name_key)
    GROUP BY 1, 2, 3
)
WHERE danger_hours > 0
QUALIFY danger_rank <= 10
"""

ADVICE_MIX_BY_HOUR = f"""
SELECT coalesce(region, 'Unknown') AS region, "hour", count(*) AS readings,
    count(*) FILTER (advice LIKE 'CRITICAL%') AS critical,
    count(*) FILTER (advice LIKE 'Urgent%') AS urgent,
    count(*) FILTER (advice LIKE 'Danger%') AS danger,
    count(*) FILTER (advice LIKE 'Conditions%') AS stable,
    count(*) FILTER (target_user LIKE 'Family%') AS families,
    count(*) FILTER (target_user LIKE 'Prepared%') AS hikers,
    count(*) FILTER (target_user LIKE 'Experts%') AS experts
FROM {build_assessment_sql("weather_events")}
GROUP BY 1, 2
"""

COLD_HAZARD_BY_ELEVATION = rf"""
WITH elevations AS (
    SELECT DISTINCT id AS hut_id, try_cast(replace(tags['ele'], ' m', '') AS DOUBLE) AS metres
    FROM map_nodes
    WHERE regexp_full_match(tags['ele'], '\d{{1,4}}(\.\d+)?( m)?')
)
SELECT coalesce(floor(metres / 500) * 500, -1)::INT AS band_start,
    count(DISTINCT hut_id) AS hut_count, count(*) AS records,
    count(*) FILTER (ice_probability <> 'No Risk') AS ice_records,
    count(*) FILTER (hypothermia_risk = 'Moderate/High') AS hypothermia_records
FROM {build_assessment_sql("weather_events")}
JOIN huts ON {normalize_key("hut_name")} = {normalize_key("name")}
LEFT JOIN elevations USING (hut_id)
GROUP BY 1
"""

RISK_MAP_GRID = f"""
SELECT event_time::DATE AS event_date,
    floor(location.lat * 4) / 4 AS cell_south, floor(location.lon * 4) / 4 AS cell_west,
    count(*) AS readings, count(DISTINCT name_key) AS hut_count, max(risk_class) AS worst_class,
    count(*) FILTER (risk_class = 2) / count(*) AS danger_share
FROM {TIMED_READINGS}
WHERE isfinite(location.lat) AND isfinite(location.lon)
GROUP BY 1, 2, 3
"""
