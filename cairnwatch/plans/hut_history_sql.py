"""DuckDB SQL for the hut history queries."""

from cairnwatch.functions.expressions_sql import DAYLIGHT_REMAINING, observed
from cairnwatch.plans.readings_sql import TIMED_READINGS

HUT_DAILY_WEATHER = f"""
SELECT name_key, event_time::DATE AS event_date, count(*) AS readings,
    min({observed("temperature")}) AS min_temperature,
    avg({observed("temperature")}) AS mean_temperature,
    max({observed("temperature")}) AS max_temperature,
    max({observed("wind_speed")}) AS max_wind_speed,
    first(weather_code ORDER BY frequency DESC, weather_code DESC) AS prevailing_code,
    max(risk_class) AS worst_class
FROM (
    SELECT *,
        count(weather_code) OVER (PARTITION BY name_key, event_time::DATE, weather_code)
            AS frequency
    FROM {TIMED_READINGS}
)
GROUP BY 1, 2
"""

DANGER_EPISODES = f"""
WITH marked AS (
    SELECT *,
        lag(risk_class) OVER in_order = 2
            AND lag(event_time) OVER in_order >= event_time - INTERVAL 60 MINUTES AS continues
    FROM {TIMED_READINGS}
    WINDOW in_order AS (PARTITION BY name_key ORDER BY event_time, event_id)
), numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE)
            OVER (PARTITION BY name_key ORDER BY event_time, event_id) AS episode
    FROM marked
    WHERE risk_class = 2
)
SELECT name_key, first(event_id ORDER BY event_time, event_id) AS first_event_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
    max({observed("wind_speed")}) AS peak_wind_speed
FROM numbered
GROUP BY name_key, episode
"""

RISK_TRANSITIONS = f"""
WITH kept AS (
    FROM {TIMED_READINGS} QUALIFY event_id = max(event_id) OVER (PARTITION BY name_key, event_time)
), steps AS (
    SELECT strftime(event_time, '%Y-%m') AS "month", risk_class AS from_class,
        lead(risk_class) OVER in_order AS to_class
    FROM kept
    WINDOW in_order AS (PARTITION BY name_key ORDER BY event_time)
    QUALIFY lead(event_time) OVER in_order <= event_time + INTERVAL 60 MINUTES
)
SELECT "month", from_class, to_class, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY "month", from_class) AS probability
FROM steps
GROUP BY 1, 2, 3
"""

TRAILING_WEATHER_TREND = f"""
SELECT event_id, count(*) OVER span AS readings,
    max({observed("wind_speed")}) OVER span AS max_wind_speed,
    avg({observed("humidity")}) OVER span AS mean_humidity,
    max({observed("temperature")}) OVER span - {observed("temperature")} AS temperature_drop
FROM {TIMED_READINGS}
WINDOW span AS (
    PARTITION BY name_key ORDER BY event_time
    RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND CURRENT ROW
)
"""

SAFE_HIKING_WINDOWS = f"""
WITH good AS (
    SELECT name_key, event_time::DATE AS event_date, hour(event_time)::INT AS clock_hour
    FROM {TIMED_READINGS}
    GROUP BY 1, 2, 3
    HAVING max(risk_class) = 0 AND min({DAYLIGHT_REMAINING}) > 2
), runs AS (
    SELECT *,
        clock_hour - row_number() OVER (PARTITION BY name_key, event_date ORDER BY clock_hour)
            AS run
    FROM good
)
SELECT name_key, event_date, min(clock_hour) AS start_hour, max(clock_hour) AS end_hour,
    (sum(count(*)) OVER (PARTITION BY name_key, event_date))::INT AS good_hours
FROM runs
GROUP BY name_key, event_date, run
QUALIFY row_number() OVER (PARTITION BY name_key, event_date ORDER BY count(*) DESC, run) = 1
"""
