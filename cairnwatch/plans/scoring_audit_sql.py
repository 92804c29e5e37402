"""DuckDB SQL for the scoring audits."""

from cairnwatch.functions.expressions_sql import DAYLIGHT_REMAINING, SUNSET
from cairnwatch.plans.readings_sql import TIMED_READINGS
from cairnwatch.plans.scoring_sql import build_assessment_sql

DAYLIGHT_ERROR_REPORT = f"""
WITH sky AS (
    SELECT region, event_time, 2 * pi() * (dayofyear(event_time) - 1) / 365 AS g,
        0.006918 - 0.399912 * cos(g) + 0.070257 * sin(g) - 0.006758 * cos(2 * g)
            + 0.000907 * sin(2 * g) - 0.002697 * cos(3 * g) + 0.00148 * sin(3 * g) AS declination,
        12 - location.lon / 15 - 12 / pi() * (0.000075 + 0.001868 * cos(g) - 0.032077 * sin(g)
            - 0.014615 * cos(2 * g) - 0.040849 * sin(2 * g)) AS noon,
        cos(radians(90.833)) / cos(radians(location.lat)) / cos(declination)
            - tan(radians(location.lat)) * tan(declination) AS cosine,
        12 / pi() * acos(greatest(-1, least(1, cosine))) AS half_day,
        fmod(epoch(event_time) / 3600 - noon + 12, 24) - 12 AS since_noon,
        {DAYLIGHT_REMAINING} >= 0.5 AS promised
    FROM {TIMED_READINGS}
    WHERE isfinite(location.lat) AND isfinite(location.lon)
)
SELECT coalesce(region, 'Unknown') AS region, strftime(event_time, '%Y-%m') AS "month",
    count(*) AS readings,
    count(*) FILTER (promised AND since_noon < -half_day) AS lit_before_sunrise,
    count(*) FILTER (promised AND since_noon > half_day) AS lit_after_sunset,
    avg({SUNSET} - noon - half_day) AS mean_sunset_error
FROM sky
GROUP BY 1, 2
"""

_AS_FROM_STATIONS = """(
    SELECT * REPLACE (NULL::DOUBLE AS precipitation, NULL::INT AS weather_code) FROM weather_events
)"""

STATION_BLIND_SPOTS = f"""
SELECT coalesce(actual.region, 'Unknown') AS region,
    strftime(actual.event_time, '%Y-%m') AS "month",
    count(*) AS readings,
    count(*) FILTER (weather_risk_index < risk_class) AS understated,
    count(*) FILTER (risk_class = 2) AS dangerous,
    count(*) FILTER (risk_class = 2 AND weather_risk_index < 2) AS danger_missed,
    count(*) FILTER (risk_class = 2 AND target_user LIKE 'Family%') AS families_in_danger
FROM {TIMED_READINGS} actual JOIN {build_assessment_sql(_AS_FROM_STATIONS)} USING (event_id)
GROUP BY 1, 2
"""

_CLEANED_EVENTS = """(
    SELECT * REPLACE (
        if(temperature BETWEEN -60 AND 50, temperature, NULL) AS temperature,
        if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
        if(wind_speed BETWEEN 0 AND 400, wind_speed, NULL) AS wind_speed
    )
    FROM weather_events
)"""

IMPLAUSIBLE_VALUE_IMPACT = f"""
SELECT coalesce(given.region, 'Unknown') AS region, count(*) AS readings,
    count(*) FILTER (
        given.temperature <> mended.temperature
        OR given.humidity <> mended.humidity
        OR given.wind_speed <> mended.wind_speed
    ) AS implausible,
    count(*) FILTER (given.weather_risk_index <> mended.weather_risk_index) AS class_changed,
    count(*) FILTER (given.ice_probability <> mended.ice_probability) AS ice_changed,
    count(*) FILTER (given.hypothermia_risk <> mended.hypothermia_risk) AS hypothermia_changed
FROM {build_assessment_sql("weather_events")} given JOIN {build_assessment_sql(_CLEANED_EVENTS)} mended USING (event_id)
GROUP BY 1
"""
