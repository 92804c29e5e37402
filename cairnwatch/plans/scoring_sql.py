"""DuckDB SQL for rule-based scoring."""

from cairnwatch.functions.expressions_sql import (
    CLOCK,
    DAYLIGHT_REMAINING,
    RISK_CLASS,
    SUNSET,
    normalize_key,
    observed,
    parse_timestamp,
    round_half_up,
)

_WIND_CHILL = (
    "13.12e0 + 0.6215e0 * temperature - 11.37e0 * wind + 0.3965e0 * temperature * wind"
)

RECORD_FIELDS = f"""hut_name, temperature, humidity, wind_speed, wind_chill, region,
    ice_probability, hypothermia_risk, daylight_remaining, daylight_status, weather_risk_index,
    target_user, advice, location, {CLOCK} AS processed_at"""


def build_assessment_sql(events: str) -> str:
    """Build a subquery adding per-row risk columns to the ``events`` rows that have a hut name."""
    return f"""(
    WITH filled AS (
        SELECT * REPLACE (
                coalesce({observed("temperature")}, 0) AS temperature,
                coalesce({observed("humidity")}, 50) AS humidity,
                coalesce({observed("wind_speed")}, 5) AS wind_speed
            ),
            coalesce({parse_timestamp('"timestamp"')}, {CLOCK}) AS event_time,
            {RISK_CLASS} AS weather_risk_index
        FROM {events}
        WHERE hut_name IS NOT NULL
    ), measured AS (
        SELECT *, hour(event_time)::INT AS "hour", dayofyear(event_time)::INT AS day_of_year,
            {SUNSET} AS estimated_sunset,
            {DAYLIGHT_REMAINING} AS daylight_remaining,
            if(wind_speed < 0, 'NaN'::DOUBLE, pow(abs(wind_speed), 0.16e0)) AS wind,
            {round_half_up(_WIND_CHILL, 1)} AS wind_chill
        FROM filled
    )
    SELECT *,
        CASE WHEN daylight_remaining > 2 THEN 'Abundant Light'
            WHEN daylight_remaining < 0.5 THEN 'Darkness / Night'
            ELSE 'Twilight' END AS daylight_status,
        CASE WHEN temperature BETWEEN -2 AND 2 AND humidity > 80 THEN 'High'
            WHEN temperature < -2 AND humidity > 70 THEN 'Medium'
            ELSE 'No Risk' END AS ice_probability,
        CASE WHEN wind_chill < -10 THEN 'Moderate/High'
            WHEN wind_chill < 0 THEN 'Low'
            ELSE 'No Risk' END AS hypothermia_risk,
        CASE WHEN weather_risk_index = 0 AND wind_speed < 25 AND temperature > 8
                THEN 'Family and tourists'
            WHEN weather_risk_index <= 1 AND wind_speed < 50 AND temperature > -2
                THEN 'Prepared hikers'
            ELSE 'Experts / Mountaineers Only' END AS target_user,
        CASE WHEN daylight_remaining < 1.5 AND weather_risk_index >= 1
                THEN 'CRITICAL: Worsening weather & darkness imminent!'
            WHEN daylight_remaining < 1 THEN 'Urgent: Less than 1 hour of light left.'
            WHEN weather_risk_index = 2 THEN 'Danger: Extreme weather conditions.'
            ELSE 'Conditions stable for the selected target.' END AS advice
    FROM measured
)"""


def build_risk_records_sql(events: str) -> str:
    """Build a subquery that left joins each assessed event to every hut with the same name."""
    return f"""(
    SELECT hut_id, hut.region, concat_ws(',', hut.lat, hut.lon) AS location, reading.*
    FROM (
        SELECT COLUMNS(lambda name: name NOT IN ('hut_id', 'region', 'location'))
        FROM {build_assessment_sql(events)}
    ) reading
    LEFT JOIN huts hut ON {normalize_key("hut_name")} = {normalize_key("name")}
)"""


RISK_BACKFILL = f"""
SELECT event_id, hut_id, event_time::DATE AS event_date, {RECORD_FIELDS}
FROM {build_risk_records_sql("weather_events")}
"""

READING_HUT_ENRICHMENT = f"""
SELECT event_id, hut_id, hut_name, region, location FROM {build_risk_records_sql("weather_events")}
"""

DAYLIGHT_OUTLOOK = f"""
SELECT event_id, "hour", day_of_year, estimated_sunset, daylight_remaining, daylight_status
FROM {build_assessment_sql("weather_events")}
"""

COLD_EXPOSURE = f"""
SELECT event_id, temperature, humidity, wind_speed, wind_chill, ice_probability, hypothermia_risk
FROM {build_assessment_sql("weather_events")}
"""

HIKER_ADVICE = f"""
SELECT event_id, weather_risk_index, daylight_remaining, target_user, advice
FROM {build_assessment_sql("weather_events")}
"""
