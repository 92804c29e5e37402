"""DuckDB SQL for the neighbour queries. Computes all pairwise distances, so use on test data only."""

from cairnwatch.functions.expressions_sql import distance_km
from cairnwatch.plans.readings_sql import IS_LATEST_READING, NAMED_HUTS, TIMED_READINGS

NEAREST_SAFER_HUT = f"""
WITH status AS (
    SELECT hut_id, lat, lon, risk_class
    FROM {NAMED_HUTS} JOIN (FROM {TIMED_READINGS} QUALIFY {IS_LATEST_READING}) USING (name_key)
)
SELECT own.hut_id, own.risk_class, safer.hut_id AS safer_hut_id, safer.risk_class AS safer_class,
    {distance_km("own", "safer")} AS distance_km
FROM status own
LEFT JOIN status safer ON safer.risk_class < own.risk_class AND {distance_km("own", "safer")} <= 10
WHERE own.risk_class > 0
QUALIFY row_number() OVER (PARTITION BY own.hut_id ORDER BY distance_km, safer.hut_id) = 1
"""

UNMONITORED_HUT_ESTIMATES = f"""
WITH latest AS (
    FROM {TIMED_READINGS}
    WHERE NOT isnan(temperature) AND NOT isnan(wind_speed)
    QUALIFY {IS_LATEST_READING}
), sources AS (
    SELECT hut_id, lat, lon, temperature, wind_speed FROM {NAMED_HUTS} JOIN latest USING (name_key)
), nearest AS (
    SELECT own.hut_id, temperature, wind_speed, {distance_km("own", "source")} AS km
    FROM huts own LEFT JOIN sources source ON {distance_km("own", "source")} <= 10
    WHERE own.hut_id NOT IN (SELECT hut_id FROM sources)
    QUALIFY row_number() OVER (PARTITION BY own.hut_id ORDER BY km, source.hut_id) <= 3
)
SELECT hut_id, count(km)::INT AS source_count, min(km) AS nearest_km,
    sum(weight * temperature) / sum(weight) AS temperature,
    sum(weight * wind_speed) / sum(weight) AS wind_speed
FROM (SELECT *, 1 / pow(greatest(km, 0.1), 2) AS weight FROM nearest)
GROUP BY hut_id
"""
