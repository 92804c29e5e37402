"""DuckDB SQL for risk class silhouette scores (over all sample pairs) and feature drift."""

from cairnwatch.models.features_sql import FEATURE_LIST, TRAINING_FEATURE_TABLE
from cairnwatch.plans.readings_sql import NAMED_READINGS

RISK_CLASS_SILHOUETTE = f"""
WITH points AS (
    SELECT sample_id, label, features::DOUBLE[6] AS features FROM ({TRAINING_FEATURE_TABLE})
), to_groups AS (
    SELECT own.sample_id, own.label = other.label AS is_own,
        avg(pow(array_distance(own.features, other.features), 2)) AS distance
    FROM points own JOIN points other ON own.sample_id <> other.sample_id
    GROUP BY own.sample_id, own.label, other.label
), rated AS (
    SELECT label, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM points LEFT JOIN to_groups USING (sample_id)
    GROUP BY sample_id, label
)
SELECT coalesce(label, -1) AS label, count(*) AS samples,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM rated
GROUP BY ROLLUP (rated.label)
HAVING count(*) > 0
"""

FEATURE_DRIFT = f"""
WITH ranges(axis, feature, low, high) AS (
    VALUES (0, 'temperature', -15, 35), (1, 'humidity', 0, 100), (2, 'wind_speed', 0, 120),
        (3, 'precipitation', 0, 10), (4, 'weather_code', 0, 95), (5, 'hour', 0, 23)
), cells AS (
    SELECT false AS is_live, unnest(range(6)) AS axis, unnest({FEATURE_LIST}) AS value
    FROM training_samples
    UNION ALL
    SELECT true, unnest(range(6)), unnest({FEATURE_LIST})
    FROM (SELECT *, hour(event_time) AS "hour" FROM {NAMED_READINGS})
), binned AS (
    SELECT is_live, feature,
        greatest(-1, least(10, floor(10 * (value - low) / (high - low)))) AS bin
    FROM cells JOIN ranges USING (axis)
    WHERE NOT isnan(value)
), counts AS (
    SELECT feature, grid.bin::INT AS bin,
        count(*) FILTER (NOT is_live) AS training_count, count(*) FILTER (is_live) AS live_count
    FROM (SELECT feature, unnest(range(-1, 11)) AS bin FROM ranges) grid
    LEFT JOIN binned USING (feature, bin)
    GROUP BY 1, 2
)
SELECT *,
    training_count / nullif(sum(training_count) OVER (PARTITION BY feature), 0) AS training_share,
    live_count / nullif(sum(live_count) OVER (PARTITION BY feature), 0) AS live_share
FROM counts
"""
