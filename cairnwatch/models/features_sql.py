"""DuckDB SQL for training table generation and feature scaling."""

from cairnwatch.functions.expressions_sql import RISK_CLASS

FEATURE_LIST = (
    '[temperature, humidity, wind_speed, precipitation, weather_code, "hour"]'
)


def _uniform(seed: int) -> str:
    return f"(('0x' || md5('{seed}:' || sample_id)[:8])::BIGINT / 4294967296)"


TRAINING_TABLE_SYNTHESIS = f"""
SELECT *, {RISK_CLASS} AS label
FROM (
    SELECT sample_id,
        50 * {_uniform(42)} - 15 AS temperature,
        100 * {_uniform(43)} AS humidity,
        120 * {_uniform(44)} AS wind_speed,
        10 * {_uniform(45)} AS precipitation,
        floor(95 * {_uniform(46)})::INT AS weather_code,
        floor(23 * {_uniform(47)})::INT AS "hour"
    FROM training_samples
)
"""

TRAINING_FEATURE_TABLE = f"""
WITH cells AS (
    SELECT sample_id, {_uniform(123)} >= 0.8 AS is_test, label,
        unnest(range(6)) AS axis, unnest({FEATURE_LIST}) AS value
    FROM training_samples
    WHERE label IN (0, 1, 2)
        AND NOT isnan(temperature + humidity + wind_speed + precipitation + weather_code + "hour")
), scaling AS (
    SELECT axis, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM cells
    WHERE NOT is_test
    GROUP BY axis
)
SELECT sample_id, is_test, label,
    list(if(deviation > 0, (value - mean) / deviation, 0) ORDER BY axis) AS features
FROM cells LEFT JOIN scaling USING (axis)
GROUP BY ALL
"""
