"""DuckDB SQL for the deduplicated readings."""

from cairnwatch.functions.expressions_sql import observed

STREAM_DEDUPLICATED_READINGS = f"""
SELECT DISTINCT "timestamp", hut_name, region,
    {observed("temperature")} AS temperature,
    {observed("humidity")} AS humidity,
    {observed("wind_speed")} AS wind_speed,
    {observed("precipitation")} AS precipitation,
    weather_code,
    {observed("cloud_cover")} AS cloud_cover,
    {observed("location.lat")} AS lat,
    {observed("location.lon")} AS lon
FROM weather_events
WHERE hut_name IS NOT NULL
"""
