"""DuckDB SQL for decoding messages and lines."""

from cairnwatch.functions.expressions_sql import (
    json_integer,
    json_number,
    json_object,
    json_text,
    parse_timestamp,
)

DOCUMENTS = f"""(
    SELECT *, {json_object("text")} AS document
    FROM (SELECT *, try(decode(value)) AS text FROM messages)
)"""

LINE_DOCUMENTS = f"(SELECT *, {json_object('line')} AS document FROM tailed_lines)"

_HUT_FIELDS = f"""
    {json_integer("document", "hut_id")} AS hut_id,
    {json_text("document", "name")} AS name,
    {json_number("document", "lat")} AS lat,
    {json_number("document", "lon")} AS lon,
    {json_text("document", "region")} AS region,
    {json_text("document", "ingestion_time")} AS ingestion_time"""

HUT_RECORDS = f"""(
    SELECT message_id, broker_time, {_HUT_FIELDS}
    FROM {DOCUMENTS}
    WHERE topic = 'rifugi' AND hut_id IS NOT NULL
)"""

WEATHER_MESSAGES = f"""(
    SELECT message_id,
        coalesce({json_text("document", "hut_name")}, {json_text("document", "station_name")})
            AS hut_name,
        {json_text("document", "timestamp")} AS "timestamp",
        {json_text("document", "region")} AS region,
        {json_number("document", "temperature")} AS temperature,
        {json_number("document", "humidity")} AS humidity,
        {json_number("document", "wind_speed")} AS wind_speed,
        {json_number("document", "precipitation")} AS precipitation,
        trunc({json_number("document", "weather_code")})::INT AS weather_code,
        {json_number("document", "cloud_cover")} AS cloud_cover,
        {json_number("document", "location.lat")} AS lat,
        {json_number("document", "location.lon")} AS lon,
        broker_time, value, document
    FROM {DOCUMENTS}
    WHERE topic = 'meteo'
)"""

DECODED_READINGS = f"""
SELECT * EXCLUDE (broker_time, value, document) FROM {WEATHER_MESSAGES} WHERE hut_name IS NOT NULL
"""

MESSAGE_QUARANTINE = f"""
SELECT message_id,
    CASE WHEN document IS NULL THEN 'malformed'
        WHEN hut_name IS NULL THEN 'no_name'
        WHEN {parse_timestamp('"timestamp"')} IS NULL THEN 'bad_time'
        WHEN temperature + humidity + wind_speed IS NULL THEN 'missing_measure'
    END AS problem,
    problem IN ('malformed', 'no_name') AS dropped,
    octet_length(value)::INT AS value_bytes
FROM {WEATHER_MESSAGES}
WHERE problem IS NOT NULL
"""

CATALOG_FILE_LOAD = f"""
SELECT line_id, {_HUT_FIELDS}
FROM {LINE_DOCUMENTS}
WHERE file_name = 'huts.json' AND hut_id IS NOT NULL
"""
