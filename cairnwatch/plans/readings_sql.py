"""DuckDB SQL fragments shared by the queries on readings."""

from cairnwatch.functions.expressions_sql import (
    RISK_CLASS,
    normalize_key,
    parse_timestamp,
    to_utc,
)

NAMED_READINGS = f"""(
    SELECT * REPLACE ({to_utc("received_at")} AS received_at),
        {normalize_key("hut_name")} AS name_key,
        {parse_timestamp('"timestamp"')} AS event_time,
        {RISK_CLASS} AS risk_class
    FROM weather_events
    WHERE hut_name IS NOT NULL
)"""

TIMED_READINGS = f"(FROM {NAMED_READINGS} WHERE event_time IS NOT NULL)"

NAMED_HUTS = (
    f"(SELECT *, {normalize_key('name')} AS name_key FROM huts WHERE name IS NOT NULL)"
)

IS_LATEST_READING = "row_number() OVER (PARTITION BY name_key ORDER BY event_time DESC, event_id DESC) = 1"
