"""DuckDB SQL equivalents of the column expressions, used by the ``*_sql`` modules.

Timestamps are naive UTC values, so results do not depend on DuckDB's session time zone.
"""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def normalize_key(name: str) -> str:
    return f"lower(trim({name}, ' '))"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def observed(measure: str) -> str:
    return f"if(isnan({measure}), NULL, {measure})"


def round_half_up(number: str, scale: int) -> str:
    """Build SQL that rounds a number's shortest decimal representation half away from zero."""
    decimal_expr = f"try_cast(({number})::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({decimal_expr}, {scale})::DOUBLE, {number})"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp(text: str) -> str:
    text_with_tz = rf"""CASE
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}(\.\d+)?') THEN {text} || 'Z' END"""
    return to_utc(f"try_cast({text_with_tz} AS TIMESTAMPTZ)")


def record_time(text: str, arrival: str) -> str:
    valid_text = (
        f"CASE WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}Z') THEN {text} END"
    )
    return to_utc(f"coalesce(try_cast({valid_text} AS TIMESTAMPTZ), {arrival})")


def distance_km(left: str, right: str) -> str:
    """Build SQL for the haversine distance between two rows or structs with ``lat`` and ``lon``."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))"""


def json_object(text: str) -> str:
    """Build SQL that parses a string as a single JSON object, or returns null if it is not one."""
    document = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN {document} END"


def json_text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN try_cast({json_text(document, path)} AS DOUBLE) END"


def json_integer(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_text(document, path)} AS BIGINT) END"


RISK_CLASS = f"""CASE
    WHEN {observed("wind_speed")} > 80 OR {observed("precipitation")} > 5 OR weather_code >= 80
        THEN 2
    WHEN {observed("wind_speed")} > 50 OR temperature < 0 OR {observed("precipitation")} > 1
        THEN 1
    ELSE 0 END"""

SUNSET = "18.5e0 - 2.2e0 * cos(6.28318e0 * (dayofyear(event_time) + 10) / 365)"
DAYLIGHT_REMAINING = round_half_up(f"{SUNSET} - hour(event_time)", 1)

CLOCK = "TIMESTAMP '2024-06-20 12:00:00'"
