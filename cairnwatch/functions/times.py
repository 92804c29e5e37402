"""Timestamp parsing, formatting and bucketing in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def resolve_current_time(clock: datetime | None) -> Column:
    """Return ``clock`` as a literal (UTC if naive), or the current timestamp if it is None."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock if clock.tzinfo else clock.replace(tzinfo=UTC))


def parse_time(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp, assuming UTC if it has no time zone.

    Returns null for any other input, including date-only strings and other formats a cast accepts.
    """
    is_aware = text.rlike(
        rf"{_DATETIME_PATTERN}{_FRACTION_PATTERN}{_TIMEZONE_PATTERN}\z"
    )
    is_naive = text.rlike(rf"{_DATETIME_PATTERN}{_FRACTION_PATTERN}\z")
    text_with_tz = F.when(is_aware, text).when(is_naive, F.concat(text, F.lit("Z")))
    return text_with_tz.try_cast("timestamp_ltz")


def record_time(ingestion_time: Column, arrival: Column) -> Column:
    """A record's own time if written like ``2024-06-20T09:00:00Z``, else its arrival."""
    valid_text = F.when(
        ingestion_time.rlike(rf"{_DATETIME_PATTERN}Z\z"), ingestion_time
    )
    return F.coalesce(valid_text.try_cast("timestamp_ltz"), arrival)


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(instant: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return F.pmod(period_index(instant, HOUR), F.lit(24)).cast("int")


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(instant, HOUR) * to_micros(HOUR))


def format_month(date: Column) -> Column:
    """Format a date as year and month, e.g. ``2024-02``."""
    return F.substring_index(date.cast("string"), "-", 2)


def catalog_time_text(instant: Column | str) -> Column:
    """The form that catalog records carry, like ``2024-06-20T12:00:00Z``."""
    return F.concat(_format_to_seconds(instant), F.lit("Z"))


def event_time_text(instant: Column | str) -> Column:
    """Format a timestamp for events, e.g. ``2024-03-21T15:20:00.250000+00:00``."""
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    return F.concat(
        _format_to_seconds(instant), F.lit("."), _zero_pad(micros, 6), F.lit("+00:00")
    )


def _format_to_seconds(instant: Column | str) -> Column:
    minute = F.pmod(period_index(instant, timedelta(minutes=1)), F.lit(60))
    second = F.pmod(F.unix_seconds(instant), F.lit(60))
    time = F.concat_ws(
        ":", *(_zero_pad(part, 2) for part in (utc_hour(instant), minute, second))
    )
    return F.concat(utc_date(instant).cast("string"), F.lit("T"), time)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
