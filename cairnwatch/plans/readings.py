"""Shared helpers for filtering readings and joining them to huts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.measures import DEFAULTS
from cairnwatch.functions.risk import risk_class
from cairnwatch.functions.text import name_key
from cairnwatch.functions.times import parse_time
from cairnwatch.operators.joins import salted_join
from cairnwatch.operators.rows import latest_per_key, with_column_evaluated_once
from cairnwatch.sources.tables import read_table

TIME_ORDER = ("event_time", "event_id")
# Archived event columns required by jobs that process timed readings.
TIMED_READING_INPUTS = ("event_id", "timestamp", "hut_name", *DEFAULTS, "received_at")


def get_named_readings(events: DataFrame) -> DataFrame:
    """Return events with a non-null hut name, adding ``name_key``. Empty names are kept."""
    return events.filter(F.col("hut_name").isNotNull()).withColumn(
        "name_key", name_key("hut_name")
    )


def get_timed_readings(events: DataFrame) -> DataFrame:
    """Return named readings with a parseable timestamp, adding ``event_time`` and ``risk_class``."""
    readings = with_column_evaluated_once(
        get_named_readings(events), "event_time", parse_time(F.col("timestamp"))
    )
    return readings.filter(F.col("event_time").isNotNull()).withColumn(
        "risk_class", risk_class()
    )


def read_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timed readings from the event archive."""
    return get_timed_readings(read_table(spark, data_dir, "weather_events"))


def get_latest_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest timed reading per name, breaking ties by highest event id."""
    projected = readings.select("name_key", *TIME_ORDER, *columns)
    return latest_per_key(projected, ["name_key"], TIME_ORDER).select(
        "name_key", *columns
    )


def get_named_huts(huts: DataFrame) -> DataFrame:
    """Return huts with a non-null name, adding the ``name_key`` join key."""
    return huts.filter(F.col("name").isNotNull()).withColumn(
        "name_key", name_key("name")
    )


def join_to_huts_by_name(
    huts: DataFrame, per_name: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join named huts to ``per_name`` on ``name_key``. Huts with the same name match the same row.

    Readings have no hut id. Aggregating them by name before the join limits the fan-out from
    duplicate hut names to one row per hut.
    """
    return salted_join(get_named_huts(huts), per_name, ["name_key"], how)
