"""Tumbling, sliding and session window aggregations that update as late readings arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.risk import DANGER
from cairnwatch.functions.text import region_or_unknown
from cairnwatch.functions.times import hour_start, to_micros
from cairnwatch.operators.spells import merge_intervals
from cairnwatch.plans.hut_history import MAX_READING_GAP
from cairnwatch.plans.readings import (
    TIMED_READING_INPUTS,
    get_named_huts,
    get_timed_readings,
)
from cairnwatch.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, make_struct
from cairnwatch.sources.merge_table import (
    ARCHIVE_PERIOD,
    LIVE_PERIOD,
    MergeTable,
    partition_by_hash,
    partition_by_period,
)
from cairnwatch.sources.replay import stream_table
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import new_run_folder, stage
from cairnwatch.streaming.runner import (
    run_until_caught_up,
    for_each_batch,
    replay_table,
)

LATENESS_THRESHOLD = timedelta(hours=2)

HOURLY_RISK = make_struct(
    region=STRING,
    window_start=TIMESTAMP,
    records=LONG,
    danger_records=LONG,
    worst_class=INT,
    late_records=LONG,
)
STORM_WINDOW = make_struct(
    name_key=STRING,
    window_start=TIMESTAMP,
    readings=LONG,
    danger_readings=LONG,
    max_wind_speed=DOUBLE,
)
SESSION = make_struct(
    name_key=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP, readings=LONG
)


def is_late() -> Column:
    """Check whether a reading arrived more than ``LATENESS_THRESHOLD`` after its event time."""
    return F.unix_micros("received_at") - F.unix_micros("event_time") > to_micros(
        LATENESS_THRESHOLD
    )


def hourly_risk_table(
    spark: SparkSession, output: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    """Open the table of hourly risk counts by catalog region. Late records count separately."""

    def merge_aggregates(counts: DataFrame) -> DataFrame:
        return counts.groupBy("region", "window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "danger_records", "late_records")
            ),
            F.max("worst_class").alias("worst_class"),
        )

    return MergeTable(
        spark,
        output,
        HOURLY_RISK,
        merge_aggregates,
        partition_by_period("window_start", period),
    )


def count_hourly_risk(
    events: DataFrame, huts: DataFrame, output: str, period: timedelta = LIVE_PERIOD
) -> DataStreamWriter:
    """Maintain ``hourly_risk_table``. A reading counts once per hut with a matching name."""
    table = hourly_risk_table(events.sparkSession, output, period)
    hut_counts = stage(get_named_huts(huts).groupBy("name_key", "region").count())
    on_time_class = F.when(~is_late(), F.col("risk_class"))
    count_exprs = {
        "records": F.count(on_time_class),
        "danger_records": F.count_if(on_time_class == DANGER),
        "late_records": F.count_if(is_late()),
    }

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        # Pre-aggregate both sides and multiply the counts to avoid row fan-out in the join.
        per_name = readings.groupBy(
            "name_key", hour_start("event_time").alias("window_start")
        ).agg(
            F.max(on_time_class).alias("worst_class"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
        per_region = per_name.join(hut_counts, "name_key", "left").select(
            region_or_unknown("region").alias("region"),
            "window_start",
            "worst_class",
            *(
                (F.col(name) * F.coalesce("count", F.lit(1))).alias(name)
                for name in count_exprs
            ),
        )
        table.merge(per_region, batch_id)

    readings = get_timed_readings(events).select(
        "name_key", "event_time", "received_at", "risk_class"
    )
    return for_each_batch(readings, process_batch, output)


def window_table(
    spark: SparkSession, output: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    """Open the table of three-hour sliding windows per hut name.

    Windows without dangerous readings are stored too, because one may still arrive late.
    """

    def merge_aggregates(counts: DataFrame) -> DataFrame:
        return counts.groupBy("name_key", "window_start").agg(
            *(F.sum(name).alias(name) for name in ("readings", "danger_readings")),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )

    return MergeTable(
        spark,
        output,
        STORM_WINDOW,
        merge_aggregates,
        partition_by_period("window_start", period),
    )


def read_storms(spark: SparkSession, output: str) -> DataFrame:
    """Return the windows with at least one dangerous reading."""
    return window_table(spark, output).read().filter(F.col("danger_readings") > 0)


def watch_storms(
    events: DataFrame, output: str, period: timedelta = LIVE_PERIOD
) -> DataStreamWriter:
    """Maintain ``window_table``. Windows slide by one hour, so each reading falls in three."""
    counts = get_timed_readings(events).select(
        "name_key",
        F.window("event_time", "3 hours", "1 hour").start.alias("window_start"),
        F.lit(1).alias("readings"),
        (F.col("risk_class") == DANGER).cast("long").alias("danger_readings"),
        nan_to_null("wind_speed").alias("max_wind_speed"),
    )
    return for_each_batch(
        counts, window_table(events.sparkSession, output, period).merge, output
    )


def session_table(spark: SparkSession, output: str) -> MergeTable:
    """Open the table of reporting sessions per hut name. A late reading may merge two sessions."""

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return merge_intervals(
            sessions, ["name_key"], MAX_READING_GAP, {"readings": F.sum}
        )

    return MergeTable(
        spark, output, SESSION, merge_sessions, partition_by_hash("name_key")
    )


def track_sessions(events: DataFrame, output: str) -> DataStreamWriter:
    """Sessionize a stream of events into ``session_table``."""
    single_reading_sessions = get_timed_readings(events).select(
        "name_key",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("readings"),
    )
    return for_each_batch(
        single_reading_sessions,
        session_table(events.sparkSession, output).merge,
        output,
    )


def stream_region_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events with one restart and return the hourly risk counts."""
    huts = read_table(spark, data_dir, "huts")
    output = new_run_folder(spark, "hourly-risk")
    job_factory = partial(
        count_hourly_risk, huts=huts, output=output, period=ARCHIVE_PERIOD
    )
    replay_table(
        spark, data_dir, "weather_events", job_factory, columns=TIMED_READING_INPUTS
    )
    return hourly_risk_table(spark, output).read()


def stream_sliding_storm_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events and return the three-hour windows with dangerous weather."""
    output = new_run_folder(spark, "storm-watch")
    run_until_caught_up(
        watch_storms(
            stream_table(spark, data_dir, "weather_events"), output, ARCHIVE_PERIOD
        )
    )
    return read_storms(spark, output)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events and return the reporting sessions. Gaps indicate outages."""
    output = new_run_folder(spark, "sessions")
    run_until_caught_up(
        track_sessions(stream_table(spark, data_dir, "weather_events"), output)
    )
    return session_table(spark, output).read()
