"""Alerts for readings whose risk class is higher than that of the hut's previous reading.

An alert is raised as soon as its reading arrives. If an earlier reading then arrives out of order,
the alert is updated or retracted, so the final table does not depend on arrival order.

In-order readings need only their hut's latest class. The stored timeline is read only for
out-of-order readings, from their time partition onward. The timeline is append-only: a corrected
transition is written with a higher revision, and reads keep the highest revision.
"""

from datetime import timedelta
from functools import partial
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.ordered import nearest_non_null_agg, with_running_aggregates
from cairnwatch.operators.rows import latest_per_key, union_all
from cairnwatch.plans.readings import (
    TIME_ORDER,
    TIMED_READING_INPUTS,
    get_timed_readings,
)
from cairnwatch.schemas import TIMESTAMP, INT, LONG, STRING, make_struct
from cairnwatch.session import set_defaults
from cairnwatch.sources.merge_table import (
    ARCHIVE_PERIOD,
    LIVE_PERIOD,
    MergeTable,
    partition_by_hash,
    partition_by_period,
)
from cairnwatch.sources.workspace import new_run_folder, stage, stage_with_aggregate
from cairnwatch.streaming.live_tables import keep_latest_readings
from cairnwatch.streaming.runner import for_each_batch, replay_table
from cairnwatch.streaming.windows import is_late

CLASSIFIED_READING_SCHEMA = make_struct(
    name_key=STRING, event_time=TIMESTAMP, event_id=LONG, risk_class=INT
)
TRANSITION_SCHEMA = make_struct(
    event_id=LONG,
    name_key=STRING,
    event_time=TIMESTAMP,
    previous_class=INT,
    risk_class=INT,
    revision=LONG,
)
CHANGED_TRANSITION_SCHEMA = StructType(
    [*TRANSITION_SCHEMA, *make_struct(superseded_class=INT)]
)

# Transitions are repartitioned by period before writing, so each task writes few periods. One open
# writer per period uses far less memory than the sort Spark falls back to above this limit.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_get_latest_revisions = partial(
    latest_per_key, keys=["name_key", *TIME_ORDER], order=["revision"]
)


def _open_transition_table(
    spark: SparkSession, path: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    return MergeTable(
        spark,
        path,
        TRANSITION_SCHEMA,
        _get_latest_revisions,
        partition_by_period("event_time", period),
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest revision of each alert, excluding retracted alerts."""
    alerts = _open_transition_table(spark, f"{output}/alerts").read()
    return alerts.filter(F.col("risk_class") > F.col("previous_class")).drop("revision")


def raise_alerts(
    events: DataFrame, output: str, period: timedelta = LIVE_PERIOD
) -> DataStreamWriter:
    """Maintain the alerts in ``output`` from a stream with unique event ids.

    Readings that exceed the lateness threshold are dropped.
    """
    spark = events.sparkSession
    by_name = partition_by_hash("name_key")
    by_time = partition_by_period("event_time", period)
    alerts_table = _open_transition_table(spark, f"{output}/alerts", period)
    timeline_table = MergeTable(
        spark, f"{output}/time_line", CHANGED_TRANSITION_SCHEMA, None, by_time
    )
    latest_table = MergeTable(
        spark,
        f"{output}/latest",
        CLASSIFIED_READING_SCHEMA,
        keep_latest_readings,
        by_name,
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the stream's cloned session, so the caller's session is unaffected.
        set_defaults(readings.sparkSession, _WRITE_SETTINGS)
        readings, reading_count = stage_with_aggregate(readings, F.count("*"))
        batch_latest = stage(_get_latest_with_start_time(readings))
        changed = _find_changed_transitions(
            readings,
            reading_count,
            _get_stored_transitions(batch_latest, latest_table, timeline_table),
        )
        is_or_was_alert = F.col("risk_class") > F.least(
            "previous_class", "superseded_class"
        )
        # Merge order matters: on a retry after a crash, the remaining merges' inputs are unchanged.
        timeline_table.merge(changed.withColumn("revision", F.lit(batch_id)), batch_id)
        alerts_table.merge(
            timeline_table.read_last_written().filter(is_or_was_alert), batch_id
        )
        latest_table.merge(batch_latest, batch_id)

    on_time_readings = (
        get_timed_readings(events)
        .filter(~is_late())
        .select(CLASSIFIED_READING_SCHEMA.names)
    )
    return for_each_batch(on_time_readings, process_batch, output)


def _get_latest_with_start_time(readings: DataFrame) -> DataFrame:
    """Return each hut's latest reading, with the hut's earliest event time as ``since``."""
    latest_reading = F.max_by(
        F.struct(*TIME_ORDER, "risk_class"), F.struct(*TIME_ORDER)
    ).alias("newest")
    per_hut = readings.groupBy("name_key").agg(
        latest_reading, F.min("event_time").alias("since")
    )
    return per_hut.select("name_key", "newest.*", "since")


def _find_changed_transitions(
    readings: DataFrame, reading_count: int, stored: DataFrame
) -> DataFrame:
    """Return new readings with ``previous_class``, plus stored transitions where it changed."""
    stored, stored_count = stage_with_aggregate(stored, F.count("*"))
    transitions = with_running_aggregates(
        union_all([stored, readings]),
        ["name_key"],
        TIME_ORDER,
        before={"previous_class": nearest_non_null_agg(F.col("risk_class"))},
        row_count=stored_count + reading_count,
    )
    is_unchanged = F.isnotnull("revision") & F.equal_null(
        "previous_class", "superseded_class"
    )
    return transitions.filter(F.isnotnull("event_time") & ~is_unchanged)


def _get_stored_transitions(
    batch_latest: DataFrame, latest_table: MergeTable, timeline_table: MergeTable
) -> DataFrame:
    """Return each updated hut's stored transitions at or after its earliest new reading.

    An extra seed row holds the preceding risk class. Its event time is null so that it sorts first.
    """
    hut_state = stage(
        batch_latest.select("name_key", "since").join(
            latest_table.read_near(batch_latest), "name_key"
        )
    )
    needs_recompute = F.col("event_time") >= F.col("since")
    out_of_order_huts = hut_state.filter(needs_recompute).select("name_key", "since")
    min_partition = min(
        timeline_table.partitions_of(out_of_order_huts.toDF("name_key", "event_time")),
        default=inf,
    )
    recent_transitions = timeline_table.read(
        lambda partition: partition >= min_partition
    )
    revisions = lookup_join(recent_transitions, out_of_order_huts, ["name_key"]).filter(
        needs_recompute
    )
    affected_transitions = _get_latest_revisions(
        revisions.select(TRANSITION_SCHEMA.names)
    )

    seed_class = F.min_by("previous_class", F.struct(*TIME_ORDER))
    return union_all(
        [
            hut_state.filter(~needs_recompute).select("name_key", "risk_class"),
            affected_transitions.groupBy("name_key").agg(
                seed_class.alias("risk_class")
            ),
            affected_transitions.withColumnRenamed(
                "previous_class", "superseded_class"
            ),
        ]
    )


def stream_risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events with one restart and return the alerts."""
    output = new_run_folder(spark, "escalations")
    job_factory = partial(raise_alerts, output=output, period=ARCHIVE_PERIOD)
    replay_table(
        spark, data_dir, "weather_events", job_factory, columns=TIMED_READING_INPUTS
    )
    return read_alerts(spark, output)
