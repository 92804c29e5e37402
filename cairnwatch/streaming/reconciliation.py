"""Streaming reconciliation to check that each weather line reached the broker exactly once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from cairnwatch.functions import json_text
from cairnwatch.functions.rules import first_match
from cairnwatch.functions.times import to_micros, period_index
from cairnwatch.operators.decoding import with_decoded
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.ordered import min_agg, total
from cairnwatch.operators.rows import latest_per_key
from cairnwatch.operators.sliding import aggregate_trailing_window
from cairnwatch.schemas import TIMESTAMP, LONG, STRING, make_struct
from cairnwatch.sources.brokers import WEATHER_TOPIC
from cairnwatch.sources.lines import WEATHER_FILE
from cairnwatch.sources.merge_table import (
    ARCHIVE_PERIOD,
    LIVE_PERIOD,
    MergeTable,
    partition_by_period,
)
from cairnwatch.sources.replay import stream_table
from cairnwatch.sources.workspace import new_run_folder, stage
from cairnwatch.streaming.runner import run_until_caught_up, for_each_batch

DELIVERY_DEADLINE = timedelta(minutes=10)

_EVENT_KEY = make_struct(hut_name=STRING, timestamp=STRING)
_EVENT_OCCURRENCE = make_struct(
    hut_name=STRING, timestamp=STRING, id=LONG, seen_at=TIMESTAMP, is_line=BooleanType()
)
_DELIVERY = make_struct(
    line_id=LONG, seen_at=TIMESTAMP, deliveries=LONG, first_delivered_at=TIMESTAMP
)


def extract_event_occurrences(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each occurrence of an event as a line or message, keyed by hut name and timestamp."""
    weather_lines = lines.filter(F.col("file_name") == WEATHER_FILE).select(
        "line_id", "read_at", F.lit(True), "line"
    )
    value = json_text.utf8_text(F.col("value"))
    weather_messages = messages.filter(F.col("topic") == WEATHER_TOPIC).select(
        "message_id", "broker_time", F.lit(False), value
    )
    payloads = weather_lines.union(weather_messages).toDF(
        "id", "seen_at", "is_line", "text"
    )
    decoded = with_decoded(payloads, "event", F.col("text"), _EVENT_KEY)
    return decoded.select("event.*", "id", "seen_at", "is_line").dropna(
        subset=_EVENT_KEY.names
    )


def count_deliveries(
    lines: DataFrame, messages: DataFrame, deadline: timedelta = DELIVERY_DEADLINE
) -> DataFrame:
    """Count the messages matching each line's event key within ``deadline`` after it was read."""
    negated_time = -F.unix_micros("seen_at")
    counts = aggregate_trailing_window(
        lines.withColumn("backwards", negated_time),
        messages.withColumn("backwards", negated_time),
        _EVENT_KEY.names,
        at="backwards",
        identity="id",
        span=to_micros(deadline),
        folds={"deliveries": total(F.lit(1)), "first": min_agg(F.col("seen_at"))},
    )
    return counts.select(
        F.col("id").alias("line_id"),
        "seen_at",
        F.zeroifnull("deliveries").alias("deliveries"),
        F.col("first").alias("first_delivered_at"),
    )


def _delivery_table(
    spark: SparkSession, output: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    keep_highest_count = partial(latest_per_key, keys=["line_id"], order=["deliveries"])
    by_read_time = partition_by_period("seen_at", period)
    return MergeTable(
        spark, f"{output}/deliveries", _DELIVERY, keep_highest_count, by_read_time
    )


def reconcile_deliveries(
    lines: DataFrame,
    messages: DataFrame,
    output: str,
    deadline: timedelta = DELIVERY_DEADLINE,
    period: timedelta = LIVE_PERIOD,
) -> DataStreamWriter:
    """Maintain each line's delivery count, regardless of how far either stream lags the other.

    Each micro-batch reads only the time partitions near its occurrences, recounts only the lines
    with matching event keys, and writes only the counts that changed.
    """
    if period < deadline:
        raise ValueError("A period must be at least as long as the deadline.")
    spark = lines.sparkSession
    is_line = F.col("is_line")
    history_table = MergeTable(
        spark,
        f"{output}/history",
        _EVENT_OCCURRENCE,
        None,
        partition_by_period("seen_at", period),
    )
    deliveries_table = _delivery_table(spark, output, period)

    def process_batch(occurrences: DataFrame, batch_id: int) -> None:
        occurrences = stage(occurrences)
        history_table.merge(occurrences, batch_id)
        affected = stage(
            _select_affected_occurrences(occurrences, history_table, deadline)
        )
        counts = stage(
            count_deliveries(
                affected.filter(is_line), affected.filter(~is_line), deadline
            )
        )
        changed = counts.join(
            deliveries_table.read_near(counts), ["line_id", "deliveries"], "anti"
        )
        deliveries_table.merge(changed, batch_id)

    return for_each_batch(
        extract_event_occurrences(lines, messages), process_batch, output
    )


def _select_affected_occurrences(
    occurrences: DataFrame, history_table: MergeTable, deadline: timedelta
) -> DataFrame:
    """Return stored lines whose counts ``occurrences`` may change, plus their candidate messages.

    Time is split into buckets of length ``deadline``. Affected lines fall in an occurrence's bucket
    or the previous one, and their messages at most one bucket later.
    """
    offset = F.col("step")
    bucket = period_index("seen_at", deadline).alias("block")
    shifted_time = F.timestamp_micros(
        F.unix_micros("seen_at") + offset.cast("long") * to_micros(deadline)
    )
    exploded = occurrences.withColumn(
        "step", F.explode(F.sequence(F.lit(-2), F.lit(2)))
    )
    exploded = exploded.withColumn("seen_at", shifted_time)
    buckets = exploded.filter(F.abs(offset) <= 1).groupBy(*_EVENT_KEY.names, bucket)
    buckets = stage(buckets.agg(F.some(offset <= 0).alias("is_open")))
    candidates = history_table.read_near(exploded).select("*", bucket)
    matched = lookup_join(candidates, buckets, [*_EVENT_KEY.names, "block"])
    return matched.filter(F.col("is_open") | ~F.col("is_line")).select(
        _EVENT_OCCURRENCE.names
    )


def read_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Return each line's current delivery count and ``status``: missing, delivered or duplicated."""
    count = F.col("deliveries")
    status = first_match(
        {"missing": count == 0, "delivered": count == 1}, default="duplicated"
    )
    return (
        _delivery_table(spark, output)
        .read()
        .drop("seen_at")
        .withColumn("status", status)
    )


def stream_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived lines and messages and return each weather line's delivery status."""
    lines, messages = (
        stream_table(spark, data_dir, name) for name in ("tailed_lines", "messages")
    )
    output = new_run_folder(spark, "reconciliation")
    run_until_caught_up(
        reconcile_deliveries(lines, messages, output, period=ARCHIVE_PERIOD)
    )
    return read_deliveries(spark, output)
