"""Deduplicate redelivered events, regardless of how late the duplicate arrives.

The output table is the only state. A duplicate has the same timestamp as its original, so each
micro-batch is compared only against the time partitions that its readings fall into.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.times import parse_time, period_index
from cairnwatch.operators.joins import lookup_join
from cairnwatch.plans.readings import get_named_readings
from cairnwatch.schemas import DOUBLE, EVENT_SCHEMA, LOCATION_SCHEMA
from cairnwatch.sources.merge_table import (
    ARCHIVE_PERIOD,
    NUM_BUCKETS,
    LIVE_PERIOD,
    MergeTable,
    Partitioning,
)
from cairnwatch.sources.workspace import new_run_folder, stage
from cairnwatch.streaming.runner import for_each_batch, replay_table

READING_SCHEMA = StructType(
    [*(field for field in EVENT_SCHEMA if field.name != "location"), *LOCATION_SCHEMA]
)

# Readings without a parseable timestamp are hash-partitioned outside the range of time partitions.
_NULL_TIME_PARTITION_OFFSET = 10**18


def open_distinct_readings_table(
    spark: SparkSession, output: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    """Open the table of deduplicated readings."""
    null_time_partition = _NULL_TIME_PARTITION_OFFSET + F.pmod(
        F.xxhash64(*READING_SCHEMA.names), F.lit(NUM_BUCKETS)
    )
    partition_id = F.coalesce(
        period_index(parse_time(F.col("timestamp")), period), null_time_partition
    )
    return MergeTable(
        spark,
        output,
        READING_SCHEMA,
        None,
        Partitioning(f"timestamp by {period}", partition_id),
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``.

    The first pass shuffles only hashes. Incoming rows with a unique hash are new; the rest are
    compared on all columns, so hash collisions never drop distinct rows.
    """
    row_hash = F.xxhash64(*incoming_df.columns).alias("hash")
    new_df, old_df = (
        df.select(*incoming_df.columns, row_hash) for df in (incoming_df, existing_df)
    )
    hash_counts = new_df.union(old_df).groupBy("hash").count()
    duplicate_hashes = stage(hash_counts.filter(F.col("count") > 1).select("hash"))
    new_matches, old_matches = (
        lookup_join(df, duplicate_hashes, ["hash"], "semi") for df in (new_df, old_df)
    )
    unique_df = lookup_join(new_df, duplicate_hashes, ["hash"], "anti")
    return unique_df.unionByName(new_matches.subtract(old_matches)).select(
        incoming_df.columns
    )


def deduplicate_events(
    events: DataFrame, output: str, period: timedelta = LIVE_PERIOD
) -> DataStreamWriter:
    """Append the first occurrence of each reading with a hut name to the distinct readings table.

    Strings must match exactly; null and NaN are treated as equal.
    """
    table = open_distinct_readings_table(events.sparkSession, output, period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = table.stage_load(batch_df)
        table.merge(find_new_rows(incoming_df, table.read_near(incoming_df)), batch_id)

    columns = [
        nan_to_null(f.name).alias(f.name) if f.dataType == DOUBLE else f.name
        for f in READING_SCHEMA
    ]
    readings = get_named_readings(events.select("*", "location.*")).select(columns)
    return for_each_batch(readings, process_batch, output)


def stream_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive with a mid-stream restart and return the deduplicated readings."""
    output = new_run_folder(spark, "distinct-readings")
    build_writer = partial(deduplicate_events, output=output, period=ARCHIVE_PERIOD)
    replay_table(
        spark, data_dir, "weather_events", build_writer, columns=EVENT_SCHEMA.names
    )
    return open_distinct_readings_table(spark, output).read()
