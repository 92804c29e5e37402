"""Detect skewed keys and compute range boundaries for splitting them.

A key is skewed if it has more rows than one task would receive under an even distribution. It is
then split into parts of a quarter of that size.

Detection and boundary computation both use a sample, which affects load balancing but not
correctness. Their outputs have at most ``MAX_PARTS`` entries regardless of input size, so they are
safe to broadcast. They are materialized once, so a retried task splits its rows identically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS_PER_TASK = 4
MAX_PARTS = 2**16 - 1
SAMPLE_ROWS_PER_PART = 20
KEY_SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 0


def get_target_part_count(spark: SparkSession) -> int:
    """Return how many equal parts to split a table into so that no shuffle task is overloaded."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return min(MAX_PARTS, PARTS_PER_TASK * int(num_partitions))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the keys. A collision only causes an unnecessary split."""
    return F.xxhash64(*keys, F.lit(0))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return ``_key`` and the number of ``_parts`` per skewed key, or None if there is no skew."""
    sample = df.sample(KEY_SAMPLE_FRACTION, SAMPLE_SEED)
    counts = sample.groupBy(key_hash(keys).alias("_key")).count()
    rows_per_part = counts.agg(F.sum("count")).scalar() / get_target_part_count(
        df.sparkSession
    )
    num_parts = F.ceil(
        F.col("count") / F.greatest(rows_per_part, F.lit(SAMPLE_ROWS_PER_PART))
    )
    part_counts = counts.select("_key", num_parts.alias("_parts"))
    return _materialize_or_none(part_counts.filter(F.col("_parts") > PARTS_PER_TASK))


def compute_range_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> DataFrame | None:
    """Return ``_key`` and the sorted boundaries ``_cuts`` that split each skewed key evenly."""
    row_count = df.count() if row_count is None else row_count
    sample_size = SAMPLE_ROWS_PER_PART * get_target_part_count(df.sparkSession)
    sample = df.sample(sample_size / max(sample_size, row_count), SAMPLE_SEED)
    sort_keys = sample.select(
        key_hash(keys).alias("_key"), F.struct(*order).alias("position")
    )
    rank = F.row_number().over(Window.partitionBy("_key").orderBy("position"))
    boundaries = sort_keys.withColumn("rank", rank).filter(
        F.col("rank") % SAMPLE_ROWS_PER_PART == 0
    )
    per_key = boundaries.groupBy("_key").agg(
        F.sort_array(F.collect_list("position")).alias("_cuts")
    )
    return _materialize_or_none(per_key.filter(F.size("_cuts") >= PARTS_PER_TASK))


def _materialize_or_none(df: DataFrame) -> DataFrame | None:
    arrow_table = df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table) if arrow_table.num_rows else None
    )
