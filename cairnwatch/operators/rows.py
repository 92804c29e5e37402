"""DataFrame helpers for selecting rows, computing columns and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles at most one row per key."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    deduplicated = rows.groupBy(*keys).agg(latest_row.alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(rows.columns)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, ranked from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so this is safe for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into each filter that uses it, but cannot
    inline the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether a scan has so few partitions and files that it may leave cores idle."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.rdd.getNumPartitions() <= cores and len(scan.inputFiles()) < cores


def repartition_across_cores(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Create one partition per core, hashing ``by`` a high-cardinality column (default: first)."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, by or rows.columns[0])


def repartition_if_needed(scan: DataFrame, by: str | None = None) -> DataFrame:
    """Repartition an underpartitioned scan. Use before per-row work far costlier than a shuffle."""
    return repartition_across_cores(scan, by) if is_underpartitioned(scan) else scan


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows by ``column`` so that a partitioned write produces few files per partition.

    Skewed values are split across multiple tasks according to their size.
    """
    return rows.hint("rebalance", column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as model ratings, without a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
