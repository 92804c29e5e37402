"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.ordered import with_running_aggregates, total
from cairnwatch.sources.workspace import stage


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` for each key, ignoring nulls.

    For an even count, the two middle values are averaged. The built-in aggregate holds all of a
    group's distinct values in one task's memory. To avoid that, this counts each value and selects
    those with at most half of the rows on either side.
    """
    counts_df = stage(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count_sum = total(F.col("count"))
    cumulative_df = with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        before={"_below": count_sum},
        after={"_above": count_sum},
    )
    middle_df = cumulative_df.filter(
        F.abs(F.zeroifnull("_below") - F.zeroifnull("_above")) <= F.col("count")
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))
