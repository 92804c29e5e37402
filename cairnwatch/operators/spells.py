"""Sessionize timestamps and intervals (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnwatch.functions.times import to_micros, period_index


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Intervals run from ``first_time`` to ``last_time``. ``measures`` maps the other columns to
    functions that can re-aggregate their own results, such as ``sum`` or ``max``. The result has
    the same columns as the input, so it can be merged incrementally with new data.
    """
    agg_funcs = {"first_time": F.min, "last_time": F.max, **measures}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    # Intervals starting in the same period of length max_gap always merge. Aggregating them before
    # the shuffle limits the window to one row per period, regardless of the key's event rate.
    period = period_index("first_time", max_gap).alias("_period")
    periods = intervals.groupBy(*keys, period).agg(*aggregates)

    window = Window.partitionBy(*keys).orderBy("_period")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("first_time") - F.unix_micros(previous_end)
    return (
        periods.withColumn("_breaks", gap > to_micros(max_gap))
        .withColumn("_spell", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_spell")
        .agg(*aggregates)
        .drop("_spell")
    )
