"""Skew-tolerant running aggregates (sum, min, max, nearest non-null value) per key.

A plain window sorts all rows of a key in one task. Here a skewed key is range-partitioned into
slices by its sort order. Each slice is windowed independently and then merged with the partial
aggregates of the preceding slices, which requires one summary row per slice.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cairnwatch.operators.skew import (
    compute_range_boundaries,
    key_hash,
    get_target_part_count,
)


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate with mergeable partial results. It ignores nulls and is null on empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ordered: bool = False


_SortDirection = Callable[[Column | str], Column]
_WindowSides = Sequence[tuple[Mapping[str, PartialAggregate], _SortDirection]]


def total(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the sum."""
    return PartialAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_agg(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the maximum."""
    return PartialAggregate(value, F.max, F.greatest)


def min_agg(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the minimum."""
    return PartialAggregate(value, F.min, F.least)


def nearest_non_null_agg(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the non-null value nearest to the current row."""
    return PartialAggregate(
        value, lambda column: F.last(column, ignorenulls=True), F.coalesce, ordered=True
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, PartialAggregate] | None = None,
    after: Mapping[str, PartialAggregate] | None = None,
    with_ties: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows strictly ``before`` and ``after`` each row.

    ``order`` is ascending and must be unique within a key. ``rows`` is scanned several times, so
    stage it first if it is expensive to compute. Passing a known ``row_count`` saves one scan.

    If ``with_ties`` is set, both frames also include the current row and all rows that tie with it
    on the first ``order`` column. Only sum, max and min aggregates are supported in that case.
    """
    sides = [(before or {}, F.asc), (after or {}, F.desc)]
    aggs = [
        (name, agg, direction)
        for side, direction in sides
        for name, agg in side.items()
    ]
    boundaries = compute_range_boundaries(rows, keys, order, row_count)
    group = [*keys] if boundaries is None else [*keys, "_slice"]
    apply_windows = (
        _aggregate_including_ties if with_ties else _aggregate_excluding_ties
    )
    if boundaries is None:
        return apply_windows(rows, group, order, sides)

    slice_aggs = [
        _aggregate_slice(agg, order, direction).alias(name)
        for name, agg, direction in aggs
    ]
    summaries = (
        _with_slice_id(rows, keys, order, boundaries, "inner", with_ties)
        .groupBy(*group)
        .agg(*slice_aggs, F.min(order[0]).alias("_start"))
    )
    cross_slice_aggs = [
        _aggregate_other_slices(F.col(name), agg, keys, direction, with_ties).alias(
            name
        )
        for name, agg, direction in aggs
    ]
    carryover = summaries.select(
        F.struct(*group).alias("_group"), F.struct(*cross_slice_aggs).alias("_carried")
    )
    return (
        apply_windows(
            _with_slice_id(rows, keys, order, boundaries, "left", with_ties),
            group,
            order,
            sides,
        )
        .join(F.broadcast(carryover), F.struct(*group) == F.col("_group"), "left")
        .withColumns(
            {n: agg.merge(F.col(n), F.col("_carried")[n]) for n, agg, _ in aggs}
        )
        .select(*rows.columns, *(name for name, _, _ in aggs))
    )


def with_row_index(
    rows: DataFrame, order: Sequence[str], name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index by ``order``, globally or per key, without a single-task sort."""
    return with_running_aggregates(
        rows, per, order, before={name: total(F.lit(1))}
    ).fillna({name: 0})


def _preceding_rows_window(group: Sequence[str], order: Iterable[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_excluding_ties(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], sides: _WindowSides
) -> DataFrame:
    window_cols = {
        name: agg.aggregate(agg.value).over(
            _preceding_rows_window(group, map(direction, order))
        )
        for side, direction in sides
        for name, agg in side.items()
    }
    return rows.withColumns(window_cols)


def _aggregate_including_ties(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], sides: _WindowSides
) -> DataFrame:
    # The windows reuse this shuffle and these sorts. Without them, doubles in tied rows would be
    # summed in a nondeterministic order.
    rows = rows.repartition(*group) if group else rows.repartition(1)
    for side, direction in sides:
        if side:
            window = Window.partitionBy(*group).orderBy(direction(order[0]))
            rows = rows.sortWithinPartitions(*group, *map(direction, order))
            rows = rows.withColumns(
                {n: agg.aggregate(agg.value).over(window) for n, agg in side.items()}
            )
    return rows


def _aggregate_other_slices(
    summary: Column,
    agg: PartialAggregate,
    keys: Sequence[str],
    direction: _SortDirection,
    with_ties: bool,
) -> Column:
    """Aggregate the summaries of preceding slices, plus following tied slices if ``with_ties``."""
    preceding = agg.aggregate(summary).over(
        _preceding_rows_window(keys, [direction("_slice")])
    )
    if not with_ties:
        return preceding
    following_ties = _preceding_rows_window(
        [*keys, "_start"], [direction(-F.col("_slice"))]
    )
    return agg.merge(preceding, agg.aggregate(summary).over(following_ties))


def _aggregate_slice(
    agg: PartialAggregate, order: Sequence[str], direction: _SortDirection
) -> Column:
    """Compute a whole slice's partial result, to be merged into subsequent slices."""
    if not agg.ordered:
        return agg.aggregate(agg.value)
    last_by = F.max_by if direction is F.asc else F.min_by
    return last_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))


def _with_slice_id(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    how: str,
    with_ties: bool,
) -> DataFrame:
    """Add ``_slice``, the number of its key's boundaries at or before a row, using binary search.

    If ``with_ties`` is set, each slice is split in three: rows tied with the lower boundary,
    interior rows, and rows tied with the upper boundary. Any two slices then tie on either all
    rows or none.
    """
    sliced = rows.withColumns({"_key": key_hash(keys), "_slice": F.lit(0)})
    if keys:
        sliced = sliced.join(F.broadcast(boundaries), "_key", how)
    else:
        sliced = sliced.withColumn("_cuts", boundaries.select("_cuts").scalar())
    sort_key = F.struct(*order)
    slice_id = F.col("_slice")
    for power in reversed(
        range(get_target_part_count(rows.sparkSession).bit_length() + 1)
    ):
        candidate_id = slice_id + 2**power
        reaches_boundary = F.try_element_at("_cuts", candidate_id) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(reaches_boundary, candidate_id).otherwise(slice_id)
        )
    if with_ties:
        ties_lower, ties_upper = (
            F.get("_cuts", i)[order[0]] == F.col(order[0])
            for i in (slice_id - 1, slice_id)
        )
        subslice = F.when(ties_lower, 0).when(ties_upper, 2).otherwise(1)
        sliced = sliced.withColumn("_slice", 3 * slice_id + subslice)
    return sliced.drop("_key", "_cuts")
