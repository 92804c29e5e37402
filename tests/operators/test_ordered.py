"""Tests for ordered per-key operators against plain Python, with half the rows on one hot key."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cairnwatch.operators.median import compute_medians
from cairnwatch.operators.ordered import (
    nearest_non_null_agg,
    max_agg,
    min_agg,
    with_running_aggregates,
    total,
    with_row_index,
)
from cairnwatch.operators.rows import latest_per_key, top_n_per_key
from cairnwatch.operators.sliding import aggregate_trailing_window
from cairnwatch.operators.spells import merge_intervals
from tests.builders import at_minute, make_df
from tests.comparison import assert_rows, collect_rows

SCHEMA = "id bigint, key string, at bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows that include null keys, null values and ties in the sort column."""
    rng = random.Random(1)
    return [
        (
            row_id,
            rng.choice(["hot", rng.choice([None, "", *"abcdefghijklmnopqrst"])]),
            rng.randrange(-100, 100),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(1200)
    ]


def group_and_sort_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[row[1]].append(row)
    return groups


def get_non_null_values(rows):
    return [value for *_, value in rows if value is not None]


@pytest.mark.parametrize("with_hot_key", [True, False])
def test_running_aggregates(spark, rows, with_hot_key):
    rows = [row for row in rows if with_hot_key or row[1] != "hot"]
    value = F.col("value")
    result_df = with_running_aggregates(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["at", "id"],
        before={
            "sum": total(value),
            "max": max_agg(value),
            "previous": nearest_non_null_agg(value),
        },
        after={"min": min_agg(value), "next": nearest_non_null_agg(value)},
    )
    expected = []
    for group in group_and_sort_rows(rows).values():
        for i, row in enumerate(group):
            preceding = get_non_null_values(group[:i])
            following = get_non_null_values(group[i + 1 :])
            before = (
                (sum(preceding), max(preceding), preceding[-1])
                if preceding
                else (None,) * 3
            )
            after = (min(following), following[0]) if following else (None,) * 2
            expected.append((*row, *before, *after))
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("no_coalescing")
def test_running_aggregates_spread_hot_key_across_partitions(spark, rows):
    result_df = with_running_aggregates(
        make_df(spark, SCHEMA, rows), ["key"], ["id"], before={"n": total(F.lit(1))}
    )
    result_rows = collect_rows(result_df, "key", "n", F.spark_partition_id())
    partition_ids = [
        partition_id for key, _, partition_id in result_rows if key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize("size", [0, 1, 1200])
def test_row_indices_are_consecutive(spark, rows, size):
    indexed_df = with_row_index(
        make_df(spark, SCHEMA, rows[:size]), ["at", "id"], "place"
    )
    sorted_rows = sorted(rows[:size], key=lambda row: (row[2], row[0]))
    assert_rows(indexed_df, [(*row, i) for i, row in enumerate(sorted_rows)])


def test_trailing_window_bounds_are_inclusive(spark, rows):
    probes, facts = rows[:500], rows[300:]
    result_df = aggregate_trailing_window(
        make_df(spark, SCHEMA, probes).drop("value"),
        make_df(spark, SCHEMA, facts),
        ["key"],
        at="at",
        identity="id",
        span=7,
        folds={"sum": total(F.col("value")), "max": max_agg(F.col("value"))},
    )
    expected = []
    for row_id, key, window_end, _ in probes:
        values = get_non_null_values(
            fact
            for fact in facts
            if fact[1] == key and window_end - 7 <= fact[2] <= window_end
        )
        expected.append(
            (
                row_id,
                key,
                window_end,
                sum(values) if values else None,
                max(values, default=None),
            )
        )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("with_hot_key", "positions"), [(False, 20), (True, 20), (True, 1)]
)
def test_trailing_window_over_same_table_includes_all_ties(
    spark, rows, with_hot_key, positions
):
    rows = [
        (n, key, position % positions, v)
        for n, key, position, v in rows
        if with_hot_key or key != "hot"
    ]
    input_df = make_df(spark, SCHEMA, rows)
    value = F.col("value")
    aggregates = {"sum": total(value), "min": min_agg(value)}
    expected = []
    for row in rows:
        values = get_non_null_values(
            fact for fact in rows if fact[1] == row[1] and 0 <= row[2] - fact[2] <= 12
        )
        expected.append(
            (*row, sum(values) if values else None, min(values, default=None))
        )
    result_df = aggregate_trailing_window(
        input_df, input_df, ["key"], at="at", identity="id", span=12, folds=aggregates
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("no_coalescing")
def test_trailing_window_spreads_hot_timestamp_across_partitions(spark):
    input_df = make_df(spark, SCHEMA, [(row_id, "hot", 0) for row_id in range(1200)])
    aggregates = {"n": total(F.lit(1))}
    result_df = aggregate_trailing_window(
        input_df,
        input_df,
        ["key"],
        at="at",
        identity="id",
        span=7,
        folds=aggregates,
        row_count=1200,
    )
    counts, partition_ids = zip(
        *collect_rows(result_df, "n", F.spark_partition_id()), strict=True
    )
    assert counts == (1200,) * 1200
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_medians(spark, rows):
    expected = [
        (key, float(statistics.median(get_non_null_values(g))))
        for key, g in group_and_sort_rows(rows).items()
    ]
    assert_rows(
        compute_medians(make_df(spark, SCHEMA, rows), ["key"], "value"), expected
    )


def test_latest_and_top_n_rows_per_key(spark, rows):
    input_df = make_df(spark, SCHEMA, rows)
    groups = group_and_sort_rows(rows).values()
    assert_rows(
        latest_per_key(input_df, ["key"], ["at", "id"]), [group[-1] for group in groups]
    )
    assert_rows(
        top_n_per_key(input_df, ["key"], ["at", "id"], 2, "rank"),
        [(*row, rank) for group in groups for rank, row in enumerate(group[:2], 1)],
    )


def test_intervals_merge_within_max_gap(spark):
    def make_intervals(*spans):
        return [
            (key, at_minute(start), at_minute(end), n) for key, start, end, n in spans
        ]

    intervals = make_intervals(
        ("a", 0, 300, 5),
        ("a", 70, 80, 2),
        ("a", 360, 360, 1),
        ("a", 421, 430, 2),
        ("b", 0, 0, 1),
    )
    schema = "key string, first_time timestamp, last_time timestamp, n bigint"
    merged_df = merge_intervals(
        make_df(spark, schema, intervals), ["key"], timedelta(hours=1), {"n": F.sum}
    )
    assert_rows(
        merged_df, make_intervals(("a", 0, 360, 8), ("a", 421, 430, 2), ("b", 0, 0, 1))
    )
