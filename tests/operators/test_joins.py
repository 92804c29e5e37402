"""Tests that broadcast and salted joins return the same rows as a plain join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairnwatch.operators import joins
from cairnwatch.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    unmatched,
)
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 100)
    return spark.range(40_000).select("id", key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(0, "first"), (0, "second"), (1, "one"), (None, "none"), (500, "unused")]
    return make_df(spark, "key bigint, label string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_result_matches_plain_join(skewed, lookup, join, how):
    assert_rows(
        join(skewed, lookup, ["key"], how),
        collect_rows(skewed.join(lookup, "key", how)),
    )


@pytest.mark.usefixtures("no_broadcasts", "no_coalescing")
def test_join_spreads_hot_key_across_partitions(skewed, lookup):
    joined_rows = collect_rows(
        lookup_join(skewed, lookup, ["key"]), "key", F.spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in joined_rows if key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_broadcast_requires_measured_size_within_threshold(lookup, monkeypatch):
    assert fits_broadcast(lookup)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50)
    assert not fits_broadcast(lookup)
    assert fits_broadcast(lookup.limit(0))


def test_broadcast_check_rejects_large_files_without_scanning(
    lookup, tmp_path, monkeypatch
):
    table_path = f"{tmp_path}/a table"
    lookup.write.parquet(table_path)
    unreadable_df = lookup.sparkSession.read.parquet(table_path).filter(
        F.raise_error("read").isNull()
    )
    monkeypatch.setattr(joins, "MEASURED_FILE_BYTES", 100)
    assert not fits_broadcast(unreadable_df)


def test_unmatched_is_equivalent_to_anti_join(skewed, lookup):
    counts_df = skewed.groupBy("key").count()
    assert_rows(
        unmatched(counts_df, lookup, ["key"]),
        collect_rows(counts_df.join(lookup, "key", "anti")),
    )
