"""Tests for rebalancing rows across partitions."""

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from cairnwatch.operators.rows import rebalance_by
from tests.comparison import collect_rows
from tests.settings import changed_setting

SKEWED_DAY = 0


def get_day_task_assignments(spark, num_partitions):
    """Rebalance data with half the rows on one day and return its (day, partition ID) pairs."""
    input_df = spark.range(0, 40_000, 1, num_partitions)
    day = F.when(F.col("id") % 2 == 0, SKEWED_DAY).otherwise(F.col("id") % 100)
    rebalanced_df = rebalance_by(input_df.withColumn("day", day), "day")
    return {
        row[1:]
        for row in collect_rows(rebalanced_df, "id", "day", F.spark_partition_id())
    }


@pytest.mark.parametrize("partitions", [2, 32])
def test_only_skewed_day_is_split_regardless_of_input_partition_count(
    spark, partitions
):
    with changed_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "60k"
    ):
        assignments = get_day_task_assignments(spark, partitions)
    partitions_per_day = Counter(day for day, _ in assignments)
    assert partitions_per_day[SKEWED_DAY] > 1
    assert median(partitions_per_day.values()) == 1
