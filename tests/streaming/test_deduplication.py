"""Correctness and performance tests for streaming deduplication."""

import pytest
from pyspark.sql import functions as F

from cairnwatch.streaming.deduplication import (
    deduplicate_events,
    open_distinct_readings_table,
    find_new_rows,
)
from cairnwatch.streaming.runner import run_until_caught_up
from tests.builders import NAN, START, make_event, make_df
from tests.comparison import assert_rows, collect_rows
from tests.costs import measured

PAIR_SCHEMA = "name string, region string"


@pytest.mark.parametrize("broadcasts", [True, False])
def test_keeps_distinct_rows_on_hash_collision(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    colliding_rows = [("Alta", None), (None, "Alta")]
    assert (
        len(
            set(
                collect_rows(
                    make_df(spark, PAIR_SCHEMA, colliding_rows).select(F.xxhash64("*"))
                )
            )
        )
        == 1
    )

    new_rows = [
        *colliding_rows,
        ("Bassa", None),
        ("Alta", "Nord"),
        ("Cima", "Sud"),
        (None, None),
    ]
    stored_rows = [(None, "Bassa"), ("Alta", "Sud"), ("Lago", "Sud")]
    incoming_rows = [
        *new_rows,
        *[("Cima", "Sud"), (None, None), ("Alta", "Sud")] * 3,
        ("Lago", "Sud"),
    ]
    assert_rows(
        find_new_rows(
            make_df(spark, PAIR_SCHEMA, incoming_rows),
            make_df(spark, PAIR_SCHEMA, stored_rows),
        ),
        new_rows,
    )


def test_unique_rows_are_not_shuffled(spark):
    incoming_df = spark.range(0, 400, 1, 4).withColumn(
        "home", (F.col("id") / 100).cast("int")
    )
    new_df = find_new_rows(incoming_df, incoming_df.filter("id < 10"))
    rows = new_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(10, 400))
    assert len({(row.home, row.task) for row in rows}) == 4


def test_batch_is_not_rescanned_to_find_affected_periods(
    spark, tmp_path, event_inbox, output
):
    batch_size = 2000
    event_inbox.deliver([make_event(0)])
    run_until_caught_up(deduplicate_events(event_inbox.stream, output))
    event_inbox.deliver([make_event(i, i / 10) for i in range(batch_size)])
    with measured(spark, tmp_path) as metrics:
        totals = run_until_caught_up(deduplicate_events(event_inbox.stream, output))
    assert totals == {"input_rows": batch_size}
    assert batch_size <= metrics.rows_read < 4.5 * batch_size
    assert open_distinct_readings_table(spark, output).read().count() == batch_size


def test_handles_empty_batches_nulls_and_duplicate_ids(spark, event_inbox, output):
    edge_cases = [
        make_event(1, timestamp=None),
        make_event(1, name="", location=None),
        make_event(2, humidity=NAN),
    ]
    for batch in (
        [],
        edge_cases * 2,
        [make_event(3, name=None)],
        [*edge_cases, make_event(2, timestamp="noon")],
    ):
        event_inbox.deliver(batch)
        run_until_caught_up(deduplicate_events(event_inbox.stream, output))
    assert_rows(
        open_distinct_readings_table(spark, output)
        .read()
        .select("timestamp", "hut_name", "humidity", "lat"),
        [
            (None, "Baita Alta", 50.0, 46.5),
            ("noon", "Baita Alta", 50.0, 46.5),
            (START.isoformat(), "", 50.0, None),
            (START.isoformat(), "Baita Alta", None, 46.5),
        ],
    )
