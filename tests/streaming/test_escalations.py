"""Tests for risk escalation alerts: performance, edge cases and failures between table merges."""

import pytest
from pyspark.errors import StreamingQueryException

from cairnwatch.sources.merge_table import MergeTable
from cairnwatch.streaming.escalations import raise_alerts, read_alerts
from cairnwatch.streaming.runner import run_until_caught_up
from tests.builders import make_event
from tests.comparison import assert_rows
from tests.costs import measured

GALE = {"wind_speed": 60.0}
STORM = {"wind_speed": 90.0}


@pytest.fixture
def alerts_after(spark, event_inbox, output):
    def process_batches(*batches):
        for batch in batches:
            event_inbox.deliver(batch)
        run_until_caught_up(raise_alerts(event_inbox.stream, output))
        return read_alerts(spark, output).select(
            "event_id", "previous_class", "risk_class"
        )

    return process_batches


def test_limits_batch_scans_and_does_not_rewrite_stored_transitions(
    spark, tmp_path, alerts_after
):
    batch_size = 2000
    readings = [make_event(i, i / 100) for i in range(2 * batch_size)]
    alerts_after(readings[:batch_size])
    with measured(spark, tmp_path) as in_order_metrics:
        alerts_after(readings[batch_size:])
    assert batch_size <= in_order_metrics.rows_read < 7 * batch_size
    assert in_order_metrics.rows_shuffled < 3 * batch_size

    with measured(spark, tmp_path) as late_event_metrics:
        alerts_df = alerts_after([make_event(-1, 39.9, **STORM)])
    assert len(readings) <= late_event_metrics.rows_read < 2 * len(readings)
    assert_rows(alerts_df, [(-1, 0, 2)])


def test_does_not_modify_session_config(spark, alerts_after):
    original_conf = spark.conf.getAll
    alerts_after([make_event(1)])
    assert spark.conf.getAll == original_conf


def test_handles_empty_batches_nulls_and_duplicate_ids(alerts_after):
    assert_rows(alerts_after([]), [])
    invalid_events = [
        make_event(7, name=None, **STORM),
        make_event(8, timestamp=None),
        make_event(9, timestamp="noon"),
    ]
    blank_name_events = [
        make_event(5, 0, "", wind_speed=None),
        make_event(6, 10, " ", **GALE),
    ]
    duplicate_events = [make_event(1), make_event(2, 30, **STORM)] * 2
    assert_rows(
        alerts_after([*invalid_events, *blank_name_events, *duplicate_events]),
        [(2, 0, 2), (6, 0, 1)],
    )
    assert_rows(alerts_after([make_event(3, 40, **STORM)] * 2), [(2, 0, 2), (6, 0, 1)])


def test_repeated_corrections_use_latest_version_of_transition(alerts_after):
    assert_rows(alerts_after([make_event(1), make_event(2, 50, **GALE)]), [(2, 0, 1)])
    assert_rows(alerts_after([make_event(3, 10, **STORM)]), [(3, 0, 2)])
    assert_rows(
        alerts_after([make_event(4, 20, **GALE), make_event(5, 30)]),
        [(3, 0, 2), (2, 0, 1)],
    )


@pytest.mark.parametrize("merges_done", [1, 2])
def test_failure_between_table_merges_does_not_lose_alerts(
    alerts_after, monkeypatch, merges_done
):
    alerts_after([make_event(1), make_event(2, 30, **GALE)])
    original_merge = MergeTable.merge
    completed_merges = []

    def merge_or_fail(table, *args):
        if len(completed_merges) == merges_done:
            raise OSError("This failure is made up for the test.")
        completed_merges.append(original_merge(table, *args))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(MergeTable, "merge", merge_or_fail)
        alerts_after([make_event(3, 20, **STORM), make_event(4, 90, **STORM)])
    assert_rows(alerts_after(), [(3, 0, 2), (4, 1, 2)])
    assert_rows(alerts_after([make_event(5, 100, **STORM)]), [(3, 0, 2), (4, 1, 2)])
