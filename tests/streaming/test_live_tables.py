"""Tests that streaming table contents are unaffected by arrival order, restarts and crashes."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from cairnwatch.sources.merge_table import ARCHIVE_PERIOD
from cairnwatch.sources.tables import read_table
from cairnwatch.streaming import (
    deduplication,
    escalations,
    live_tables,
    reconciliation,
    windows,
)
from cairnwatch.streaming.deduplication_sql import STREAM_DEDUPLICATED_READINGS
from cairnwatch.streaming.escalations_sql import STREAM_RISK_ESCALATIONS
from cairnwatch.streaming.live_tables_sql import (
    STREAM_CATALOG_UPSERT,
    STREAM_HUT_STATUS,
)
from cairnwatch.streaming.reconciliation_sql import STREAM_DELIVERY_RECONCILIATION
from cairnwatch.streaming.runner import run_until_caught_up
from cairnwatch.streaming.windows_sql import (
    STREAM_REGION_HOURLY_RISK,
    STREAM_REPORTING_SESSIONS,
    STREAM_SLIDING_STORM_WATCH,
)
from tests.builders import NAN, START, make_event, make_message, at_minute
from tests.comparison import assert_matches_sql, assert_rows
from tests.streaming.crashes import lose_last_commit

LOADS = 4
GALE = {"wind_speed": 60.0}
STORM = {"wind_speed": 90.0}


def with_long_periods(job):
    """Configure the job to use ARCHIVE_PERIOD, since each test batch spans the whole year."""
    return partial(job, period=ARCHIVE_PERIOD)


@pytest.fixture
def stream_in_disorder(rough_dir, output):
    """Run a job on randomly ordered rows, restarting after each batch and simulating one crash."""

    def run_job(job, **inboxes):
        rows_by_table = {}
        for name in inboxes:
            rows_by_table[name] = pq.read_table(
                f"{rough_dir}/{name}.parquet"
            ).to_pylist()
            random.Random(0).shuffle(rows_by_table[name])
        for batch_index in range(LOADS):
            for name, inbox in inboxes.items():
                inbox.deliver(rows_by_table[name][batch_index::LOADS])
            run_until_caught_up(
                job(*(inbox.stream for inbox in inboxes.values()), output)
            )
            if batch_index == 1:
                lose_last_commit(f"{output}/_progress")

    return run_job


def test_hut_status(spark, stream_in_disorder, event_inbox, output, rough_dir):
    stream_in_disorder(live_tables.track_hut_status, weather_events=event_inbox)
    assert_matches_sql(
        live_tables.status_table(spark, output).read(), STREAM_HUT_STATUS, rough_dir
    )


def test_live_catalog(spark, stream_in_disorder, message_inbox, output, rough_dir):
    stream_in_disorder(live_tables.track_catalog, messages=message_inbox)
    catalog_df = live_tables.live_catalog(spark, output).read()
    assert_matches_sql(catalog_df, STREAM_CATALOG_UPSERT, rough_dir)


def test_distinct_readings(spark, stream_in_disorder, event_inbox, output, rough_dir):
    job = with_long_periods(deduplication.deduplicate_events)
    stream_in_disorder(job, weather_events=event_inbox)
    readings_df = deduplication.open_distinct_readings_table(spark, output).read()
    assert_matches_sql(readings_df, STREAM_DEDUPLICATED_READINGS, rough_dir)


def test_hourly_risk(spark, stream_in_disorder, event_inbox, output, rough_dir):
    def job(events_df, output_dir):
        catalog_df = read_table(spark, rough_dir, "huts")
        return windows.count_hourly_risk(
            events_df, catalog_df, output_dir, ARCHIVE_PERIOD
        )

    stream_in_disorder(job, weather_events=event_inbox)
    counts_df = windows.hourly_risk_table(spark, output).read()
    assert_matches_sql(counts_df, STREAM_REGION_HOURLY_RISK, rough_dir)


def test_storm_watch(spark, stream_in_disorder, event_inbox, output, rough_dir):
    stream_in_disorder(
        with_long_periods(windows.watch_storms), weather_events=event_inbox
    )
    storms_df = windows.read_storms(spark, output)
    assert_matches_sql(storms_df, STREAM_SLIDING_STORM_WATCH, rough_dir)


def test_reporting_sessions(spark, stream_in_disorder, event_inbox, output, rough_dir):
    stream_in_disorder(windows.track_sessions, weather_events=event_inbox)
    sessions_df = windows.session_table(spark, output).read()
    assert_matches_sql(sessions_df, STREAM_REPORTING_SESSIONS, rough_dir)


def test_escalations(spark, stream_in_disorder, event_inbox, output, rough_dir):
    stream_in_disorder(
        with_long_periods(escalations.raise_alerts), weather_events=event_inbox
    )
    assert_matches_sql(
        escalations.read_alerts(spark, output), STREAM_RISK_ESCALATIONS, rough_dir
    )


def test_deliveries(
    spark, stream_in_disorder, line_inbox, message_inbox, output, rough_dir
):
    job = with_long_periods(reconciliation.reconcile_deliveries)
    stream_in_disorder(job, tailed_lines=line_inbox, messages=message_inbox)
    deliveries_df = reconciliation.read_deliveries(spark, output)
    assert_matches_sql(deliveries_df, STREAM_DELIVERY_RECONCILIATION, rough_dir)


def test_late_events_update_and_retract_alerts(spark, event_inbox, output):
    minutes_per_month = 30 * 24 * 60
    batches_and_alerts = [
        ([make_event(9, name=None)], []),
        ([make_event(1, -minutes_per_month)], []),
        ([make_event(2, 30, **STORM)], [(2, 0, 2)]),
        ([make_event(3, 10, **GALE)], [(3, 0, 1), (2, 1, 2)]),
        (
            [make_event(4, 20, **STORM), make_event(5, 25, received_at=at_minute(146))],
            [(3, 0, 1), (4, 1, 2)],
        ),
    ]
    for batch, expected in batches_and_alerts:
        event_inbox.deliver(batch)
        run_until_caught_up(escalations.raise_alerts(event_inbox.stream, output))
        alerts_df = escalations.read_alerts(spark, output)
        assert_rows(
            alerts_df.select("event_id", "previous_class", "risk_class"), expected
        )


def test_delivery_window_spans_read_time_to_deadline_inclusive(
    spark, line_inbox, message_inbox, output
):
    line = '{"hut_name": "Baita Alta", "timestamp": "noon"}'
    line_inbox.deliver([(1, "weather.json", START, line)])
    batches_and_results = [
        (
            [make_message(1, line, at=-0.01), make_message(2, line, at=10.01)],
            (1, 0, None, "missing"),
        ),
        ([make_message(3, line, at=10)], (1, 1, at_minute(10), "delivered")),
        ([make_message(4, line, at=0)], (1, 2, START, "duplicated")),
    ]
    for batch, expected in batches_and_results:
        message_inbox.deliver(batch)
        run_until_caught_up(
            reconciliation.reconcile_deliveries(
                line_inbox.stream, message_inbox.stream, output
            )
        )
        assert_rows(reconciliation.read_deliveries(spark, output), [expected])


def test_deduplicates_regardless_of_lateness_or_event_time(spark, event_inbox, output):
    future_event = make_event(7, 10**6, received_at=START)
    invalid_time_event = make_event(8, timestamp="noon")
    batches = [
        [
            make_event(1, humidity=NAN),
            make_event(3, 600),
            future_event,
            invalid_time_event,
        ],
        [
            make_event(2, humidity=None),
            make_event(4, 600),
            make_event(6, 5),
            future_event,
            invalid_time_event,
        ],
    ]
    for batch in batches:
        event_inbox.deliver(batch)
        run_until_caught_up(
            deduplication.deduplicate_events(event_inbox.stream, output)
        )
    deduplicated_df = (
        deduplication.open_distinct_readings_table(spark, output)
        .read()
        .select("timestamp")
    )
    assert_rows(
        deduplicated_df,
        [
            ("noon",),
            *((at_minute(minute).isoformat(),) for minute in (0, 5, 600, 10**6)),
        ],
    )
