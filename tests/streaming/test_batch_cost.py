"""Tests that a micro-batch reads and rewrites only affected partitions, regardless of history size."""

from contextlib import contextmanager
from pathlib import Path

from cairnwatch.streaming import deduplication, escalations, reconciliation, windows
from cairnwatch.streaming.runner import run_until_caught_up
from tests.builders import START, make_event, make_message, at_minute
from tests.comparison import assert_rows

HOURS = range(12)
FIRST_PARTITION = int(START.timestamp()) // 3600


@contextmanager
def only_hours_readable(table, hours):
    """Temporarily corrupt the hourly partitions outside `hours` so that reading them fails.

    Yields a set that is populated on exit with the hours written inside the block.
    """

    def get_partition_hour(file):
        return int(file.parent.name.removeprefix("partition=")) - FIRST_PARTITION

    existing_files = set(Path(table).rglob("*.parquet"))
    written_hours = set()
    backups = {
        file: file.read_bytes()
        for file in existing_files
        if get_partition_hour(file) in set(HOURS) - hours
    }
    for file, content in backups.items():
        # Deliberately zero out the file; its contents are restored below.
        file.write_bytes(bytes(len(content)))
    yield written_hours
    for file, content in backups.items():
        file.write_bytes(content)
    written_hours |= {
        get_partition_hour(file)
        for file in set(Path(table).rglob("*.parquet")) - existing_files
    } & {*HOURS}


def test_deduplication_prunes_partitions(spark, event_inbox, output):
    event_inbox.deliver([make_event(hour, 60 * hour) for hour in HOURS])
    run_until_caught_up(deduplication.deduplicate_events(event_inbox.stream, output))
    event_inbox.deliver([make_event(20, 2 * 60), make_event(21, 9 * 60 + 1)])
    with only_hours_readable(output, {2, 9}) as written_hours:
        run_until_caught_up(
            deduplication.deduplicate_events(event_inbox.stream, output)
        )
    assert written_hours == {9}
    assert (
        deduplication.open_distinct_readings_table(spark, output).read().count()
        == len(HOURS) + 1
    )


def test_escalations_prune_partitions(spark, event_inbox, output):
    history = [(60 * hour, name) for hour in HOURS for name in ("Alta", "Bassa")]
    event_inbox.deliver(
        [make_event(event_id, *reading) for event_id, reading in enumerate(history)]
    )
    run_until_caught_up(escalations.raise_alerts(event_inbox.stream, output))
    in_order = (50, 11 * 60 + 30, "Alta")
    out_of_order = (51, 10 * 60 + 30, "Bassa")
    event_inbox.deliver(
        [make_event(*reading, wind_speed=90.0) for reading in (in_order, out_of_order)]
    )
    with only_hours_readable(output, {10, 11}) as written_hours:
        run_until_caught_up(escalations.raise_alerts(event_inbox.stream, output))
    assert written_hours == {10, 11}
    assert_rows(
        escalations.read_alerts(spark, output).select("event_id"), [(50,), (51,)]
    )


def test_storm_watch_prunes_partitions(spark, event_inbox, output):
    event_inbox.deliver([make_event(hour, 60 * hour) for hour in HOURS])
    run_until_caught_up(windows.watch_storms(event_inbox.stream, output))
    event_inbox.deliver([make_event(20, 4 * 60, wind_speed=90.0)])
    with only_hours_readable(output, {2, 3, 4}) as written_hours:
        run_until_caught_up(windows.watch_storms(event_inbox.stream, output))
    assert written_hours == {2, 3, 4}
    storms_df = windows.read_storms(spark, output).drop("name_key")
    assert_rows(
        storms_df, [(at_minute(60 * hour), 4, 1, 90.0) for hour in written_hours]
    )


def test_reconciliation_prunes_partitions(spark, line_inbox, message_inbox, output):
    def make_payload(hour):
        return f'{{"hut_name": "Baita Alta", "timestamp": "{hour}"}}'

    def reconcile():
        run_until_caught_up(
            reconciliation.reconcile_deliveries(
                line_inbox.stream, message_inbox.stream, output
            )
        )

    line_inbox.deliver(
        [(n, "weather.json", at_minute(60 * n + 30), make_payload(n)) for n in HOURS]
    )
    reconcile()
    message_inbox.deliver(
        [
            make_message(1, make_payload(1), at=95),
            make_message(2, make_payload("other"), at=635),
        ]
    )
    with (
        only_hours_readable(f"{output}/history", {1, 10}),
        only_hours_readable(f"{output}/deliveries", {1}) as written_hours,
    ):
        reconcile()
    assert written_hours == {1}
    counts_df = reconciliation.read_deliveries(spark, output).select(
        "line_id", "deliveries"
    )
    assert_rows(counts_df, [(hour, int(hour == 1)) for hour in HOURS])
