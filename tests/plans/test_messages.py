"""Tests for message ingestion, quarantine and replay."""

import json
import math

import pyarrow.parquet as pq

from cairnwatch import schemas
from cairnwatch.plans import messages as jobs
from tests.builders import START, hut, make_message, make_messages_df, make_df
from tests.comparison import assert_rows, collect_rows

MEASUREMENT_FIELDS = {
    "timestamp": "2024-02-29T08:00:00Z",
    "temperature": 1,
    "humidity": 2,
    "wind_speed": 3,
}


def nan_to_none(value):
    if isinstance(value, dict):
        return {key: nan_to_none(nested_value) for key, nested_value in value.items()}
    return None if isinstance(value, float) and math.isnan(value) else value


def test_every_weather_message_is_landed_or_quarantined(spark, tmp_path):
    # The malformed messages are synthetic test data.
    invalid_utf8 = '{"hut_name": "Città"}'.encode("latin-1")
    payloads = [
        {
            "hut_name": " Baita ",
            "station_name": "Stazione",
            "weather_code": 3.0,
            **MEASUREMENT_FIELDS,
        },
        {"station_name": "", **MEASUREMENT_FIELDS, "humidity": "damp"},
        {"hut_name": "Baita", **MEASUREMENT_FIELDS, "timestamp": "yesterday"},
        "{}",
        '{"hut_name": "Baita"',
        invalid_utf8,
        None,
    ]
    messages = [
        make_message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    messages = make_messages_df(
        spark,
        [*messages, make_message(7, payloads[0], "Meteo"), make_message(8, "", None)],
    )

    landed_df = jobs.land_readings(messages, f"{tmp_path}/readings").read()
    assert_rows(
        landed_df.select(
            "message_id", "hut_name", "humidity", "wind_speed", "weather_code"
        ),
        [
            (0, " Baita ", 2.0, 3.0, 3),
            (1, "", None, 3.0, None),
            (2, "Baita", 2.0, 3.0, None),
        ],
    )
    assert_rows(
        jobs.quarantine_messages(messages, f"{tmp_path}/quarantine")
        .read()
        .drop("value_bytes"),
        [
            (1, "missing_measure", False, None),
            (2, "bad_time", False, None),
            (3, "no_name", True, b"{}"),
            (4, "malformed", True, b'{"hut_name": "Baita"'),
            (5, "malformed", True, invalid_utf8),
            (6, "malformed", True, None),
        ],
    )


def test_replayed_messages_match_archived_events(spark, rough_dir):
    archived_events = pq.read_table(f"{rough_dir}/weather_events.parquet").to_pylist()
    expected = {
        event["event_id"]: (
            "meteo",
            [(f, nan_to_none(event[f])) for f in schemas.EVENT_SCHEMA.names],
        )
        for event in archived_events
    }
    messages = collect_rows(jobs.archive_replay_messages(spark, rough_dir))
    assert len(messages) == len(archived_events)
    assert not any("\n" in value for *_, value in messages)
    assert {
        n: (topic, list(json.loads(value).items())) for n, topic, value in messages
    } == expected


def test_invalid_catalog_lines_are_quarantined_unchanged(spark, tmp_path):
    # The invalid lines are synthetic test data.
    invalid_lines = [
        json.dumps(hut(2))[:-1],
        json.dumps(hut("3")),
        json.dumps(hut(4.5)),
        " [] ",
    ]
    raw_lines = [*invalid_lines, json.dumps(hut(2**40) | {"beds": 12}), None, "", " \t"]
    lines = [
        (line_id, "huts.json", START, text) for line_id, text in enumerate(raw_lines)
    ]
    lines = make_df(
        spark, schemas.TAILED_LINE_SCHEMA, [*lines, (9, "weather.json", START, "{}")]
    )
    snapshot = jobs.load_catalog_lines(lines, str(tmp_path))
    assert_rows(snapshot.read(), [(4, *hut(2**40).values())])
    assert_rows(snapshot.read("quarantine"), enumerate(invalid_lines))
