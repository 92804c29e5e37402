"""Tests for planning weather requests and parsing the responses into events."""

import json

import pytest

from cairnwatch import schemas
from cairnwatch.plans import collection
from cairnwatch.plans.collection_audit import find_skipped_huts
from tests.builders import START, hut, make_huts_df, make_df
from tests.comparison import assert_rows, collect_rows


def make_reading(temperature):
    return {"current": {"temperature_2m": temperature}}


def make_responses_df(spark, *responses):
    """Build a weather response DataFrame from (cycle_id, batch_id, status, body) tuples."""
    rows = [
        (*batch_key, START, status, json.dumps(body))
        for *batch_key, status, body in responses
    ]
    return make_df(spark, schemas.WEATHER_RESPONSE_SCHEMA, rows)


@pytest.fixture(scope="module")
def polled(spark):
    """Return polled huts, with huts 0 to 3 in batch 0 and huts 4 and 5 in batch 1."""
    return make_df(
        spark,
        schemas.POLLED_HUT_SCHEMA,
        [(hut_id, *divmod(hut_id, 4)) for hut_id in range(6)],
    )


@pytest.fixture(scope="module")
def catalog(spark):
    return make_huts_df(
        spark, [hut(number, f"Baità {number}", region=None) for number in range(5)]
    )


def test_batches_are_ordered_by_region_priority_then_hut_id(spark, tmp_path):
    boxes_df = make_df(spark, schemas.REGION_BOX_SCHEMA, [(7, "Nord"), (3, "Sud")])
    regions = {1: None, 2: "Nord", 3: "Sud", 4: "Altrove", 5: "Sud"}
    huts = [
        hut(hut_id, lat=float(hut_id), region=region)
        for hut_id, region in regions.items()
    ]
    catalog_df = make_huts_df(spark, [*huts, hut(6, "Baita Chiusa")])
    plan = collection.plan_requests(
        catalog_df, boxes_df, str(tmp_path), ["CHIUSA"], batch_size=2
    )
    assert_rows(plan.read(), [(3, 0, 0), (5, 0, 1), (2, 1, 0), (1, 1, 1), (4, 2, 0)])
    assert_rows(
        plan.read("requests"),
        [
            (0, 2, [3, 5], "3.0,5.0", "11.8,11.8"),
            (1, 2, [2, 1], "2.0,1.0", "11.8,11.8"),
            (2, 1, [4], "4.0", "11.8"),
        ],
    )


def test_events_and_skipped_huts_cover_every_poll_once(spark, polled, catalog):
    duplicate_response = (
        1,
        0,
        200,
        [make_reading(1), {"current": {}}, make_reading(None)],
    )
    responses_df = make_responses_df(
        spark,
        duplicate_response,
        duplicate_response,
        (1, 1, 200, [make_reading("n/a"), make_reading(6), make_reading(7)]),
        (2, 0, 429, [make_reading(8)]),
        (2, 1, 200, make_reading(9)),
        (5, 1, None, None),
    )
    events_df = collection.build_weather_events(responses_df, polled, catalog)
    assert_rows(
        events_df.select("cycle_id", "hut_id", "temperature"),
        [(1, 0, 1.0), (1, 2, None), (1, 4, None), (2, 4, 9.0)],
    )
    assert_rows(
        find_skipped_huts(responses_df, polled, catalog).drop("batch_id"),
        [
            (1, 1, "empty_reading"),
            (1, 3, "short_answer"),
            (1, 5, "not_in_catalog"),
            *((2, hut_id, "rate_limited") for hut_id in range(4)),
            (2, 5, "short_answer"),
            *((5, hut_id, "not_requested") for hut_id in range(4)),
            *((5, hut_id, "failed") for hut_id in (4, 5)),
        ],
    )


def test_double_encoded_json_is_not_parsed_as_reading(spark, polled, catalog):
    double_encoded = {"current": json.dumps({"temperature_2m": 7})}
    responses_df = make_responses_df(
        spark,
        (1, 0, 200, [double_encoded, make_reading(2), make_reading("3")]),
        (
            2,
            0,
            200,
            [
                json.dumps(make_reading(7)),
                double_encoded,
                make_reading(4),
                {"current": [{"a": 1}]},
            ],
        ),
    )
    events_df = collection.build_weather_events(responses_df, polled, catalog)
    expected = [(1, 1, 2.0), (1, 2, None), (2, 2, 4.0)]
    assert_rows(events_df.select("cycle_id", "hut_id", "temperature"), expected)


def test_rerunning_cycle_overwrites_only_its_partition(
    spark, polled, catalog, tmp_path
):
    first_run_df = make_responses_df(
        spark, *((cycle, 0, 200, [make_reading(cycle)] * 2) for cycle in (1, 2, 3))
    )
    collection.collect_events(first_run_df, polled, catalog, str(tmp_path))
    old_files = set(tmp_path.glob("cycle_id=2/part-*"))

    rerun_df = make_responses_df(
        spark, (2, 0, 200, [make_reading(20)]), (3, 0, 429, None)
    )
    coverage_df = collection.collect_events(rerun_df, polled, catalog, str(tmp_path))
    assert_rows(
        coverage_df,
        [(1, 1, 0, 2, 6, 2 / 6), (2, 1, 0, 1, 6, 1 / 6), (3, 1, 1, 0, 6, 0.0)],
    )
    stored_df = collection.read_collected_events(spark, str(tmp_path))
    assert sorted(collect_rows(stored_df, "cycle_id", "temperature")) == [
        (1, 1),
        (1, 1),
        (2, 20),
    ]

    assert [file.stat().st_size for file in tmp_path.glob("cycle_id=3/part-*")] == [0]
    (new_file,) = set(tmp_path.glob("cycle_id=2/part-*")) - old_files
    assert '"hut_name":"Baità 0","region":"Unknown"' in new_file.read_text("utf-8")
    assert '"humidity":null' in new_file.read_text("utf-8")
