"""Boundary tests for the time and value thresholds in per-hut time series reports."""

from datetime import date

import pytest

from cairnwatch import schemas
from cairnwatch.plans import feed_quality, hut_history
from cairnwatch.plans.catalog_history import build_hut_history
from cairnwatch.plans.readings import get_timed_readings
from tests.builders import (
    NAN,
    START,
    make_event,
    make_events_df,
    hut,
    make_huts_df,
    at_minute,
    make_df,
)
from tests.comparison import assert_rows

MICROSECOND_IN_MINUTES = 1 / 60_000_000
KEY, LEAP_DAY = "baita alta", date(2024, 2, 29)
GALE = {"wind_speed": 60.0}
STORM = {"wind_speed": 90.0}


@pytest.fixture
def readings(spark):
    return lambda *rows: get_timed_readings(make_events_df(spark, rows))


def test_episode_ends_on_lower_risk_or_gap_over_one_hour(readings):
    readings_df = readings(
        make_event(1, 0, **STORM),
        make_event(2, 60, wind_speed=95.0),
        make_event(3, 120 + MICROSECOND_IN_MINUTES, wind_speed=NAN, weather_code=95),
        make_event(4, 130),
        make_event(5, 130, **STORM),
    )
    episodes_df = hut_history.find_danger_episodes(readings_df).drop(
        "name_key", "started_at"
    )
    assert_rows(
        episodes_df,
        [
            (1, at_minute(60), 2, 95.0),
            (3, at_minute(120 + MICROSECOND_IN_MINUTES), 1, None),
            (5, at_minute(130), 1, 90.0),
        ],
    )


def test_risk_transition_spans_at_most_one_hour(readings):
    readings_df = readings(
        make_event(1, 0, **STORM),
        make_event(2, 0),
        make_event(3, 60),
        make_event(4, 70, **GALE),
        make_event(5, 131),
    )
    expected = [("2024-02", 0, 0, 1, 0.5), ("2024-02", 0, 1, 1, 0.5)]
    assert_rows(hut_history.count_risk_transitions(readings_df), expected)


def test_trailing_window_includes_both_bounds_and_tied_timestamps(readings):
    readings_df = readings(
        make_event(1, 0, temperature=15.0, humidity=80.0, **GALE),
        make_event(2, 180),
        make_event(3, 180, temperature=NAN, humidity=None),
        make_event(4, 180 + MICROSECOND_IN_MINUTES, temperature=9.0),
    )
    assert_rows(
        hut_history.compute_trailing_trend(readings_df),
        [
            (1, 1, 60.0, 80.0, 0.0),
            (2, 3, 60.0, 65.0, 5.0),
            (3, 3, 60.0, 65.0, None),
            (4, 3, 10.0, 50.0, 1.0),
        ],
    )


def test_hiking_window_is_earliest_longest_run_of_safe_daylight_hours(readings):
    safe_events = [
        make_event(hour, (hour - 8) * 60)
        for hour in (0, 8, 9, 10, 11, 12, 14, 15, 16, 17)
    ]
    windows_df = hut_history.find_hiking_windows(
        readings(*safe_events, make_event(99, 150, **GALE))
    )
    assert_rows(windows_df, [(KEY, LEAP_DAY, 8, 9, 7)])


def test_forward_fill_is_limited_to_two_hours(readings):
    readings_df = readings(
        make_event(1, 0, temperature=-3.0, wind_speed=None),
        make_event(2, 120, temperature=NAN),
        make_event(3, 120 + MICROSECOND_IN_MINUTES, temperature=None, wind_speed=NAN),
    )
    assert_rows(
        feed_quality.forward_fill(readings_df).drop("humidity"),
        [(1, -3.0, 5.0, 0, 1), (2, -3.0, 10.0, 1, 0), (3, 0.0, 10.0, 1, 1)],
    )


def test_outliers_are_more_than_twenty_degrees_from_median(readings):
    temperatures = (-99.9, -15.0, 4.0, 6.0, 25.004, 25.01, NAN)
    readings_df = readings(
        *(make_event(n, n, temperature=value) for n, value in enumerate(temperatures))
    )
    expected = [(0, KEY, -99.9, 5.0, -104.9), (5, KEY, 25.01, 5.0, 20.01)]
    assert_rows(feed_quality.find_temperature_outliers(readings_df), expected)


def test_readings_with_same_arrival_time_are_not_out_of_order(readings):
    readings_df = readings(
        make_event(1, 61, received_at=at_minute(60)),
        make_event(2, 0, received_at=at_minute(60)),
        make_event(3, 0, received_at=at_minute(61)),
    )
    assert_rows(
        feed_quality.summarize_delivery_lag(readings_df),
        [(LEAP_DAY, 3, 1, 2, 1, 3660.0, 1)],
    )


def test_hut_is_stale_after_two_hours(spark, readings):
    names = ("Puntuale", "Muta", "Mai", "Rifugio Escluso")
    catalog_df = make_huts_df(
        spark, [hut(hut_id, name) for hut_id, name in enumerate(names)]
    )
    readings_df = readings(
        make_event(1, -120, "Puntuale"),
        make_event(2, -120 - MICROSECOND_IN_MINUTES, "Muta"),
    )
    stale_df = feed_quality.find_stale_huts(catalog_df, readings_df, START)
    assert_rows(stale_df.select("name", "readings"), [("Muta", 1), ("Mai", 0)])


def test_hut_history_adds_version_only_when_record_changes(spark):
    name_updates = [
        (0, "Vecchia"),
        (10, "Vecchia"),
        (20, "Refuso"),
        (20, None),
        (30, "Vecchia"),
    ]
    records = [
        (7, name, 46.5, 11.8, None, at_minute(minute), n)
        for n, (minute, name) in enumerate(name_updates)
    ]
    versions_df = build_hut_history(
        make_df(spark, schemas.CATALOG_UPDATE_SCHEMA, records)
    )
    assert_rows(
        versions_df.select("version", "name", "valid_from", "valid_to"),
        [
            (1, "Vecchia", START, at_minute(20)),
            (2, None, at_minute(20), at_minute(30)),
            (3, "Vecchia", at_minute(30), None),
        ],
    )
