"""Tests for parsing and formatting names, coordinates, timestamps and JSON."""

import hashlib
import math
from datetime import UTC, date, datetime
from functools import partial

from cairnwatch.functions import geo, json_text, text, times
from cairnwatch.functions.hashing import keyed_uniform
from tests.builders import NAN, START
from tests.functions.cases import assert_cases

utc = partial(datetime, tzinfo=UTC)


def test_name_key_only_lowercases_and_trims_spaces(spark):
    cases = [
        ("  BAITA Àlta ", "baita àlta"),
        ("\tBaita", "\tbaita"),
        (" ", ""),
        (None, None),
    ]
    assert_cases(spark, text.name_key, "name string", cases)


def test_strips_leading_and_trailing_unicode_whitespace(spark):
    cases = [("\t\u00a0Baita  Alta\n ", "Baita  Alta"), ("\u2003", ""), (None, None)]
    assert_cases(spark, text.strip_white_space, "name string", cases)


def test_formats_location_without_scientific_notation(spark):
    cases = [
        (46.5, 12.0, "46.5,12.0"),
        (0.0005, -0.00001234, "0.0005,-0.00001234"),
        (0.1 + 0.2, 0.001, "0.30000000000000004,0.001"),
        (None, None, ""),
    ]
    assert_cases(spark, text.location_text, "lat double, lon double", cases)


def test_parse_time_converts_iso_timestamps_to_utc(spark):
    cases = [
        ("2024-02-29T08:00:05.250000+00:00", utc(2024, 2, 29, 8, 0, 5, 250_000)),
        ("2024-03-01T00:30:00+02:00", utc(2024, 2, 29, 22, 30)),
        ("2024-03-01T23:30:00-01:30", utc(2024, 3, 2, 1)),
        ("2024-03-10T02:30:00", utc(2024, 3, 10, 2, 30)),
        ("2024-03-01T10:00:00.123456789Z", utc(2024, 3, 1, 10, 0, 0, 123_456)),
    ]
    assert_cases(spark, times.parse_time, "text string", cases)


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2024-03-01",
        "2024-03-01 10:00:00",
        "2024-03-01T10:00",
        "2023-02-29T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:00:60Z",
        "2024-03-01T10:00:00+25:00",
        "2024-03-01T10:00:00+0100",
        "2024-03-01T10:00:00Z\n",
        " 2024-03-01T10:00:00Z",
    ]
    assert_cases(
        spark, times.parse_time, "text string", [(v, None) for v in invalid_values]
    )


def test_record_time_falls_back_to_arrival_time(spark):
    cases = [
        ("2024-06-20T09:00:00Z", START, utc(2024, 6, 20, 9)),
        ("2024-06-20T09:00:00+00:00", START, START),
        ("2024-06-31T09:00:00Z", START, START),
        (None, START, START),
    ]
    assert_cases(spark, times.record_time, "text string, arrival timestamp", cases)


def test_timestamp_extraction_and_formatting_use_utc(spark):
    new_year = utc(2024, 1, 1, 0, 5, 9, 250_000)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 1)
    expected = {
        times.utc_date: (date(2024, 1, 1), date(1969, 12, 31)),
        times.utc_hour: (0, 23),
        times.hour_start: (utc(2024, 1, 1), utc(1969, 12, 31, 23)),
        times.catalog_time_text: ("2024-01-01T00:05:09Z", "1969-12-31T23:59:59Z"),
        times.event_time_text: (new_year.isoformat(), before_epoch.isoformat()),
    }
    for func, (first, second) in expected.items():
        assert_cases(
            spark, func, "at timestamp", [(new_year, first), (before_epoch, second)]
        )


def test_is_json_validates_entire_string(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', "[]", '"text"', "3"]
    # Synthetic inputs, intentionally malformed.
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1}}',
        "{} {}",
        "1,2",
        "{'a': 1}",
        "[NaN]",
        '1,"2"]',
    ]
    cases = [(value, value in valid) for value in valid + invalid]
    assert_cases(spark, json_text.is_json, "text string", cases)


def test_utf8_text_decodes_only_valid_utf8(spark):
    cases = [
        ("Città".encode(), "Città"),
        ("Città".encode("latin-1"), None),
        (None, None),
    ]
    assert_cases(spark, json_text.utf8_text, "value binary", cases)


def test_great_circle_distance(spark):
    km_per_degree = math.radians(1) * 6371
    cases = [
        (46.5, 11.8, 46.5, 11.8, 0.0),
        (46.0, 11.0, 47.0, 11.0, km_per_degree),
        (0.0, 179.5, 0.0, -179.5, km_per_degree),
        (90.0, 0.0, -90.0, 0.0, 180 * km_per_degree),
    ]
    assert_cases(
        spark, geo.distance_km, "a double, b double, c double, d double", cases
    )


def test_is_located_requires_two_finite_coordinates(spark):
    cases = [
        (0.0, 0.0, True),
        (None, 1.0, False),
        (1.0, NAN, False),
        (math.inf, 1.0, False),
    ]
    assert_cases(spark, geo.is_located, "lat double, lon double", cases)


def test_keyed_uniform_depends_only_on_seed_and_key(spark):
    def compute_expected(key):
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32

    cases = [(key, compute_expected(key)) for key in (0, 7, -3, 2**62)]
    assert_cases(spark, partial(keyed_uniform, 42), "key bigint", cases)
