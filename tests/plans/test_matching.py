"""Tests for duplicate name resolution, fuzzy name matching and as-of catalog joins."""

from cairnwatch.plans import matching
from cairnwatch.plans.readings_sql import NAMED_HUTS, NAMED_READINGS
from tests.builders import (
    NAN,
    make_event,
    make_events_df,
    hut,
    make_huts_df,
    make_message,
    make_messages_df,
)
from tests.comparison import assert_rows, collect_sql_rows
from tests.edit_distance import edit_distance


def test_resolves_duplicate_hut_names_by_distance(spark):
    huts = [hut(3, lat=45.0), hut(2), hut(1, "BAITA ALTA"), hut(4, "Sola", lat=-40.0)]
    readings = [
        make_event(1),
        make_event(2, location={"lat": 10.0, "lon": 11.8}),
        make_event(3, location={"lat": 46.5, "lon": NAN}),
        make_event(4, name="Sola", location=None),
        make_event(5, name="Ignota"),
        make_event(6, name=None),
    ]
    resolved_df = matching.resolve_huts(
        make_events_df(spark, readings), make_huts_df(spark, huts)
    )
    assert_rows(
        resolved_df.withColumn("distance_km", resolved_df.distance_km.cast("int")),
        [
            (1, 3, 1, 0),
            (2, 3, 3, 3891),
            (3, 3, None, None),
            (4, 1, 4, None),
            (5, 0, None, None),
        ],
    )


def test_as_of_join_uses_catalog_entry_valid_at_arrival_time(spark):
    entries = [
        (10, hut(1), 10),
        (12, hut(2), 20),
        (11, hut(3), 20),
        (13, hut(2, "Nuova"), 25),
    ]
    messages = [
        make_message(message_id, entry, "rifugi", minute)
        for message_id, entry, minute in entries
    ]
    messages += [
        make_message(n, {"hut_name": "baita alta"}, at=minute)
        for n, minute in enumerate((9, 10, 19, 30))
    ]
    matched_df = matching.join_catalog_as_of(make_messages_df(spark, messages))
    assert_rows(
        matched_df.select("message_id", "hut_id"), [(0, None), (1, 1), (2, 1), (3, 2)]
    )


def test_suggests_closest_name_within_two_edits(spark):
    huts = [hut(2, "Baita Alta"), hut(1, "Baita Alba"), hut(3, "Città"), hut(4, "Ca")]
    names = [
        "Baita Alta",
        "Baita Ala",
        " BAITA ALA",
        "Biata Alta",
        "Citta\u0300",
        "",
        "Lontana",
    ]
    readings_df = make_events_df(
        spark, [make_event(event_id, name=name) for event_id, name in enumerate(names)]
    )
    assert_rows(
        matching.suggest_hut_names(readings_df, make_huts_df(spark, huts)),
        [
            ("baita ala", 2, 1, 1),
            ("biata alta", 1, 2, 2),
            ("citta\u0300", 1, 3, 2),
            ("", 1, 4, 2),
            ("lontana", 1, None, None),
        ],
    )


def test_suggestions_match_brute_force(spark, rough_dir):
    hut_ids = dict(
        collect_sql_rows(
            f"SELECT name_key, min(hut_id) FROM {NAMED_HUTS} GROUP BY 1", rough_dir
        )
    )
    reading_counts = dict(
        collect_sql_rows(
            f"SELECT name_key, count(*) FROM {NAMED_READINGS} GROUP BY 1", rough_dir
        )
    )
    expected = []
    for name in reading_counts.keys() - hut_ids.keys():
        # Prune candidates: two edits change a name's set of characters by at most four elements.
        candidates = [
            hut_name for hut_name in hut_ids if len(set(name) ^ set(hut_name)) <= 4
        ]
        distance, hut_id = min(
            ((edit_distance(name, c), hut_ids[c]) for c in candidates), default=(3, 0)
        )
        expected.append(
            (
                name,
                reading_counts[name],
                *((hut_id, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_rows(matching.unmatched_name_suggestions(spark, rough_dir), expected)
