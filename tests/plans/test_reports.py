"""Tests for the risk reports, using hand-computed cases on both sides of each threshold."""

from math import degrees

from cairnwatch import schemas
from cairnwatch.plans import hut_history, matching, neighbours, risk_reports
from cairnwatch.plans.readings import get_named_readings, get_timed_readings
from cairnwatch.plans.scoring import assess_risk, with_time_columns
from tests.builders import (
    NAN,
    START,
    make_event,
    make_events_df,
    hut,
    make_huts_df,
    at_minute,
    make_node,
    make_df,
)
from tests.comparison import assert_rows

GALE = {"wind_speed": 60.0}
STORM = {"wind_speed": 90.0}
MIDNIGHT = 16 * 60


def make_timed_readings(spark, rows):
    return get_timed_readings(make_events_df(spark, rows))


def make_assessed_readings(spark, rows):
    return assess_risk(
        with_time_columns(get_named_readings(make_events_df(spark, rows)), START)
    )


def make_hut_offset_north(hut_id, offset_km):
    """Build a hut named after its ID, located `offset_km` north of the default location."""
    return hut(hut_id, str(hut_id), lat=46.5 + degrees(offset_km / 6371))


def test_daily_weather_aggregation_with_tied_weather_codes(spark):
    codes = [3, 61, 3, 61, 80, None, None, None]
    temperatures = [-4.0, 2.0, 8.0, NAN, None, 2.0, 2.0, 2.0]
    rows = [
        make_event(n, n, weather_code=codes[n], temperature=temperatures[n])
        for n in range(8)
    ]
    daily_df = hut_history.aggregate_daily_weather(
        make_timed_readings(spark, [*rows, make_event(9, MIDNIGHT, weather_code=None)])
    )
    assert_rows(
        daily_df.drop("name_key"),
        [
            (START.date(), 8, -4.0, 2.0, 8.0, 10.0, 61, 2),
            (at_minute(MIDNIGHT).date(), 1, 10.0, 10.0, 10.0, 10.0, None, 0),
        ],
    )


def test_rollup_counts_distinct_huts_at_every_level(spark):
    rows = [
        make_event(1, **STORM),
        make_event(2, MIDNIGHT),
        make_event(3, MIDNIGHT - 1, "Altra", region=None),
    ]
    assert_rows(
        risk_reports.build_risk_rollup(make_timed_readings(spark, rows)),
        [
            ("region_month", "Nord", "2024-02", 1, 0, 0, 1, 1, 1.0),
            ("region_month", "Nord", "2024-03", 1, 1, 0, 0, 1, 0.0),
            ("region_month", "Unknown", "2024-02", 1, 1, 0, 0, 1, 0.0),
            ("region", "Nord", "ALL", 2, 1, 0, 1, 1, 0.5),
            ("region", "Unknown", "ALL", 1, 1, 0, 0, 1, 0.0),
            ("month", "ALL", "2024-02", 2, 1, 0, 1, 2, 0.5),
            ("month", "ALL", "2024-03", 1, 1, 0, 0, 1, 0.0),
            ("all", "ALL", "ALL", 3, 2, 0, 1, 2, 1 / 3),
        ],
    )


def test_ranking_counts_distinct_hours_and_returns_top_ten(spark):
    rows = [make_event(n, 0, str(n), **STORM) for n in range(1, 13)] + [
        make_event(0, 0, "0", **GALE)
    ]
    rows += [
        make_event(20, 59, "11", **STORM),
        make_event(21, 60, "12", **STORM),
        make_event(22, 120, "12"),
    ]
    catalog_df = make_huts_df(
        spark, [make_hut_offset_north(hut_id, 0) for hut_id in range(13)]
    )
    ranking_df = risk_reports.rank_huts_by_danger(
        make_timed_readings(spark, rows), catalog_df
    ).drop("region", "name")
    assert_rows(ranking_df, [(1, 12, 2, 3), *((n + 1, n, 1, 1) for n in range(1, 10))])


def test_counts_advice_and_audience_by_hour(spark):
    rows = [make_event(1), make_event(2, wind_speed=25.0), make_event(3, **STORM)]
    rows += [make_event(4, 9 * 60), make_event(5, 9 * 60, **GALE)]
    assert_rows(
        risk_reports.compute_advice_distribution(make_assessed_readings(spark, rows)),
        [("Nord", 8, 3, 0, 0, 1, 2, 1, 1, 1), ("Nord", 17, 2, 1, 1, 0, 0, 1, 0, 1)],
    )


def test_elevations_are_strictly_parsed_and_binned(spark):
    elevation_tags = [
        "1999.9",
        "2000",
        "2499 m",
        "2500",
        "2140,5",
        "ca. 2140",
        "2140m",
        "12345",
    ]
    nodes = [make_node(node_id, ele=ele) for node_id, ele in enumerate(elevation_tags)]
    readings_df = make_assessed_readings(
        spark, [make_event(1), make_event(2, temperature=-9.0, humidity=71.0)]
    )
    catalog_df = make_huts_df(spark, map(hut, range(len(elevation_tags) + 1)))
    nodes_df = make_df(spark, schemas.MAP_NODE_SCHEMA, 2 * nodes)
    assert_rows(
        risk_reports.count_hazards_by_elevation(readings_df, catalog_df, nodes_df),
        [(1500, 1, 2, 1, 1), (2000, 2, 4, 2, 2), (2500, 1, 2, 1, 1), (-1, 5, 10, 5, 5)],
    )


def test_heat_map_cell_includes_south_and_west_edges(spark):
    coordinates = [(46.5, 11.75), (46.749, 11.999), (46.75, -0.01), (46.5, None)]
    rows = [
        make_event(n, location={"lat": lat, "lon": lon})
        for n, (lat, lon) in enumerate(coordinates)
    ]
    cells_df = risk_reports.build_heat_map(
        make_timed_readings(spark, [*rows, make_event(9, name="Altra", **STORM)])
    )
    expected = [(46.5, 11.75, 3, 2, 2, 1 / 3), (46.75, -0.25, 1, 1, 0, 0.0)]
    assert_rows(cells_df.drop("event_date"), expected)


def test_safer_hut_must_be_within_ten_km(spark):
    catalog_df = make_huts_df(
        spark,
        [
            make_hut_offset_north(1, 0),
            make_hut_offset_north(2, 9.99),
            make_hut_offset_north(3, 9.99),
            make_hut_offset_north(4, -0.02),
        ],
    )
    weather_by_hut = {1: GALE, 2: {}, 3: {}, 4: GALE}
    rows = [make_event(n, 0, str(n), **w) for n, w in weather_by_hut.items()] + [
        make_event(9, -1, "2", **STORM)
    ]
    result_df = neighbours.find_nearest_safer_huts(
        catalog_df, make_timed_readings(spark, rows)
    )
    assert_rows(result_df, [(1, 1, 2, 0, 9.99), (4, 1, None, None, None)])


def test_interpolation_weights_three_nearest_sources(spark):
    source_offsets_km = {1: 0.05, 2: 0.2, 3: 1, 4: 2}
    target_offsets_km = {5: 0, 6: 11.99, 7: 12.01}
    catalog_df = make_huts_df(
        spark,
        [
            make_hut_offset_north(*hut_offset)
            for hut_offset in (source_offsets_km | target_offsets_km).items()
        ],
    )
    readings_df = make_timed_readings(
        spark,
        [make_event(n, 0, str(n), temperature=float(n)) for n in source_offsets_km],
    )
    assert_rows(
        neighbours.interpolate_missing_weather(catalog_df, readings_df),
        [
            (5, 3, 0.05, (100 * 1 + 25 * 2 + 1 * 3) / 126, 10.0),
            (6, 1, 9.99, 4.0, 10.0),
            (7, 0, None, None, None),
        ],
    )


def test_reports_join_fan_out_for_duplicate_hut_names(spark):
    same_name_huts = [hut(3), hut(1, " BAITA ALTA", region="Sud"), hut(2, region=None)]
    catalog_df = make_huts_df(
        spark, [*same_name_huts, hut(4, "Baita Alta\t"), hut(5, None), hut(6, None)]
    )
    duplicates_df = matching.find_duplicate_hut_names(
        catalog_df, make_events_df(spark, [make_event(1), make_event(2)])
    )
    assert_rows(duplicates_df, [("baita alta", 3, [1, 2, 3], 2, 2, 4)])
