"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cairnwatch.plans import sketches
from cairnwatch.plans.readings import get_timed_readings
from cairnwatch.plans.readings_sql import NAMED_READINGS, TIMED_READINGS
from tests.builders import make_event, make_events_df
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    collect_sql_rows,
)


def test_reporting_huts_are_estimated_within_five_percent(spark, rough_dir):
    sql = f"""
    SELECT coalesce(region, 'Unknown'), period, count(*), count(DISTINCT name_key)
    FROM (
        SELECT *, event_time::DATE::VARCHAR AS date, unnest([date, date[:7], 'ALL']) AS period
        FROM {TIMED_READINGS}
    )
    GROUP BY ALL"""
    estimates = sorted(collect_rows(sketches.approx_reporting_huts(spark, rough_dir)))
    for estimate, exact in zip(
        estimates, sorted(collect_sql_rows(sql, rough_dir)), strict=True
    ):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=0.05, abs=2))


def test_distinct_count_includes_empty_name(spark):
    readings_df = get_timed_readings(
        make_events_df(spark, [make_event(1, name=""), make_event(2, 2000, name=" ")])
    )
    estimates_df = sketches.estimate_distinct_huts(
        sketches.build_daily_hut_sketches(readings_df)
    )
    assert_rows(estimates_df.filter("period = 'ALL'"), [("Nord", "ALL", 2, 1)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark, rough_dir):
    sql = f"""
    SELECT coalesce(region, 'Unknown'), strftime(event_time, '%Y-%m'), measure,
        list(value ORDER BY value)
    FROM (
        UNPIVOT {TIMED_READINGS} ON temperature, wind_speed, precipitation
        INTO NAME measure VALUE value
    )
    WHERE NOT isnan(value)
    GROUP BY ALL"""
    estimates = sorted(
        collect_rows(sketches.approx_weather_quantiles(spark, rough_dir))
    )
    for estimate, (*group_key, values) in zip(
        estimates, sorted(collect_sql_rows(sql, rough_dir)), strict=True
    ):
        assert estimate[:4] == (*group_key, len(values))
        for probability, quantile in zip(
            (0.05, 0.5, 0.95, 0.99), estimate[4:], strict=True
        ):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters(spark, rough_dir):
    sql = f"""
    SELECT name_key, count(*) AS estimated_readings,
        (sum(count(*)) OVER ())::BIGINT AS total_readings
    FROM {NAMED_READINGS}
    GROUP BY name_key
    QUALIFY estimated_readings >= total_readings / 100"""
    assert_matches_sql(sketches.approx_chatty_huts(spark, rough_dir), sql, rough_dir)


def test_uniform_or_empty_feed_has_no_heavy_hitters(spark):
    uniform_readings = [
        make_event(event_id, name=f"Baita {event_id}") for event_id in range(500)
    ]
    for readings in (uniform_readings, []):
        assert_rows(
            sketches.find_heavy_hitter_names(make_events_df(spark, readings)), []
        )
