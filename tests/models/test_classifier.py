"""Tests for the next-hour risk forecast classifier."""

import pytest

from cairnwatch.models import forecast
from cairnwatch.plans.readings import get_timed_readings
from cairnwatch.plans.readings_sql import TIMED_READINGS
from tests.builders import NAN, make_event, make_events_df, at_minute, make_df
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.models.arithmetic import load_samples_and_features, macro_recall


def test_forecast_outperforms_persistence_baseline(spark, data_dir):
    result_df = forecast.next_hour_risk_forecast(spark, data_dir)
    expected_sql = f"""
    WITH hours AS (
        SELECT name_key, date_trunc('hour', event_time) AS hour_start, max(risk_class) AS worst
        FROM {TIMED_READINGS}
        GROUP BY ALL
    )
    SELECT name_key, this.hour_start, this.worst AS current_class, next.worst AS next_class
    FROM hours this JOIN hours next USING (name_key)
    WHERE next.hour_start = this.hour_start + INTERVAL 1 HOUR AND next.hour_start >= '2024-06-01'"""
    assert_matches_sql(result_df.drop("predicted_class"), expected_sql, data_dir)

    forecast_pdf = result_df.toArrow().to_pandas()
    baseline_accuracy = (forecast_pdf.current_class == forecast_pdf.next_class).mean()
    assert (
        forecast_pdf.predicted_class == forecast_pdf.next_class
    ).mean() > baseline_accuracy
    assert macro_recall(forecast_pdf.next_class, forecast_pdf.predicted_class) >= 0.42


def test_forecast_features_do_not_leak_future_readings(spark):
    def build_predictors(readings):
        hourly_df = forecast.build_hourly_features(
            get_timed_readings(make_events_df(spark, readings))
        )
        return hourly_df.where(hourly_df.hour_start < at_minute(120)).select(
            *forecast.PREDICTORS
        )

    past_events = [
        make_event(1, 10),
        make_event(2, 70, wind_speed=30.0, humidity=NAN, temperature=None),
    ]
    future_event = make_event(
        3, 120, wind_speed=110.0, humidity=99.0, temperature=-20.0
    )
    assert_rows(
        build_predictors([*past_events, future_event]),
        collect_rows(build_predictors(past_events)),
    )
