"""Boundary tests for every threshold in the cold, daylight and risk rules."""

import pytest
from pyspark.sql import functions as F

from cairnwatch.functions import cold, daylight, risk, sun
from tests.builders import NAN
from tests.functions.cases import assert_cases


def test_wind_chill(spark):
    cases = [
        (-10.0, 20.0, -17.9),
        (0.0, 5.0, -1.6),
        (20.0, 10.0, 20.6),
        (-20.0, 0.0, 0.7),
        (-37.2, 0.0, -10.0),
        (5.0, -1.0, NAN),
        (None, 5.0, None),
    ]
    assert_cases(spark, cold.wind_chill, "temperature double, wind double", cases)


def test_hypothermia_risk(spark):
    cases = [
        (0.0, "No Risk"),
        (NAN, "No Risk"),
        (-0.1, "Low"),
        (-10.0, "Low"),
        (-10.1, "Moderate/High"),
    ]
    assert_cases(spark, cold.hypothermia_risk, "chill double", cases)


def test_ice_probability(spark):
    cases = [
        (-2.0, 81.0, "High"),
        (2.0, 81.0, "High"),
        (2.1, 100.0, "No Risk"),
        (-2.0, 80.0, "No Risk"),
        (-2.1, 71.0, "Medium"),
        (-2.1, 70.0, "No Risk"),
    ]
    assert_cases(
        spark, cold.ice_probability, "temperature double, humidity double", cases
    )


def test_daylight_remaining(spark):
    def compute_remaining_hours(day, hour):
        return daylight.daylight_remaining(daylight.estimated_sunset(day), hour)

    cases = [
        (355, 2, 14.3),
        (355, 16, 0.3),
        (68, 16, 2.0),
        (81, 18, 0.5),
        (172, 23, -2.3),
    ]
    assert_cases(spark, compute_remaining_hours, "day int, hour int", cases)


def test_daylight_status(spark):
    cases = [
        (2.1, "Abundant Light"),
        (2.0, "Twilight"),
        (0.5, "Twilight"),
        (0.4, "Darkness / Night"),
        (None, "Sufficient Light"),
    ]
    assert_cases(spark, daylight.daylight_status, "remaining double", cases)


def test_risk_class(spark):
    cases = [
        (0.0, 50.0, 1.0, 79, 0),
        (-0.1, 0.0, 0.0, 0, 1),
        (10.0, 50.1, 0.0, 0, 1),
        (10.0, 0.0, 1.1, 0, 1),
        (10.0, 80.0, 5.0, 79, 1),
        (10.0, 80.1, 0.0, 0, 2),
        (10.0, 0.0, 5.1, 0, 2),
        (10.0, 0.0, 0.0, 80, 2),
        (NAN, NAN, NAN, None, 0),
        (None, None, None, 95, 2),
    ]
    input_schema = "temperature double, wind double, rain double, code int"
    assert_cases(spark, risk.risk_class, input_schema, cases)


def test_target_user(spark):
    cases = [
        (0, 24.9, 8.1, "Family and tourists"),
        (0, 25.0, 20.0, "Prepared hikers"),
        (0, 10.0, 8.0, "Prepared hikers"),
        (1, 49.9, -1.9, "Prepared hikers"),
        (1, 50.0, 10.0, "Experts / Mountaineers Only"),
        (1, 10.0, -2.0, "Experts / Mountaineers Only"),
        (2, 0.0, 20.0, "Experts / Mountaineers Only"),
    ]
    assert_cases(
        spark, risk.target_user, "risk int, wind double, temperature double", cases
    )


def test_advice(spark):
    cases = [
        (1.4, 1, "CRITICAL: Worsening weather & darkness imminent!"),
        (0.5, 2, "CRITICAL: Worsening weather & darkness imminent!"),
        (0.9, 0, "Urgent: Less than 1 hour of light left."),
        (1.5, 2, "Danger: Extreme weather conditions."),
        (1.0, 0, "Conditions stable for the selected target."),
        (1.5, 1, "Conditions stable for the selected target."),
    ]
    assert_cases(spark, risk.advice, "remaining double, risk int", cases)


@pytest.mark.parametrize(
    ("day", "lat", "hours"),
    [(80, 0, 6.06), (172, 46.5, 7.91), (172, 80, 12), (355, 80, 0)],
)
def test_half_day_length(spark, day, lat, hours):
    actual = (
        spark.range(1).select(sun.half_day_hours(F.lit(day), F.lit(lat))).first()[0]
    )
    assert actual == pytest.approx(hours, abs=0.03)
