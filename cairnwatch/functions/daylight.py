"""Seasonal estimate of remaining daylight. Ignores minutes, location and sunrise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnwatch.functions.rules import first_match

ABUNDANT_LIGHT = "Abundant Light"
TWILIGHT = "Twilight"
DARKNESS = "Darkness / Night"
SUFFICIENT_LIGHT = "Sufficient Light"

# Sunset curve parameters. Published records were computed with this truncated value of 2 * pi.
MEAN_SUNSET_HOUR = 18.5
SEASONAL_AMPLITUDE_HOURS = 2.2
TWO_PI = 6.28318
DAYS_FROM_SOLSTICE_TO_NEW_YEAR = 10
DAYS_PER_YEAR = 365


def estimated_sunset(day_of_year: Column) -> Column:
    """Estimate the sunset hour, which ranges from 16.3 at midwinter to 20.7 at midsummer."""
    phase = TWO_PI * (day_of_year + DAYS_FROM_SOLSTICE_TO_NEW_YEAR) / DAYS_PER_YEAR
    return MEAN_SUNSET_HOUR - SEASONAL_AMPLITUDE_HOURS * F.cos(phase)


def daylight_remaining(sunset_hour: Column, hour: Column) -> Column:
    """Return the hours until sunset, rounded to one decimal. Negative after sunset."""
    return F.round(sunset_hour - hour, 1)


def daylight_status(remaining: Column) -> Column:
    """Classify the remaining daylight hours. Only null input maps to ``SUFFICIENT_LIGHT``."""
    return first_match(
        {
            ABUNDANT_LIGHT: remaining > 2,
            TWILIGHT: remaining >= 0.5,
            DARKNESS: remaining < 0.5,
        },
        default=SUFFICIENT_LIGHT,
    )
