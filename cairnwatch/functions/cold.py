"""Cold hazard indicators based on temperature (Celsius), humidity (%) and wind speed (km/h)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnwatch.functions.rules import first_match

NO_RISK = "No Risk"
LOW = "Low"
MEDIUM = "Medium"
HIGH = "High"
MODERATE_OR_HIGH = "Moderate/High"


def wind_chill(temperature: Column, wind_speed: Column) -> Column:
    """Compute the wind chill index (Osczevski and Bluestein, 2005), rounded to one decimal.

    The formula is applied to every reading, although it was designed for cold, moving air. It
    underestimates the cold at zero wind speed and returns NaN for a negative wind speed.
    """
    wind_factor = F.pow(wind_speed, 0.16)
    return F.round(
        13.12
        + 0.6215 * temperature
        - 11.37 * wind_factor
        + 0.3965 * temperature * wind_factor,
        1,
    )


def ice_probability(temperature: Column, humidity: Column) -> Column:
    """Classify the likelihood of ice, which is highest in humid air near freezing."""
    near_freezing = F.abs(temperature) <= 2
    below_freezing = temperature < -2
    return first_match(
        {
            HIGH: near_freezing & (humidity > 80),
            MEDIUM: below_freezing & (humidity > 70),
        },
        default=NO_RISK,
    )


def hypothermia_risk(chill: Column) -> Column:
    """Classify hypothermia risk from the wind chill. NaN is treated as no risk."""
    return first_match(
        {NO_RISK: chill >= 0, LOW: chill >= -10}, default=MODERATE_OR_HIGH
    )
