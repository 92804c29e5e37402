"""Solar position from Spencer's (1971) Fourier series, accurate to within a few minutes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (cosine, sine) coefficients for each annual harmonic, in radians.
_EQUATION_OF_TIME = ((0.000075, 0.0), (0.001868, -0.032077), (-0.014615, -0.040849))
_DECLINATION = (
    (0.006918, 0.0),
    (-0.399912, 0.070257),
    (-0.006758, 0.000907),
    (-0.002697, 0.00148),
)

# Angle of the sun's centre below a level horizon when its upper edge disappears.
_SUNSET_DEPRESSION = math.radians(0.833)


def solar_noon_utc(day_of_year: Column, lon: Column) -> Column:
    """Compute the UTC hour of solar noon."""
    return 12 - (lon + F.degrees(_fourier_series(_EQUATION_OF_TIME, day_of_year))) / 15


def half_day_hours(day_of_year: Column, lat: Column) -> Column:
    """Compute the hours from solar noon to sunset: 0 during polar night, 12 during polar day."""
    declination = _fourier_series(_DECLINATION, day_of_year)
    lat_rad = F.radians(lat)
    numerator = -math.sin(_SUNSET_DEPRESSION) - F.sin(lat_rad) * F.sin(declination)
    cos_hour_angle = numerator / (F.cos(lat_rad) * F.cos(declination))
    return (
        F.degrees(F.acos(F.greatest(F.least(cos_hour_angle, F.lit(1)), F.lit(-1)))) / 15
    )


def _fourier_series(
    harmonics: Sequence[tuple[float, float]], day_of_year: Column
) -> Column:
    angle = math.tau * (day_of_year - 1) / 365
    return sum(
        a * F.cos(n * angle) + b * F.sin(n * angle)
        for n, (a, b) in enumerate(harmonics)
    )
