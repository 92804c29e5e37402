"""Missing-value handling for weather measures. Null and NaN sensor values both mean missing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = (
    "temperature",
    "humidity",
    "wind_speed",
    "precipitation",
    "weather_code",
    "cloud_cover",
)

# Values used to impute missing measures during scoring.
DEFAULTS = {
    "temperature": 0.0,
    "humidity": 50.0,
    "wind_speed": 5.0,
    "precipitation": 0.0,
    "weather_code": 0,
}

# Measures present in every message format and published in risk records.
CORE_MEASURES = ("temperature", "humidity", "wind_speed")


def nan_to_null(column: Column | str) -> Column:
    """Convert to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(column, F.lit(None).cast("double"))


def fill_missing(col_name: str, defaults: Mapping[str, float] = DEFAULTS) -> Column:
    """Replace null and NaN values in the named column with its default."""
    column = F.col(col_name)
    return F.when(column.isNull() | column.isNaN(), defaults[col_name]).otherwise(
        column
    )
