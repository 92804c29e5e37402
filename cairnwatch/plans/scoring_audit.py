"""Audit scoring errors caused by approximate daylight, missing measures and implausible values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions import cold, sun
from cairnwatch.functions.daylight import DARKNESS
from cairnwatch.functions.geo import is_located
from cairnwatch.functions.measures import CORE_MEASURES, DEFAULTS
from cairnwatch.functions.risk import DANGER, FAMILIES, risk_class, target_user
from cairnwatch.functions.text import region_or_unknown
from cairnwatch.functions.times import HOUR, to_micros, format_month, utc_date, utc_hour
from cairnwatch.plans.readings import read_archived_readings, get_named_readings
from cairnwatch.plans.scoring import fill_measures, with_daylight
from cairnwatch.sources.tables import read_table

# Inclusive bounds on the values a working sensor at a mountain hut can report.
PLAUSIBLE_RANGES = {
    "temperature": (-60, 50),
    "humidity": (0, 100),
    "wind_speed": (0, 400),
}


def count_daylight_errors(readings: DataFrame) -> DataFrame:
    """Count readings with daylight predicted while the sun was down, by region and month.

    The estimate ignores location and sunrise, and is applied to UTC hours although it appears to
    be in local time. ``mean_sunset_error`` is in hours and is positive when the estimated sunset
    is too late. Readings without coordinates are excluded.
    """
    date = utc_date("event_time")
    day_of_year = F.col("day_of_year")
    with_solar_times = (
        readings.filter(is_located("location.lat", "location.lon"))
        .withColumns({"day_of_year": F.dayofyear(date), "hour": utc_hour("event_time")})
        .transform(with_daylight)
        .withColumn("noon", sun.solar_noon_utc(day_of_year, F.col("location.lon")))
        .withColumn("half_day", sun.half_day_hours(day_of_year, F.col("location.lat")))
    )
    noon, half_day = F.col("noon"), F.col("half_day")
    since_noon = (
        F.pmod(F.unix_micros("event_time") / to_micros(HOUR) - noon + 12, F.lit(24))
        - 12
    )
    daylight_predicted = F.col("daylight_status") != DARKNESS
    return with_solar_times.groupBy(
        region_or_unknown("region").alias("region"), format_month(date).alias("month")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(daylight_predicted & (since_noon < -half_day)).alias(
            "lit_before_sunrise"
        ),
        F.count_if(daylight_predicted & (since_noon > half_day)).alias(
            "lit_after_sunset"
        ),
        F.avg(F.col("estimated_sunset") - noon - half_day).alias("mean_sunset_error"),
    )


def summarize_undetected_risk(readings: DataFrame) -> DataFrame:
    """Summarize the risk missed without precipitation and weather code, by region and month.

    Station messages include neither field, so scoring assumes dry weather.
    """
    defaults = {
        name: F.lit(DEFAULTS[name]) for name in ("precipitation", "weather_code")
    }
    actual = F.col("risk_class")
    predicted = F.col("seen_class")
    audience = target_user(predicted, F.col("wind_speed"), F.col("temperature"))
    return (
        fill_measures(readings)
        .withColumn("seen_class", risk_class(**defaults))
        .groupBy(
            region_or_unknown("region").alias("region"),
            format_month(utc_date("event_time")).alias("month"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(predicted < actual).alias("understated"),
            F.count_if(actual == DANGER).alias("dangerous"),
            F.count_if((actual == DANGER) & (predicted < DANGER)).alias(
                "danger_missed"
            ),
            F.count_if((actual == DANGER) & (audience == FAMILIES)).alias(
                "families_in_danger"
            ),
        )
    )


def compute_implausible_value_impact(events: DataFrame) -> DataFrame:
    """Count readings with implausible values and the risk outputs they changed, by region.

    Scoring does not validate these values. This audit compares its results with those obtained
    by substituting the defaults.
    """
    raw = {name: F.col(name) for name in CORE_MEASURES}
    in_range = {
        name: raw[name].between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    }
    cleaned = {
        m: F.when(in_range[m], raw[m]).otherwise(DEFAULTS[m]) for m in CORE_MEASURES
    }
    is_implausible = ~F.least(*in_range.values())
    raw_risk = _build_risk_columns(**raw)
    cleaned_risk = _build_risk_columns(**cleaned)
    change_counts = [
        F.count_if(is_implausible & (raw_risk[name] != cleaned_risk[name])).alias(
            f"{name}_changed"
        )
        for name in raw_risk
    ]
    return (
        fill_measures(get_named_readings(events))
        .groupBy(region_or_unknown("region").alias("region"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_implausible).alias("implausible"),
            *change_counts,
        )
    )


def _build_risk_columns(
    temperature: Column, humidity: Column, wind_speed: Column
) -> dict[str, Column]:
    return {
        "class": risk_class(temperature, wind_speed),
        "ice": cold.ice_probability(temperature, humidity),
        "hypothermia": cold.hypothermia_risk(cold.wind_chill(temperature, wind_speed)),
    }


def daylight_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often risk records predict daylight after the actual sunset or before sunrise."""
    return count_daylight_errors(read_archived_readings(spark, data_dir))


def station_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much risk in the archive would be missed using only station messages."""
    return summarize_undetected_risk(read_archived_readings(spark, data_dir))


def implausible_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often sensor faults (e.g. -99.9 °C, negative wind) change the published risk."""
    return compute_implausible_value_impact(
        read_table(spark, data_dir, "weather_events")
    )
