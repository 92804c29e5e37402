"""Weather history per hut: daily aggregates, danger episodes, risk transitions and trends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnwatch.functions import daylight
from cairnwatch.functions.measures import CORE_MEASURES, nan_to_null
from cairnwatch.functions.risk import DANGER, SAFE
from cairnwatch.functions.times import to_micros, format_month, utc_date, utc_hour
from cairnwatch.operators.ordered import (
    nearest_non_null_agg,
    max_agg,
    with_running_aggregates,
    total,
)
from cairnwatch.operators.sliding import aggregate_trailing_window
from cairnwatch.operators.spells import merge_intervals
from cairnwatch.plans.readings import TIME_ORDER, read_archived_readings
from cairnwatch.plans.scoring import with_daylight
from cairnwatch.sources.workspace import stage, stage_with_aggregate

# Readings further apart than this are not consecutive: the conditions between them are unknown.
MAX_READING_GAP = timedelta(minutes=60)
TREND_WINDOW = timedelta(hours=3)


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate by hut name and day. Ties for the most frequent weather code go to the highest."""
    temperature = nan_to_null("temperature")
    stats_by_code = readings.groupBy(
        "name_key", utc_date("event_time").alias("event_date"), "weather_code"
    ).agg(
        F.count("*").alias("readings"),
        F.min(temperature).alias("coldest"),
        F.max(temperature).alias("warmest"),
        F.sum(temperature).alias("degrees"),
        F.count(temperature).alias("temperatures"),
        F.max(nan_to_null("wind_speed")).alias("wind_speed"),
        F.max("risk_class").alias("risk_class"),
    )
    code_frequency = F.when(
        F.col("weather_code").isNotNull(), F.struct("readings", "weather_code")
    )
    return stats_by_code.groupBy("name_key", "event_date").agg(
        F.sum("readings").alias("readings"),
        F.min("coldest").alias("min_temperature"),
        F.try_divide(F.sum("degrees"), F.sum("temperatures")).alias("mean_temperature"),
        F.max("warmest").alias("max_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max(code_frequency)["weather_code"].alias("prevailing_code"),
        F.max("risk_class").alias("worst_class"),
    )


def find_danger_episodes(
    readings: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Sessionize dangerous readings, splitting at a lower-risk reading or a gap over ``max_gap``."""
    is_dangerous = (F.col("risk_class") == DANGER).alias("dangerous")
    wind_speed = nan_to_null("wind_speed").alias("wind_speed")
    # Gaps and islands: consecutive dangerous readings share a running count of lower-risk readings.
    with_run_ids = with_running_aggregates(
        stage(readings.select("name_key", *TIME_ORDER, is_dangerous, wind_speed)),
        ["name_key"],
        TIME_ORDER,
        before={"run": total(F.when(~F.col("dangerous"), 1))},
    )
    intervals = with_run_ids.filter("dangerous").select(
        "name_key",
        "run",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.struct(*TIME_ORDER).alias("opening"),
        F.lit(1).alias("readings"),
        "wind_speed",
    )
    aggregates = {"opening": F.min, "readings": F.sum, "wind_speed": F.max}
    return merge_intervals(intervals, ["name_key", "run"], max_gap, aggregates).select(
        "name_key",
        F.col("opening.event_id").alias("first_event_id"),
        F.col("first_time").alias("started_at"),
        F.col("last_time").alias("ended_at"),
        "readings",
        F.col("wind_speed").alias("peak_wind_speed"),
    )


def count_risk_transitions(
    readings: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Count risk class transitions by month, keeping the highest event id per hut and time."""
    deduplicated = readings.groupBy("name_key", "event_time").agg(
        F.max_by("risk_class", "event_id").alias("to_class")
    )
    transitions = with_running_aggregates(
        stage(deduplicated),
        ["name_key"],
        ["event_time"],
        before={
            "from_class": nearest_non_null_agg(F.col("to_class")),
            "since": nearest_non_null_agg(F.col("event_time")),
        },
    )
    from_class_total = F.sum("transitions").over(
        Window.partitionBy("month", "from_class")
    )
    return (
        transitions.filter(
            F.unix_micros("event_time") - F.unix_micros("since") <= to_micros(max_gap)
        )
        .groupBy(
            format_month(utc_date("since")).alias("month"), "from_class", "to_class"
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / from_class_total)
    )


def compute_trailing_trend(
    readings: DataFrame, window_duration: timedelta = TREND_WINDOW
) -> DataFrame:
    """For each reading, aggregate its hut's readings over the trailing ``window_duration``."""
    event_micros = F.unix_micros("event_time").alias("at")
    observations, row_count = stage_with_aggregate(
        readings.select(
            "name_key",
            "event_id",
            event_micros,
            *(nan_to_null(m).alias(m) for m in CORE_MEASURES)
        ),
        F.count("*"),
    )
    window_stats = aggregate_trailing_window(
        observations,
        observations,
        ["name_key"],
        at="at",
        identity="event_id",
        span=to_micros(window_duration),
        folds={
            "readings": total(F.lit(1)),
            "max_wind_speed": max_agg(F.col("wind_speed")),
            "humidity_sum": total(F.col("humidity")),
            "humidities": total(F.col("humidity").isNotNull().cast("int")),
            "warmest": max_agg(F.col("temperature")),
        },
        row_count=row_count,
    )
    return window_stats.select(
        "event_id",
        "readings",
        "max_wind_speed",
        F.try_divide("humidity_sum", "humidities").alias("mean_humidity"),
        (F.col("warmest") - F.col("temperature")).alias("temperature_drop"),
    )


def find_hiking_windows(readings: DataFrame) -> DataFrame:
    """Return the longest run of good hours per hut name and day, taking the earliest on ties.

    An hour is good if it has readings, all of them are safe, and the remaining daylight is abundant.
    """
    event_date = utc_date("event_time")
    readings_with_daylight = with_daylight(
        readings.withColumns(
            {"day_of_year": F.dayofyear(event_date), "hour": utc_hour("event_time")}
        )
    )
    is_suitable = (F.col("risk_class") == SAFE) & (
        F.col("daylight_status") == daylight.ABUNDANT_LIGHT
    )
    # Encode each day's hours as a bitmask so that a single aggregation is enough.
    hour_bit = F.call_function("shiftleft", F.lit(1), F.col("hour"))
    good_hours_mask = F.bit_or(hour_bit) - F.bit_or(
        F.when(is_suitable, 0).otherwise(hour_bit)
    )
    daily_masks = readings_with_daylight.groupBy(
        "name_key", event_date.alias("event_date")
    ).agg(good_hours_mask.alias("good"))

    # In the binary string, consecutive good hours form a run of ones, and the longest sorts last.
    bits_by_hour = F.reverse(F.bin("good"))
    longest_run = F.array_max(F.split(bits_by_hour, "0"))
    start_hour = F.position(longest_run, bits_by_hour) - 1
    return daily_masks.filter(F.col("good") != 0).select(
        "name_key",
        "event_date",
        start_hour.alias("start_hour"),
        (start_hour + F.length(longest_run) - 1).alias("end_hour"),
        F.bit_count("good").alias("good_hours"),
    )


def hut_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hut's daily temperature range, peak wind, prevailing weather and highest risk."""
    return aggregate_daily_weather(read_archived_readings(spark, data_dir))


def danger_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hut's continuous episodes of dangerous weather."""
    return find_danger_episodes(read_archived_readings(spark, data_dir))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly risk class transition probabilities between a hut's consecutive readings."""
    return count_risk_transitions(read_archived_readings(spark, data_dir))


def trailing_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's trailing three-hour peak wind, mean humidity and temperature drop."""
    return compute_trailing_trend(read_archived_readings(spark, data_dir))


def safe_hiking_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest safe hiking window for each hut and day."""
    return find_hiking_windows(read_archived_readings(spark, data_dir))
