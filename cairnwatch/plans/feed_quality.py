"""Data quality checks for the weather feed: stale huts, missing values, outliers and lag."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.measures import (
    CORE_MEASURES,
    DEFAULTS,
    MEASURES,
    fill_missing,
    nan_to_null,
)
from cairnwatch.functions.text import region_or_unknown
from cairnwatch.functions.times import resolve_current_time, to_micros, utc_date
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.median import compute_medians
from cairnwatch.operators.ordered import (
    nearest_non_null_agg,
    max_agg,
    with_running_aggregates,
)
from cairnwatch.plans.catalog import is_monitored
from cairnwatch.plans.readings import (
    TIME_ORDER,
    read_archived_readings,
    join_to_huts_by_name,
    get_named_readings,
)
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.workspace import stage

STALENESS_THRESHOLD = timedelta(hours=2)
FORWARD_FILL_LIMIT = timedelta(hours=2)
OUTLIER_DEGREES = 20.0


def find_stale_huts(
    huts: DataFrame,
    readings: DataFrame,
    as_of: datetime | None = None,
    threshold: timedelta = STALENESS_THRESHOLD,
) -> DataFrame:
    """Return monitored huts with no readings, or whose latest is older than ``threshold``."""
    activity = readings.groupBy("name_key").agg(
        F.max("event_time").alias("last_time"), F.count("*").alias("readings")
    )
    age_micros = F.unix_micros(resolve_current_time(as_of)) - F.unix_micros("last_time")
    return (
        join_to_huts_by_name(huts.filter(is_monitored()), activity, "left")
        .filter(F.col("last_time").isNull() | (age_micros > to_micros(threshold)))
        .select(
            "hut_id",
            "name",
            "region",
            "last_time",
            F.zeroifnull("readings").alias("readings"),
        )
    )


def compute_imputation_impact(events: DataFrame) -> DataFrame:
    """Compute missing counts and means before and after imputation, per region and measure."""
    measures = (*CORE_MEASURES, "precipitation")

    def build_imputation_stats(name: str) -> Column:
        return F.struct(
            F.count_if(nan_to_null(name).isNull()).alias("missing_count"),
            F.avg(nan_to_null(name)).alias("observed_mean"),
            F.avg(fill_missing(name)).alias("filled_mean"),
        ).alias(name)

    return (
        get_named_readings(events)
        .groupBy(region_or_unknown("region").alias("region"))
        .agg(F.count("*").alias("readings"), *map(build_imputation_stats, measures))
        .unpivot(["region", "readings"], measures, "measure", "effect")
        .select("region", "measure", "readings", "effect.*")
    )


def forward_fill(
    readings: DataFrame,
    limit: timedelta = FORWARD_FILL_LIMIT,
    defaults: Mapping[str, float] = DEFAULTS,
) -> DataFrame:
    """Fill a missing measure with the hut's last observation within ``limit``, else the default.

    ``carried`` counts the forward-filled measures and ``defaulted`` those set to their default.
    """
    event_micros = F.unix_micros("event_time")
    observations = stage(
        readings.select(
            "name_key", *TIME_ORDER, *(nan_to_null(m).alias(m) for m in CORE_MEASURES)
        )
    )
    aggregates = {}
    for name in CORE_MEASURES:
        aggregates[f"last_{name}"] = nearest_non_null_agg(F.col(name))
        aggregates[f"last_{name}_at"] = max_agg(
            F.when(F.col(name).isNotNull(), event_micros)
        )

    filled_columns = []
    carried_count = F.lit(0)
    defaulted_count = F.lit(0)
    for name in CORE_MEASURES:
        recent_value = F.when(
            event_micros - F.col(f"last_{name}_at") <= to_micros(limit),
            F.col(f"last_{name}"),
        )
        filled_columns.append(
            F.coalesce(name, recent_value, F.lit(defaults[name])).alias(name)
        )
        carried_count += (F.isnull(name) & recent_value.isNotNull()).cast("int")
        defaulted_count += (F.isnull(name) & recent_value.isNull()).cast("int")
    return with_running_aggregates(
        observations, ["name_key"], TIME_ORDER, before=aggregates
    ).select(
        "event_id",
        *filled_columns,
        carried_count.alias("carried"),
        defaulted_count.alias("defaulted"),
    )


def find_temperature_outliers(
    readings: DataFrame, threshold: float = OUTLIER_DEGREES
) -> DataFrame:
    """Return temperatures more than ``threshold`` degrees from their hut's daily median."""
    day_keys = ["name_key", "event_date"]
    temperatures = readings.filter(nan_to_null("temperature").isNotNull()).select(
        "event_id",
        "name_key",
        utc_date("event_time").alias("event_date"),
        "temperature",
    )
    # Most days have a range within the threshold and cannot contain outliers, so skip their median.
    temperature_range = F.round(F.max("temperature") - F.min("temperature"), 2)
    daily_ranges = temperatures.groupBy(day_keys).agg(temperature_range.alias("span"))
    candidate_days = stage(
        daily_ranges.filter(F.col("span") > threshold).select(day_keys)
    )
    candidates = stage(lookup_join(temperatures, candidate_days, day_keys, "semi"))
    return (
        lookup_join(
            candidates,
            stage(compute_medians(candidates, day_keys, "temperature")),
            day_keys,
        )
        .select(
            "event_id", "name_key", "temperature", F.col("median").alias("day_median")
        )
        .withColumn("deviation", F.round(F.col("temperature") - F.col("day_median"), 2))
        .filter(F.abs(nan_to_null("deviation")) > threshold)
    )


def summarize_delivery_lag(readings: DataFrame) -> DataFrame:
    """Summarize delivery lag and count out-of-order readings per arrival date."""
    arrivals = stage(readings.select("name_key", "received_at", *TIME_ORDER))
    # Break arrival-time ties by event time, so simultaneous arrivals are in order among themselves.
    arrivals = with_running_aggregates(
        arrivals,
        ["name_key"],
        ["received_at", *TIME_ORDER],
        before={"newest_so_far": max_agg(F.col("event_time"))},
    )
    lag_seconds = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    return arrivals.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("readings"),
        F.count_if(lag_seconds < 0).alias("early"),
        F.count_if(lag_seconds > 60).alias("over_minute"),
        F.count_if(lag_seconds > 3600).alias("over_hour"),
        F.max(lag_seconds).alias("max_lag_seconds"),
        F.count_if(F.col("newest_so_far") > F.col("event_time")).alias("out_of_order"),
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Return each hut name and event time with conflicting readings, and their risk class range."""
    measures = [nan_to_null(name).alias(name) for name in MEASURES]
    versions = readings.groupBy(
        "name_key", "event_time", "risk_class", *measures
    ).count()
    return (
        versions.groupBy("name_key", "event_time")
        .agg(
            F.sum("count").alias("readings"),
            F.count("*").alias("versions"),
            F.min("risk_class").alias("lowest_class"),
            F.max("risk_class").alias("highest_class"),
        )
        .filter(F.col("versions") > 1)
    )


def silent_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored huts that have stopped reporting or have never reported."""
    huts = read_table(spark, data_dir, "huts")
    return find_stale_huts(huts, read_archived_readings(spark, data_dir), ARCHIVE_CLOCK)


def default_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often defaults are imputed in each region and how they affect the means."""
    return compute_imputation_impact(read_table(spark, data_dir, "weather_events"))


def readings_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings with missing measures forward-filled per hut."""
    return forward_fill(read_archived_readings(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature outliers that are likely sensor faults."""
    return find_temperature_outliers(read_archived_readings(spark, data_dir))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order readings by day, to help choose a streaming watermark."""
    return summarize_delivery_lag(read_archived_readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event times at which a hut sent different values, risking contradictory advice."""
    return find_conflicting_readings(read_archived_readings(spark, data_dir))
