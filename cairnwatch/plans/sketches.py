"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.text import region_or_unknown
from cairnwatch.functions.times import format_month, utc_date
from cairnwatch.plans.readings import read_archived_readings, get_named_readings
from cairnwatch.plans.risk_reports import ALL
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.versions import publish
from cairnwatch.sources.workspace import new_run_folder, stage

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_MEASURES = ("temperature", "wind_speed", "precipitation")

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_FRACTION = 0.01


def build_daily_hut_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of hut names per region and day."""
    # Hash first because the sketch ignores empty strings.
    hut_sketch = F.hll_sketch_agg(F.xxhash64("name_key"), SKETCH_BITS)
    return readings.groupBy(
        region_or_unknown("region").alias("region"),
        utc_date("event_time").alias("event_date"),
    ).agg(F.count("*").alias("readings"), hut_sketch.alias("huts"))


def estimate_distinct_huts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct huts per region by day, by month and overall."""
    day = F.col("event_date")
    periods = F.explode(F.array(day.cast("string"), format_month(day), F.lit(ALL)))
    return (
        sketches.withColumn("period", periods)
        .groupBy("region", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("huts")).alias("hut_estimate"),
        )
    )


def compute_weather_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of observed values per region, month and measure."""

    def summarize_measure(name: str) -> Column:
        values = F.percentile_approx(
            nan_to_null(name), [*QUANTILES.values()], QUANTILE_ACCURACY
        )
        count = F.count(nan_to_null(name))
        return F.struct(count.alias("value_count"), values.alias("at")).alias(name)

    quantile_cols = [
        F.col("summary.at")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        readings.groupBy(
            region_or_unknown("region").alias("region"),
            format_month(utc_date("event_time")).alias("month"),
        )
        .agg(*map(summarize_measure, QUANTILE_MEASURES))
        .unpivot(["region", "month"], QUANTILE_MEASURES, "measure", "summary")
        .select("region", "month", "measure", "summary.value_count", *quantile_cols)
        .filter(F.col("value_count") > 0)
    )


def find_heavy_hitter_names(
    events: DataFrame, support: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find names in at least a ``support`` fraction of readings, without grouping by every name.

    The first pass finds at most ``2 / support`` candidates, with no false negatives. The second
    pass counts only those candidates.
    """
    names = get_named_readings(events).select("name_key")
    candidates = names.freqItems(["name_key"], support / 2).first()[0]
    candidate_key = F.when(F.col("name_key").isin(candidates), F.col("name_key"))
    grouped = names.groupBy(candidate_key.alias("name_key"))
    counts = stage(grouped.agg(F.count("*").alias("estimated_readings")))
    return (
        counts.withColumn(
            "total_readings", counts.agg(F.sum("estimated_readings")).scalar()
        )
        .filter(F.col("name_key").isNotNull())
        .filter(F.col("estimated_readings") / F.col("total_readings") >= support)
    )


def approx_reporting_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting huts per region from stored daily sketches."""
    sketches = build_daily_hut_sketches(read_archived_readings(spark, data_dir))
    return estimate_distinct_huts(
        publish(sketches, new_run_folder(spark, "hut-sketches")).read()
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of temperature, wind speed and precipitation by region and month."""
    return compute_weather_quantiles(read_archived_readings(spark, data_dir))


def approx_chatty_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter hut names in the weather feed."""
    return find_heavy_hitter_names(read_table(spark, data_dir, "weather_events"))
