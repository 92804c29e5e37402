"""Nearest-neighbour queries for finding safer huts and interpolating missing weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.risk import DANGER, SAFE
from cairnwatch.operators.nearest import nearest
from cairnwatch.plans.readings import (
    read_archived_readings,
    join_to_huts_by_name,
    get_latest_readings,
)
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import stage

NEIGHBOURHOOD_KM = 10.0
NEIGHBOURS_PER_ESTIMATE = 3

# Distances are clamped to this minimum to keep the inverse distance weights finite.
MIN_WEIGHTING_DISTANCE_KM = 0.1


def find_nearest_safer_huts(
    huts: DataFrame, readings: DataFrame, within_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """For each hut whose latest reading is risky, find the nearest lower-risk hut, if any."""
    status = join_to_huts_by_name(huts, get_latest_readings(readings, "risk_class"))
    status = stage(status.select("hut_id", "lat", "lon", "risk_class"))
    risk = F.col("risk_class")
    at_risk = status.filter(risk > SAFE).withColumnRenamed("hut_id", "origin_id")
    # Explode each hut to one row per higher risk class, so risk_class can be the join key.
    candidate_huts = status.filter(risk < DANGER).select(
        F.col("hut_id").alias("target_id"),
        "lat",
        "lon",
        risk.alias("safer_class"),
        F.explode(F.sequence(risk + 1, F.lit(DANGER))).alias("risk_class"),
    )
    neighbours = nearest(
        at_risk, candidate_huts, within_km=within_km, by=["risk_class"]
    )
    return at_risk.join(neighbours, ["risk_class", "origin_id"], "left").select(
        F.col("origin_id").alias("hut_id"),
        "risk_class",
        F.col("target_id").alias("safer_hut_id"),
        "safer_class",
        "distance_km",
    )


def interpolate_missing_weather(
    huts: DataFrame,
    readings: DataFrame,
    within_km: float = NEIGHBOURHOOD_KM,
    max_neighbours: int = NEIGHBOURS_PER_ESTIMATE,
) -> DataFrame:
    """Estimate temperature and wind speed for each hut without a usable reading.

    Uses inverse distance weighting (IDW) with a power of 2.
    """
    measures = ["temperature", "wind_speed"]
    observed_huts = join_to_huts_by_name(
        huts, get_latest_readings(readings.dropna(subset=measures), *measures)
    )
    sources = stage(observed_huts.select("hut_id", "lat", "lon", *measures))
    unobserved_huts = huts.join(sources, "hut_id", "anti").withColumnRenamed(
        "hut_id", "origin_id"
    )
    neighbours = nearest(
        unobserved_huts,
        sources.withColumnRenamed("hut_id", "target_id"),
        count=max_neighbours,
        within_km=within_km,
    )
    weight = F.greatest("distance_km", F.lit(MIN_WEIGHTING_DISTANCE_KM)) ** -2
    return (
        unobserved_huts.join(neighbours, "origin_id", "left")
        .groupBy(F.col("origin_id").alias("hut_id"))
        .agg(
            F.count("target_id").cast("int").alias("source_count"),
            F.min("distance_km").alias("nearest_km"),
            *(
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in measures
            ),
        )
    )


def nearest_safer_hut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest safer hut for hikers at each hut whose latest reading is risky."""
    return find_nearest_safer_huts(
        read_table(spark, data_dir, "huts"), read_archived_readings(spark, data_dir)
    )


def unmonitored_hut_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conditions at huts without readings, such as blocklisted ones."""
    huts = read_table(spark, data_dir, "huts")
    return interpolate_missing_weather(huts, read_archived_readings(spark, data_dir))
