"""Data quality audits for missing, unmonitored and duplicate catalog huts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnwatch.functions.text import region_or_unknown
from cairnwatch.operators.joins import unmatched
from cairnwatch.operators.proximity import cluster_by_distance
from cairnwatch.plans.catalog import (
    BLOCKLIST,
    is_blocked_by,
    join_regions,
    node_rejection_reason,
    match_hut_nodes_to_regions,
    select_hut_nodes,
    with_elements,
)
from cairnwatch.sources.tables import read_table

SITE_LINK_KM = 0.1


def find_rejected_nodes(nodes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each hut node excluded from the catalog, with its first rejection ``reason``."""
    reason = F.coalesce(node_rejection_reason(), F.lit("outside_regions")).alias(
        "reason"
    )
    candidates = select_hut_nodes(nodes).select(
        "id", reason, F.col("tags.name"), "lat", "lon"
    )
    return unmatched(
        candidates.distinct(), match_hut_nodes_to_regions(nodes, boxes), ["id"]
    )


def count_region_overlaps(huts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count the huts in each bounding box, grouped by the region assigned to them by priority."""
    assigned_region = F.min_by("region", "priority").over(Window.partitionBy("hut_id"))
    box_total = F.sum("hut_count").over(Window.partitionBy("box_region"))
    return (
        join_regions(huts.select("hut_id", "lat", "lon"), boxes)
        .select(
            F.col("region").alias("box_region"), assigned_region.alias("winning_region")
        )
        .groupBy("box_region", "winning_region")
        .agg(F.count("*").alias("hut_count"))
        .withColumn("share", F.col("hut_count") / box_total)
    )


def find_region_mismatches(huts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return huts whose stored region differs from the ``box_region`` a rebuild would assign.

    ``in_own_box`` distinguishes overlapping boxes from a hut that lies outside its stored region.
    """
    locations = huts.select("hut_id", "lat", "lon", F.col("region").alias("stored"))
    expected_regions = (
        join_regions(locations, boxes)
        .groupBy("hut_id")
        .agg(
            F.min_by("region", "priority").alias("box_region"),
            F.bool_or(F.col("region") == F.col("stored")).alias("in_own_box"),
        )
    )
    return (
        huts.join(expected_regions, "hut_id", "left")
        .filter(~F.col("region").eqNullSafe(F.col("box_region")))
        .select("hut_id", "name", "region", "box_region", "in_own_box")
        .fillna({"in_own_box": False})
    )


def count_blocked_huts(
    huts: DataFrame, blocklist: Sequence[str] = BLOCKLIST
) -> DataFrame:
    """Count blocked huts per region and word, and those blocked by that word alone."""
    match_flags = F.array(*(is_blocked_by(word).cast("int") for word in blocklist))
    word_matches = huts.select(
        region_or_unknown("region").alias("region"), match_flags.alias("hits")
    ).select(
        "region",
        F.size(F.array_remove("hits", 0)).alias("blocking_words"),
        F.explode(F.map_from_arrays(F.lit(list(blocklist)), "hits")).alias(
            "word", "hit"
        ),
    )
    is_blocked = F.col("hit") == 1
    return (
        word_matches.groupBy("region", "word")
        .agg(
            F.count("*").alias("region_huts"),
            F.count_if(is_blocked).alias("blocked"),
            F.count_if(is_blocked & (F.col("blocking_words") == 1)).alias(
                "blocked_only"
            ),
        )
        .withColumn("blocked_share", F.col("blocked") / F.col("region_huts"))
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Count retried map requests, requests that never succeeded and nodes received per region."""
    requests = (
        with_elements(responses)
        .withColumn("nodes", F.array_size("elements"))
        .groupBy(region_or_unknown("region").alias("region"), "request_id")
        .agg(
            F.count("*").alias("responses"),
            F.count("nodes").alias("good"),
            F.max("attempt").alias("attempts"),
            F.sum("nodes").alias("nodes"),
        )
    )
    return requests.groupBy("region").agg(
        F.sum("responses").alias("responses"),
        F.sum(F.col("responses") - F.col("good")).alias("failed_responses"),
        F.count("*").alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried_requests"),
        F.count_if(F.col("good") == 0).alias("lost_requests"),
        F.coalesce(F.sum("nodes"), F.lit(0)).alias("nodes"),
    )


def cluster_hut_sites(huts: DataFrame, link_km: float = SITE_LINK_KM) -> DataFrame:
    """Cluster huts into sites by transitively linking those at most ``link_km`` apart."""
    clusters = cluster_by_distance(
        huts.select(F.col("hut_id").alias("id"), "lat", "lon"), link_km
    )
    return clusters.toDF("hut_id", "site_id", "site_size")


def rejected_hut_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hut nodes dropped by the catalog build, so they can be fixed on the map."""
    nodes = read_table(spark, data_dir, "map_nodes")
    return find_rejected_nodes(nodes, read_table(spark, data_dir, "region_boxes"))


def region_overlap_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many huts in each region are assigned to overlapping, higher-priority boxes."""
    huts = read_table(spark, data_dir, "huts")
    return count_region_overlaps(huts, read_table(spark, data_dir, "region_boxes"))


def misplaced_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the huts that a catalog rebuild would assign to a different region, or to none."""
    huts = read_table(spark, data_dir, "huts")
    return find_region_mismatches(huts, read_table(spark, data_dir, "region_boxes"))


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the huts that each blocklist word excludes from monitoring, by region."""
    return count_blocked_huts(read_table(spark, data_dir, "huts"))


def map_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retried and failed map requests by region, to explain gaps in the catalog."""
    return summarize_fetch_health(read_table(spark, data_dir, "map_responses"))


def duplicate_hut_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby huts into sites that could each be served by one weather request."""
    return cluster_hut_sites(read_table(spark, data_dir, "huts"))
