"""Match readings to huts by name, handling duplicate names, typos and catalog changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.geo import distance_km, is_located
from cairnwatch.functions.text import name_key
from cairnwatch.operators.joins import lookup_join, unmatched
from cairnwatch.operators.nearest import nearest
from cairnwatch.operators.ordered import nearest_non_null_agg, with_running_aggregates
from cairnwatch.operators.rows import repartition_if_needed, union_all
from cairnwatch.operators.spelling import fuzzy_join
from cairnwatch.plans.messages import decode_hut_records, decode_readings
from cairnwatch.plans.readings import get_named_huts, get_named_readings
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import stage

MAX_EDIT_DISTANCE = 2


def count_readings_by_name(events: DataFrame) -> DataFrame:
    """Count the ``readings`` for each ``name_key``."""
    return (
        get_named_readings(events)
        .groupBy("name_key")
        .agg(F.count("*").alias("readings"))
    )


def resolve_huts(events: DataFrame, huts: DataFrame) -> DataFrame:
    """Resolve each reading to at most one hut, the nearest of the ``candidates`` with its name.

    A reading without coordinates is matched only if there is exactly one candidate.
    """
    huts = get_named_huts(huts)
    name_lookup = stage(
        huts.groupBy("name_key").agg(
            F.count("*").cast("int").alias("candidates"),
            F.when(F.count("*") == 1, F.min(F.struct("hut_id", "lat", "lon"))).alias(
                "only"
            ),
        )
    )
    readings = get_named_readings(events).select("event_id", "name_key", "location.*")
    readings = lookup_join(readings, name_lookup, ["name_key"], "left").fillna(
        {"candidates": 0}
    )

    # Huts repeatedly send the same coordinates, so deduplicate to look up each position once.
    position = F.struct("lat", "lon").alias("origin_id")
    ambiguous = (
        readings.filter(F.col("candidates") > 1).select("name_key", position).distinct()
    )
    candidate_huts = lookup_join(
        huts, name_lookup.filter(F.col("candidates") > 1), ["name_key"], "semi"
    )
    nearest_huts = nearest(
        ambiguous.select("*", "origin_id.*"),
        candidate_huts.select(
            "name_key", F.col("hut_id").alias("target_id"), "lat", "lon"
        ),
        by=["name_key"],
    )
    resolved = lookup_join(
        readings.select("*", position),
        stage(nearest_huts),
        ["name_key", "origin_id"],
        "left",
    )
    unique_match_km = distance_km(
        F.col("lat"), F.col("lon"), F.col("only.lat"), F.col("only.lon")
    )
    return resolved.select(
        "event_id",
        "candidates",
        F.coalesce("target_id", "only.hut_id").alias("hut_id"),
        F.when(
            is_located("lat", "lon"), F.coalesce("distance_km", unique_match_km)
        ).alias("distance_km"),
    )


def join_catalog_as_of(messages: DataFrame) -> DataFrame:
    """Join each weather message to the latest catalog entry for its name, as of its broker time.

    Entries and readings are unioned into one timeline per name to avoid a many-to-many join.
    """
    entry = F.struct(
        F.col("message_id").alias("catalog_message_id"),
        "hut_id",
        "region",
        "lat",
        "lon",
    )
    entries = get_named_huts(decode_hut_records(messages)).select(
        "name_key", "broker_time", "message_id", entry.alias("entry")
    )
    readings = decode_readings(messages).select(
        name_key("hut_name").alias("name_key"), "broker_time", "message_id"
    )
    timeline = stage(union_all([entries, readings])).withColumn(
        "is_reading", F.isnull("entry")
    )
    matched = with_running_aggregates(
        timeline,
        ["name_key"],
        ["broker_time", "is_reading", "message_id"],
        before={"current": nearest_non_null_agg(F.col("entry"))},
    )
    return matched.filter("is_reading").select("message_id", "current.*")


def find_duplicate_hut_names(huts: DataFrame, events: DataFrame) -> DataFrame:
    """Return names shared by multiple huts, with the ``extra_records`` caused by join fan-out."""
    per_region = get_named_huts(huts).groupBy("name_key", "region")
    name_groups = (
        per_region.agg(F.collect_list("hut_id").alias("hut_ids"))
        .groupBy("name_key")
        .agg(
            F.sum(F.size("hut_ids")).alias("hut_count"),
            F.sort_array(F.flatten(F.collect_list("hut_ids"))).alias("hut_ids"),
            F.count("region").alias("region_count"),
        )
    )
    return (
        name_groups.filter(F.col("hut_count") > 1)
        .join(count_readings_by_name(events), "name_key", "left")
        .fillna({"readings": 0})
        .withColumn("extra_records", F.col("readings") * (F.col("hut_count") - 1))
    )


def suggest_hut_names(
    events: DataFrame, huts: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the hut with the smallest edit distance for each unmatched reading name."""
    known_names = (
        get_named_huts(huts)
        .groupBy("name_key")
        .agg(F.min("hut_id").alias("suggested_hut_id"))
    )
    unmatched_names = stage(
        unmatched(count_readings_by_name(events), known_names, ["name_key"])
    )
    candidate_pairs = fuzzy_join(
        unmatched_names.select(F.col("name_key").alias("query")),
        known_names.withColumnRenamed("name_key", "word"),
        max_edits,
    )
    best_matches = candidate_pairs.groupBy(F.col("query").alias("name_key")).agg(
        F.min(F.struct("edit_distance", "suggested_hut_id")).alias("best")
    )
    return unmatched_names.join(best_matches, "name_key", "left").select(
        "name_key", "readings", "best.suggested_hut_id", "best.edit_distance"
    )


def reading_hut_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reading to a hut, using its coordinates to disambiguate duplicate names."""
    events = read_table(spark, data_dir, "weather_events")
    return resolve_huts(events, read_table(spark, data_dir, "huts"))


def readings_with_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather message with the catalog entry that was current when it arrived."""
    return join_catalog_as_of(
        repartition_if_needed(read_table(spark, data_dir, "messages"))
    )


def namesake_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate hut names and the number of extra risk records they create."""
    events = read_table(spark, data_dir, "weather_events")
    return find_duplicate_hut_names(read_table(spark, data_dir, "huts"), events)


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading names that match no hut, with the best fuzzy match for each."""
    events = read_table(spark, data_dir, "weather_events")
    return suggest_hut_names(events, read_table(spark, data_dir, "huts"))
