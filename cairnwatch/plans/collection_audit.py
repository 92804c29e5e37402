"""Collection audits: cycle coverage, missed polls, polling list drift and mismatched entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnwatch.functions.rules import first_match
from cairnwatch.operators.ordered import with_running_aggregates, total, with_row_index
from cairnwatch.operators.rows import union_all
from cairnwatch.plans.catalog import is_monitored
from cairnwatch.plans.collection import (
    BATCH_SIZE,
    HTTP_RATE_LIMITED,
    build_batch_requests,
    build_weather_events,
    read_collection_tables,
    compute_cycle_coverage,
    split_into_batches,
    parse_distinct_responses,
    has_reading,
    join_polled_huts,
    match_entries_to_huts,
)
from cairnwatch.sources.workspace import stage

# The API snaps coordinates to its own grid, which shifts them by less than this tolerance.
PAIRING_TOLERANCE_DEGREES = 0.05


def compute_batch_progress(
    responses: DataFrame, polled_huts: DataFrame, huts: DataFrame
) -> DataFrame:
    """Count events per batch, including failed batches, with a running total per cycle."""
    batch_keys = ["cycle_id", "batch_id"]
    entries = match_entries_to_huts(responses, polled_huts, huts).select(
        *batch_keys, "has_reading"
    )
    counts = union_all([responses.select(batch_keys), entries]).groupBy(batch_keys)
    counts = stage(counts.agg(F.count_if("has_reading").alias("batch_events")))
    batch_events = F.col("batch_events")
    progress = with_running_aggregates(
        counts, ["cycle_id"], ["batch_id"], before={"earlier": total(batch_events)}
    )
    return progress.select(
        *batch_keys,
        batch_events,
        (F.zeroifnull("earlier") + batch_events).alias("running_events")
    )


def find_missing_batches(responses: DataFrame, polled_huts: DataFrame) -> DataFrame:
    """Return the ``cycle_id`` and ``batch_id`` of each polled batch with no response in a cycle.

    To avoid a cross join of cycles and batches, this indexes the cycles and explodes only the
    gaps between the indexes at which a batch has a response.
    """
    cycles = stage(responses.select("cycle_id").distinct())
    indexed_cycles = with_row_index(cycles, ["cycle_id"], "number")
    received_batches = responses.join(indexed_cycles, "cycle_id").select(
        "batch_id", "number"
    )
    sentinel_rows = polled_huts.select("batch_id", F.lit(-1).alias("number"))
    next_index = F.lead("number").over(Window.partitionBy("batch_id").orderBy("number"))
    gap_start = F.col("number") + 1
    gap_end = F.col("next") - 1
    return (
        received_batches.unionByName(sentinel_rows)
        .distinct()
        .withColumn("next", F.coalesce(next_index, cycles.agg(F.count("*")).scalar()))
        .filter(gap_start <= gap_end)
        .select("batch_id", F.explode(F.sequence(gap_start, gap_end)).alias("number"))
        .join(indexed_cycles, "number")
        .select("cycle_id", "batch_id")
    )


def find_skipped_huts(
    responses: DataFrame, polled_huts: DataFrame, huts: DataFrame
) -> DataFrame:
    """Return the polled huts without an event in each cycle, with the first matching ``reason``."""
    missing_batches = find_missing_batches(responses, polled_huts).withColumn(
        "unrequested", F.lit(True)
    )
    assignments = polled_huts.join(
        huts.select("hut_id", F.lit(True).alias("listed")), "hut_id", "left"
    )
    polls = join_polled_huts(
        union_all([parse_distinct_responses(responses), missing_batches]),
        assignments,
        ["batch_id"],
    )
    reason = first_match(
        {
            "not_requested": F.col("unrequested"),
            "rate_limited": F.col("http_status") == HTTP_RATE_LIMITED,
            "failed": F.col("entries").isNull(),
            "short_answer": ~F.col("pos").between(0, F.array_size("entries") - 1),
            "empty_reading": ~has_reading(F.get("entries", F.col("pos"))),
            "not_in_catalog": F.col("listed").isNull(),
        }
    )
    classified_polls = polls.select(
        "cycle_id", "hut_id", "batch_id", reason.alias("reason")
    )
    return classified_polls.filter(F.col("reason").isNotNull())


def build_retry_requests(
    skipped_huts: DataFrame, huts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each cycle's skipped catalog huts into as few retry requests as possible."""
    retry_huts = stage(
        skipped_huts.join(huts, "hut_id").select("cycle_id", "hut_id", "lat", "lon")
    )
    indexed_huts = with_row_index(retry_huts, ["hut_id"], "place", per=["cycle_id"])
    return build_batch_requests(
        split_into_batches(indexed_huts, batch_size), ["cycle_id", "batch_id"]
    )


def find_polling_list_drift(polled_huts: DataFrame, huts: DataFrame) -> DataFrame:
    """Return huts that are polled but should not be, or vice versa, labeled with the ``problem``."""
    monitored = F.col("monitored")
    is_polled = F.col("batch_id").isNotNull()
    problem = first_match(
        {
            "not_in_catalog": monitored.isNull(),
            "not_monitored": is_polled & ~monitored,
            "not_polled": monitored & ~is_polled,
        }
    )
    return (
        polled_huts.join(huts.withColumn("monitored", is_monitored()), "hut_id", "full")
        .select("hut_id", "name", "batch_id", "pos", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def find_mispaired_entries(
    responses: DataFrame,
    polled_huts: DataFrame,
    huts: DataFrame,
    tolerance: float = PAIRING_TOLERANCE_DEGREES,
) -> DataFrame:
    """Return entries whose coordinates are more than ``tolerance`` degrees from their hut's."""
    return (
        match_entries_to_huts(responses, polled_huts, huts)
        .select(
            "cycle_id",
            "hut_id",
            "batch_id",
            "pos",
            (F.col("latitude") - F.col("lat")).alias("lat_offset"),
            (F.col("longitude") - F.col("lon")).alias("lon_offset"),
        )
        .dropna(subset=["lat_offset", "lon_offset"])
        .filter(F.greatest(F.abs("lat_offset"), F.abs("lon_offset")) > tolerance)
    )


def cycle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of polled huts that produced an event in each cycle."""
    responses, polled_huts, huts = read_collection_tables(spark, data_dir)
    return compute_cycle_coverage(
        responses, build_weather_events(responses, polled_huts, huts), polled_huts
    )


def cycle_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running event count after each batch of a cycle."""
    return compute_batch_progress(*read_collection_tables(spark, data_dir))


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the huts skipped in each cycle, as candidates for a retry."""
    return find_skipped_huts(*read_collection_tables(spark, data_dir))


def retry_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to retry each cycle's missed polls."""
    responses, polled_huts, huts = read_collection_tables(spark, data_dir)
    return build_retry_requests(find_skipped_huts(responses, polled_huts, huts), huts)


def polling_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the polling list has drifted from the catalog and needs a refresh."""
    _, polled_huts, huts = read_collection_tables(spark, data_dir)
    return find_polling_list_drift(polled_huts, huts)


def mispaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that the positional join matched to the wrong hut."""
    return find_mispaired_entries(*read_collection_tables(spark, data_dir))
