"""Weather collection: batch huts into API requests and convert the responses to events.

For a batch of coordinates, the weather API returns a list in request order and without ids.
Batch and position are therefore the only join key between an entry and its hut, so the batch
assignments used for the requests must be stored with the responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from cairnwatch.functions import json_text
from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.text import format_coordinate, region_or_unknown
from cairnwatch.functions.times import event_time_text
from cairnwatch.operators.decoding import with_decoded_list
from cairnwatch.operators.joins import lookup_join, unmatched
from cairnwatch.operators.ordered import with_row_index
from cairnwatch.operators.rows import rebalance_by
from cairnwatch.plans.catalog import BLOCKLIST, HTTP_OK, is_monitored
from cairnwatch.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    POLLED_HUT_SCHEMA,
    make_struct,
)
from cairnwatch.sources.storage import Storage
from cairnwatch.sources.tables import (
    read_json_lines,
    read_table,
    create_partition_overwrite_writer,
)
from cairnwatch.sources.versions import (
    Snapshot,
    VersionedFolder,
    get_current_snapshot,
    publish,
)
from cairnwatch.sources.workspace import new_run_folder, stage

BATCH_SIZE = 25
HTTP_RATE_LIMITED = 429
# The leading underscore makes Spark skip this folder when reading the events.
COVERAGE_FOLDER = "_coverage"

# Maps each event measure to its field name in the weather API.
API_FIELD_MAPPING = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "wind_speed": "wind_speed_10m",
    "precipitation": "precipitation",
    "weather_code": "weather_code",
    "cloud_cover": "cloud_cover",
}

COLLECTED_EVENT_SCHEMA = StructType(
    [*make_struct(cycle_id=LONG, hut_id=LONG), *EVENT_SCHEMA]
)

_ENTRY_SCHEMA = make_struct(latitude=DOUBLE, longitude=DOUBLE, current=VariantType())
_CURRENT_WEATHER_SCHEMA = make_struct(
    **dict.fromkeys(API_FIELD_MAPPING.values(), DOUBLE)
)


def assign_batches(
    huts: DataFrame, region_boxes: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each hut a ``batch_id`` and ``pos``, ordered by region priority and then id.

    Huts outside the listed regions sort last.
    """
    prioritized = lookup_join(
        huts, region_boxes.select("region", "priority"), ["region"], "left"
    ).select(
        "hut_id", "lat", "lon", "priority", F.col("priority").isNull().alias("unlisted")
    )
    indexed_huts = with_row_index(
        stage(prioritized), ["unlisted", "priority", "hut_id"], "place"
    )
    return split_into_batches(indexed_huts.drop("unlisted", "priority"), batch_size)


def split_into_batches(indexed_huts: DataFrame, batch_size: int) -> DataFrame:
    """Convert each hut's zero-based row index, ``place``, to a ``batch_id`` and ``pos``."""
    if batch_size < 1:
        raise ValueError("A batch must hold at least one hut.")
    row_index = F.col("place")
    batch_columns = {
        "batch_id": F.floor(row_index / batch_size),
        "pos": (row_index % batch_size).cast("int"),
    }
    return indexed_huts.withColumns(batch_columns).drop("place")


def build_batch_requests(
    assignments: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Return one row per batch, with comma-separated latitudes and longitudes for the API."""
    lat, lon = (format_coordinate(F.col(name)).alias(name) for name in ("lat", "lon"))
    sorted_huts = F.sort_array(F.collect_list(F.struct("pos", "hut_id", lat, lon)))
    return (
        assignments.groupBy(*keys)
        .agg(sorted_huts.alias("huts"))
        .select(
            *keys,
            F.size("huts").alias("hut_count"),
            F.col("huts.hut_id").alias("hut_ids"),
            F.array_join("huts.lat", ",").alias("latitudes"),
            F.array_join("huts.lon", ",").alias("longitudes"),
        )
    )


def plan_requests(
    huts: DataFrame,
    region_boxes: DataFrame,
    output: str,
    blocklist: Sequence[str] = BLOCKLIST,
    batch_size: int = BATCH_SIZE,
) -> Snapshot:
    """Publish the batch assignments of monitored huts and their ``requests`` in one snapshot."""
    assignments = stage(
        assign_batches(huts.filter(is_monitored(blocklist)), region_boxes, batch_size)
    )
    return publish(
        assignments.select(POLLED_HUT_SCHEMA.names),
        output,
        requests=build_batch_requests(assignments),
    )


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by cycle and batch, and parse ``entries`` (null for failed requests).

    Each entry has a ``latitude``, a ``longitude`` and the ``current`` weather as a variant.
    """
    deduplicated = responses.dropDuplicates(["cycle_id", "batch_id"])
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return with_decoded_list(deduplicated, "entries", body, _ENTRY_SCHEMA).drop("body")


def has_reading(entry: Column) -> Column:
    """Return true if ``current`` is an object with at least one key, even if its value is null."""
    return json_text.has_keys(entry["current"])


def decode_entries(parsed_responses: DataFrame) -> DataFrame:
    """Explode to one row per entry, with its ``pos``, decoded measures and ``has_reading`` flag."""
    measures = json_text.decode(F.to_json("current"), _CURRENT_WEATHER_SCHEMA)
    return (
        parsed_responses.select("*", F.posexplode("entries").alias("pos", "entry"))
        .select("*", "entry.*", has_reading(F.col("entry")).alias("has_reading"))
        .withColumn("current", measures)
        .drop("entries", "entry")
    )


def join_polled_huts(
    parsed_responses: DataFrame, assignments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join parsed responses or entries, whose join keys are unique per cycle, to the polled huts."""
    # Force a sort-merge join: the planner would broadcast the responses based on compressed size.
    return parsed_responses.join(assignments.hint("shuffle_merge"), list(keys))


def match_entries_to_huts(
    responses: DataFrame, polled_huts: DataFrame, huts: DataFrame
) -> DataFrame:
    """Join each entry, including empty ones, to its catalog hut by batch and position."""
    assignments = polled_huts.join(
        huts.select("hut_id", "name", "region", "lat", "lon"), "hut_id"
    )
    return join_polled_huts(
        decode_entries(parse_distinct_responses(responses)),
        assignments,
        ["batch_id", "pos"],
    )


def build_weather_events(
    responses: DataFrame, polled_huts: DataFrame, huts: DataFrame
) -> DataFrame:
    """Build one event per matched entry that has a reading. Missing measures stay null."""
    readings = match_entries_to_huts(responses, polled_huts, huts).filter("has_reading")
    current = F.col("current")
    return readings.select(
        "cycle_id",
        "hut_id",
        event_time_text("fetched_at").alias("timestamp"),
        F.col("name").alias("hut_name"),
        region_or_unknown("region").alias("region"),
        *(
            current[field].try_cast(EVENT_SCHEMA[measure].dataType).alias(measure)
            for measure, field in API_FIELD_MAPPING.items()
        ),
        F.struct(
            nan_to_null("lat").alias("lat"), nan_to_null("lon").alias("lon")
        ).alias("location"),
    )


def compute_cycle_coverage(
    responses: DataFrame, events: DataFrame, polled_huts: DataFrame
) -> DataFrame:
    """Compute batch counts and the ratio of events to polled huts for each cycle."""
    is_rate_limited = F.col("http_status") == HTTP_RATE_LIMITED
    batch_counts = (
        responses.select("cycle_id", "batch_id", "http_status")
        .distinct()
        .groupBy("cycle_id")
        .agg(
            F.count("*").alias("batches"),
            F.count_if(is_rate_limited).alias("rate_limited_batches"),
        )
    )
    return (
        batch_counts.join(events.groupBy("cycle_id").count(), "cycle_id", "left")
        .withColumnRenamed("count", "event_count")
        .fillna({"event_count": 0})
        .withColumn("polled_count", polled_huts.agg(F.count("*")).scalar())
        .withColumn("coverage", F.try_divide("event_count", "polled_count"))
    )


def write_cycles(events: DataFrame, cycles: DataFrame, output: str) -> None:
    """Write events as JSON lines partitioned by cycle, overwriting only the given ``cycles``.

    A streaming file source treats every new file as new events, so only partitions whose
    contents have changed are rewritten.
    """
    fields = events.drop("cycle_id").columns
    lines = events.select("cycle_id", json_text.encode(*fields).alias("value"))
    if Storage(events.sparkSession, output).exists():
        lines = stage(lines)
        cycle_ids = cycles.select("cycle_id").distinct()
        stored_checksums = _compute_cycle_checksums(
            _read_cycle_lines(cycles, output), "old"
        ).join(cycle_ids, "cycle_id")
        checksums = stage(
            _compute_cycle_checksums(lines, "new").join(
                stored_checksums, "cycle_id", "full"
            )
        )
        changed_cycles = checksums.filter(~F.equal_null("new", "old")).select(
            "cycle_id"
        )
        lines = lookup_join(lines, changed_cycles, ["cycle_id"], "semi")
        # Only the CSV writer emits nothing for a null, so a cycle without events gets an empty file.
        empty_cycles = checksums.filter(F.isnull("new")).select(
            "cycle_id", F.lit(None).cast("string")
        )
        create_partition_overwrite_writer(empty_cycles, "cycle_id").csv(output)
    create_partition_overwrite_writer(rebalance_by(lines, "cycle_id"), "cycle_id").text(
        output
    )


def collect_events(
    responses: DataFrame, polled_huts: DataFrame, huts: DataFrame, output: str
) -> DataFrame:
    """Write events for the cycles in ``responses``, then upsert and return the coverage report."""
    spark = responses.sparkSession
    report_path = f"{output}/{COVERAGE_FOLDER}"
    write_cycles(build_weather_events(responses, polled_huts, huts), responses, output)
    coverage = compute_cycle_coverage(
        responses, _read_cycle_lines(responses, output), polled_huts
    )
    if VersionedFolder(spark, report_path).current().number:
        retained_coverage = unmatched(
            get_current_snapshot(spark, report_path).read(), responses, ["cycle_id"]
        )
        coverage = coverage.unionByName(retained_coverage)
    return publish(coverage, report_path, "json").read()


def _read_cycle_lines(cycles: DataFrame, output: str) -> DataFrame:
    """Read the stored JSON lines, pruning partitions outside the id range of ``cycles``."""
    min_id, max_id = cycles.agg(F.min("cycle_id"), F.max("cycle_id")).first()
    lines = cycles.sparkSession.read.text(output)
    cycle_id = (F.col("cycle_id") if "cycle_id" in lines.columns else F.lit(None)).cast(
        LONG
    )
    return lines.filter(cycle_id.between(F.lit(min_id), F.lit(max_id))).withColumn(
        "cycle_id", cycle_id
    )


def _compute_cycle_checksums(lines: DataFrame, output_col: str) -> DataFrame:
    """Compute an order-independent checksum of each cycle's lines."""
    return lines.groupBy("cycle_id").agg(
        F.sum(F.xxhash64("value").cast("decimal(28)")).alias(output_col)
    )


def read_collected_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events of all cycles written by ``collect_events``."""
    return read_json_lines(spark, output, COLLECTED_EVENT_SCHEMA).select(
        COLLECTED_EVENT_SCHEMA.names
    )


def read_collection_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the stored responses, the batch assignments used to request them, and the catalog."""
    table_names = ("weather_responses", "polled_huts", "huts")
    return tuple(read_table(spark, data_dir, name) for name in table_names)


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the batch requests that cover all monitored huts."""
    huts = read_table(spark, data_dir, "huts")
    region_boxes = read_table(spark, data_dir, "region_boxes")
    return plan_requests(huts, region_boxes, new_run_folder(spark, "requests")).read(
        "requests"
    )


def weather_event_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the events for the stored weather responses, and publish their coverage."""
    output = new_run_folder(spark, "events")
    collect_events(*read_collection_tables(spark, data_dir), output)
    return read_collected_events(spark, output)
