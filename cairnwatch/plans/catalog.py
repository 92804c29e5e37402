"""Build, publish and refresh the hut catalog from map data."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cairnwatch.functions import json_text
from cairnwatch.functions.rules import first_match
from cairnwatch.functions.text import is_blank, strip_white_space
from cairnwatch.functions.times import catalog_time_text, resolve_current_time
from cairnwatch.operators.decoding import with_decoded
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.rows import repartition_if_needed, with_column_evaluated_once
from cairnwatch.schemas import HUT_SCHEMA, MAP_NODE_SCHEMA, STRING, make_struct
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.versions import Snapshot, get_current_snapshot, publish
from cairnwatch.sources.workspace import new_run_folder, stage

log = logging.getLogger(__name__)

# Map tags that identify a node as a hut.
HUT_TAGS = (
    ("tourism", "alpine_hut"),
    ("tourism", "wilderness_hut"),
    ("shelter_type", "basic_hut"),
)

# Placeholder that mappers use when a hut's name is unknown.
PLACEHOLDER_NAME = "unnamed hut"

# No weather is collected for a hut whose name contains one of these words.
BLOCKLIST = ("rifugio", "bivacco", "malga", "unknown", "unnamed")

HTTP_OK = 200

_MAP_RESPONSE_BODY_SCHEMA = make_struct(elements=ArrayType(STRING))
_TILE_DEGREES = 2


def with_elements(responses: DataFrame) -> DataFrame:
    """Parse each stored map response's ``elements`` as JSON strings; null for failed attempts."""
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    elements = F.when(
        F.col("answer").isNotNull(), F.coalesce("answer.elements", F.array())
    )
    decoded = with_decoded(responses, "answer", body, _MAP_RESPONSE_BODY_SCHEMA)
    return decoded.withColumn("elements", elements).drop("answer")


def decode_map_nodes(responses: DataFrame) -> DataFrame:
    """Explode successful responses into nodes, with ``response_id``, ``region`` and ``pos``."""
    entry = F.posexplode("elements").alias("pos", "entry")
    entries = with_elements(responses).select("response_id", "region", entry)
    nodes = with_column_evaluated_once(
        entries, "node", json_text.decode(F.col("entry"), MAP_NODE_SCHEMA)
    )
    return nodes.select("response_id", "region", "pos", "node.*")


def select_hut_nodes(
    nodes: DataFrame, tags: Sequence[tuple[str, str]] = HUT_TAGS
) -> DataFrame:
    """Return the nodes that exactly match at least one of the tags."""
    return nodes.filter(
        reduce(or_, (F.col("tags")[key] == value for key, value in tags))
    )


def node_rejection_reason() -> Column:
    """Return the first validation rule that a node fails, or null if it is valid.

    The map uses zero for an unknown coordinate. The placeholder name only matches if it has no
    surrounding whitespace.
    """
    name = F.col("tags")["name"]
    lat = F.col("lat")
    lon = F.col("lon")
    return first_match(
        {
            "no_name": is_blank(name),
            "placeholder_name": F.lower(name) == PLACEHOLDER_NAME,
            "no_coordinate": lat.isNull() | lon.isNull(),
            "zero_coordinate": (lat == 0) | (lon == 0),
        }
    )


def filter_valid_nodes(nodes: DataFrame) -> DataFrame:
    """Keep valid nodes with a non-null id, replacing ``tags`` with the trimmed ``name``."""
    valid_nodes = nodes.filter(
        F.col("id").isNotNull() & node_rejection_reason().isNull()
    )
    return valid_nodes.withColumn(
        "name", strip_white_space(F.col("tags")["name"])
    ).drop("tags")


def join_regions(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every bounding box containing it, adding ``priority`` and ``region``.

    Bounds are inclusive. Each box is exploded into the map tiles it covers, which turns the range
    join into an equi-join.
    """
    tiles = boxes.withColumn(
        "_row", F.explode(F.sequence(_tile_index("south"), _tile_index("north")))
    )
    tiles = tiles.withColumn(
        "_column", F.explode(F.sequence(_tile_index("west"), _tile_index("east")))
    )
    tiled_points = points.withColumns(
        {"_row": _tile_index("lat"), "_column": _tile_index("lon")}
    )
    return (
        lookup_join(tiled_points, tiles, ["_row", "_column"])
        .filter(F.col("lat").between(F.col("south"), F.col("north")))
        .filter(F.col("lon").between(F.col("west"), F.col("east")))
        .select(*points.columns, "priority", "region")
    )


def _tile_index(degrees_col: str) -> Column:
    return F.floor(
        F.greatest(F.least(degrees_col, F.lit(180)), F.lit(-180)) / _TILE_DEGREES
    )


def build_hut_records(
    nodes: DataFrame, precedence: Sequence[str], clock: datetime | None
) -> DataFrame:
    """Deduplicate valid nodes by id into catalog records, keeping the first by ``precedence``."""
    first_record = F.min_by(
        F.struct("name", "lat", "lon", "region"), F.struct(*precedence)
    )
    return (
        nodes.groupBy(F.col("id").alias("hut_id"))
        .agg(first_record.alias("hut"))
        .select(
            "hut_id",
            "hut.*",
            catalog_time_text(resolve_current_time(clock)).alias("ingestion_time"),
        )
    )


def build_huts_from_responses(
    responses: DataFrame, boxes: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Build the catalog from stored responses, which the map service filtered by tag and box."""
    nodes = filter_valid_nodes(decode_map_nodes(responses))
    nodes_with_priority = lookup_join(
        nodes, boxes.select("region", "priority"), ["region"]
    )
    return build_hut_records(
        nodes_with_priority, ["priority", "response_id", "pos"], clock
    )


def match_hut_nodes_to_regions(nodes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Deduplicate an extract's valid hut nodes and join each to the boxes that contain it."""
    return join_regions(
        filter_valid_nodes(select_hut_nodes(nodes)).dropDuplicates(["id"]), boxes
    )


def build_huts_from_extract(
    nodes: DataFrame, boxes: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Build the catalog from a bulk extract, using each hut's first matching box by priority."""
    return build_hut_records(
        match_hut_nodes_to_regions(nodes, boxes), ["priority"], clock
    )


def is_blocked_by(word: str) -> Column:
    """Return whether the hut's name contains ``word`` as a case-insensitive substring."""
    return F.coalesce(F.lower("name").contains(word.lower()), F.lit(False))


def is_monitored(blocklist: Sequence[str] = BLOCKLIST) -> Column:
    """Return whether weather is collected for a hut: its name is non-empty and not blocklisted."""
    is_name_missing = F.col("name").isNull() | (F.col("name") == "")
    return ~reduce(or_, map(is_blocked_by, blocklist), is_name_missing)


def count_huts_by_region(huts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count total and monitored huts for each region in ``boxes``, including empty regions."""
    counts = huts.groupBy("region").agg(
        F.count("*").alias("hut_count"),
        F.count_if(is_monitored()).alias("monitored_count"),
    )
    all_regions = boxes.join(counts, "region", "left").fillna(
        0, ["hut_count", "monitored_count"]
    )
    return all_regions.select("priority", "region", "hut_count", "monitored_count")


def publish_catalog(huts: DataFrame, output: str, **reports: DataFrame) -> Snapshot:
    """Replace the catalog at ``output`` with ``huts``, written as JSON Lines."""
    return publish(huts.select(HUT_SCHEMA.names), output, "json", **reports)


def _publish_with_counts(huts: DataFrame, boxes: DataFrame, output: str) -> Snapshot:
    huts = stage(huts)
    catalog = publish_catalog(
        huts, output, region_counts=count_huts_by_region(huts, boxes)
    )
    log.info(
        "Published catalog %d with its region_counts at %s",
        catalog.version.number,
        output,
    )
    return catalog


def build_catalog(
    responses: DataFrame, boxes: DataFrame, output: str, clock: datetime | None = None
) -> Snapshot:
    """Build and publish the catalog and per-region hut counts from stored map responses."""
    return _publish_with_counts(
        build_huts_from_responses(responses, boxes, clock), boxes, output
    )


def build_catalog_from_extract(
    nodes: DataFrame, boxes: DataFrame, output: str, clock: datetime | None = None
) -> Snapshot:
    """Build and publish the catalog and per-region hut counts from a bulk map extract."""
    return _publish_with_counts(
        build_huts_from_extract(nodes, boxes, clock), boxes, output
    )


def diff_catalogs(old_huts: DataFrame, new_huts: DataFrame) -> DataFrame:
    """Return every hut in either catalog with its ``change_type``.

    Unchanged huts keep their existing record, including the ingestion time.
    """

    def pack_record(huts: DataFrame, alias: str) -> DataFrame:
        return huts.select("hut_id", F.struct(*HUT_SCHEMA.names[1:]).alias(alias))

    old, new = F.col("old"), F.col("new")
    is_unchanged = old.dropFields("ingestion_time") == new.dropFields("ingestion_time")
    change_type = first_match(
        {"inserted": old.isNull(), "deleted": new.isNull(), "unchanged": is_unchanged},
        default="updated",
    )
    return (
        pack_record(old_huts, "old")
        .join(pack_record(new_huts, "new"), "hut_id", "full")
        .withColumn("hut", F.when(new.isNull() | is_unchanged, old).otherwise(new))
        .select("hut_id", "hut.*", change_type.alias("change_type"))
    )


def refresh_catalog(
    nodes: DataFrame, boxes: DataFrame, output: str, clock: datetime | None = None
) -> Snapshot:
    """Sync the published catalog with a new extract and publish the changes alongside it."""
    current_huts = get_current_snapshot(nodes.sparkSession, output).read()
    changes = stage(
        diff_catalogs(current_huts, build_huts_from_extract(nodes, boxes, clock))
    )
    active_huts = changes.filter(F.col("change_type") != "deleted")
    return publish_catalog(active_huts, output, changes=changes)


def hut_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and return the catalog from the stored map responses."""
    responses = repartition_if_needed(read_table(spark, data_dir, "map_responses"))
    boxes = read_table(spark, data_dir, "region_boxes")
    return build_catalog(
        responses, boxes, new_run_folder(spark, "catalog"), ARCHIVE_CLOCK
    ).read()


def hut_catalog_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and return the catalog from the bulk map extract."""
    nodes = read_table(spark, data_dir, "map_nodes")
    boxes = read_table(spark, data_dir, "region_boxes")
    output = new_run_folder(spark, "catalog")
    return build_catalog_from_extract(nodes, boxes, output, ARCHIVE_CLOCK).read()


def catalog_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the catalog from the map extract and return the diff."""
    nodes = read_table(spark, data_dir, "map_nodes")
    boxes = read_table(spark, data_dir, "region_boxes")
    output = new_run_folder(spark, "catalog")
    publish_catalog(read_table(spark, data_dir, "huts"), output)
    return refresh_catalog(nodes, boxes, output, ARCHIVE_CLOCK).read("changes")


def huts_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog huts and monitored huts in every region."""
    huts = read_table(spark, data_dir, "huts")
    return count_huts_by_region(huts, read_table(spark, data_dir, "region_boxes"))
