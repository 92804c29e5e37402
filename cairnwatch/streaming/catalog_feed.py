"""Send only the hut records of each published catalog to the catalog topic.

The catalog folder also contains reports and uncommitted writes, so it cannot be tailed directly.
Instead, a stream reads the commit log and queues each committed version's lines for the shipper.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairnwatch.functions import json_text
from cairnwatch.functions.times import parse_time
from cairnwatch.operators.rows import repartition_if_needed
from cairnwatch.plans.catalog import build_catalog, refresh_catalog
from cairnwatch.schemas import HUT_SCHEMA
from cairnwatch.sources.brokers import CATALOG_TOPIC, Broker, FolderBroker, header
from cairnwatch.sources.lines import CATALOG_FILE, tail_lines
from cairnwatch.sources.storage import Storage
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.versions import MAIN_PART, VersionedFolder
from cairnwatch.sources.workspace import new_run_folder
from cairnwatch.streaming.runner import (
    await_available_data,
    run_until_caught_up,
    for_each_batch,
    started,
)
from cairnwatch.streaming.shipping import ship_lines


@contextmanager
def following_catalog(
    spark: SparkSession, catalog: str, progress: str
) -> Iterator[tuple[DataFrame, StreamingQuery]]:
    """Yield a stream of lines from all committed catalogs, and the query that enqueues them.

    Each line's ``origin`` is its catalog version number. The queue is stored under ``progress``.
    """
    catalog_folder = VersionedFolder(spark, catalog)
    queue = Storage(spark, f"{progress}/catalogs")

    def enqueue_commits(commits: DataFrame, _: int) -> None:
        for (version,) in commits.toLocalIterator():
            data_path = catalog_folder.path(
                catalog_folder.version(version).content[MAIN_PART]["folder"]
            )
            queue.create_folder_once(
                str(version), spark.read.text(data_path).write.text
            )

    with started(
        for_each_batch(catalog_folder.commits(), enqueue_commits, queue.root)
    ) as enqueue_query:
        await_available_data(enqueue_query)
        yield tail_lines(spark, queue.root, CATALOG_FILE), enqueue_query


def send_pending_catalogs(
    spark: SparkSession, catalog: str, broker: Broker, progress: str
) -> None:
    """Send the hut records of every committed version that has not been sent yet."""
    with following_catalog(spark, catalog, progress) as (lines, _):
        run_until_caught_up(ship_lines(lines, broker, progress))


def publish_to_topic(
    responses: DataFrame,
    nodes: DataFrame,
    boxes: DataFrame,
    catalog: str,
    broker: Broker,
    progress: str,
    built_at: datetime | None = None,
    refreshed_at: datetime | None = None,
) -> None:
    """Build the catalog from stored responses, refresh from an extract, and send both versions."""
    build_catalog(responses, boxes, catalog, built_at)
    send_pending_catalogs(boxes.sparkSession, catalog, broker, progress)
    refresh_catalog(nodes, boxes, catalog, refreshed_at)
    send_pending_catalogs(boxes.sparkSession, catalog, broker, progress)


def catalog_publication_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog topic's messages after an initial build and a refresh two days later."""
    run_dir = new_run_folder(spark, "catalog-feed")
    built_at = ARCHIVE_CLOCK - timedelta(days=2)
    broker = FolderBroker(f"{run_dir}/topics")
    responses = repartition_if_needed(read_table(spark, data_dir, "map_responses"))
    nodes, boxes = (
        read_table(spark, data_dir, name) for name in ("map_nodes", "region_boxes")
    )
    catalog = f"{run_dir}/catalog"
    progress = f"{run_dir}/progress"
    publish_to_topic(
        responses, nodes, boxes, catalog, broker, progress, built_at, ARCHIVE_CLOCK
    )

    value = F.col("value").cast("string")
    messages = broker.read(spark, CATALOG_TOPIC).withColumn(
        "hut", json_text.decode(value, HUT_SCHEMA)
    )
    return messages.select(
        header("origin").cast("int").alias("catalog_version"),
        "hut.hut_id",
        "topic",
        parse_time(header("record_time")).alias("record_time"),
        value.alias("value"),
        *(f"hut.{name}" for name in HUT_SCHEMA.names[1:]),
    )
