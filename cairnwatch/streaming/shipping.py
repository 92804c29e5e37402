"""Route collector output lines to broker topics."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cairnwatch.functions.times import event_time_text, record_time
from cairnwatch.operators.decoding import with_decoded
from cairnwatch.schemas import STRING, make_struct
from cairnwatch.sources.brokers import (
    CATALOG_TOPIC,
    WEATHER_TOPIC,
    Broker,
    FolderBroker,
)
from cairnwatch.sources.lines import CATALOG_FILE, WEATHER_FILE
from cairnwatch.sources.workspace import new_run_folder
from cairnwatch.streaming.runner import replay_table

log = logging.getLogger(__name__)


class Route(NamedTuple):
    """The tag and destination topic for a file's lines."""

    tag: str
    topic: str


ROUTES = {
    CATALOG_FILE: Route("huts.data", CATALOG_TOPIC),
    WEATHER_FILE: Route("weather.data", WEATHER_TOPIC),
}
MAX_LINE_BYTES = 32_768


def route_lines(
    lines: DataFrame,
    routes: Mapping[str, Route] = ROUTES,
    max_line_bytes: int | None = MAX_LINE_BYTES,
) -> DataFrame:
    """Convert lines from routed files to messages. Payloads are unchanged, even if not valid JSON.

    The record time and, if present, the ``origin`` column are sent as headers. Oversized lines
    are dropped and counted in the observed metric ``shipping.over_long``.
    """
    route_map = F.map_from_arrays(
        F.lit(list(routes)),
        F.lit([[route.tag, route.topic] for route in routes.values()]),
    )
    routed = lines.filter(F.col("file_name").isin(*routes) & F.col("line").isNotNull())
    if max_line_bytes is not None:
        is_oversized = F.octet_length("line") > max_line_bytes
        routed = routed.observe("shipping", F.count_if(is_oversized).alias("over_long"))
        routed = routed.filter(~is_oversized)
    route = route_map[F.col("file_name")]
    recorded_at = record_time(F.col("fields.ingestion_time"), F.col("read_at"))
    origin_header = [F.lit("origin"), "origin"] if "origin" in lines.columns else []
    headers = F.create_map(
        F.lit("record_time"), event_time_text("broker_time"), *origin_header
    )
    decoded = with_decoded(
        routed, "fields", F.col("line"), make_struct(ingestion_time=STRING)
    )
    return decoded.withColumn("broker_time", recorded_at).select(
        F.col("line_id").alias("message_id"),
        route[0].alias("tag"),
        route[1].alias("topic"),
        "broker_time",
        F.col("line").cast("binary").alias("value"),
        headers.alias("headers"),
    )


def ship_lines(
    lines: DataFrame,
    broker: Broker,
    progress: str,
    routes: Mapping[str, Route] = ROUTES,
    max_line_bytes: int | None = MAX_LINE_BYTES,
) -> DataStreamWriter:
    """Publish a stream of lines to their topics, using ``progress`` as the checkpoint location."""
    messages = route_lines(lines, routes, max_line_bytes)
    return broker.producer(messages).option("checkpointLocation", progress)


def line_shipping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the archived lines with one restart and return the published messages."""
    run_dir = new_run_folder(spark, "shipping")
    broker = FolderBroker(f"{run_dir}/topics")
    job_factory = partial(ship_lines, broker=broker, progress=f"{run_dir}/progress")
    metrics = replay_table(spark, data_dir, "tailed_lines", job_factory)
    log.info(
        "Skipped %d over-long lines of %d", metrics["over_long"], metrics["input_rows"]
    )
    return broker.read(spark, CATALOG_TOPIC, WEATHER_TOPIC).select(
        F.col("message_id").alias("line_id"),
        "tag",
        "topic",
        F.col("broker_time").alias("record_time"),
        F.col("value").cast("string"),
    )
