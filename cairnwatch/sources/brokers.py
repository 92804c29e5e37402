"""Message brokers backed by Kafka or a shared folder.

Input messages require ``message_id``, ``topic`` and a binary ``value``. Optional columns are
``broker_time``, a ``tag`` identifying the source, and a string map of ``headers``. Consumed
messages have the fields of ``schemas.MESSAGE_SCHEMA``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, MapType

from cairnwatch.schemas import TIMESTAMP, LONG, STRING, make_struct
from cairnwatch.sources.storage import Storage

CATALOG_TOPIC = "rifugi"
WEATHER_TOPIC = "meteo"

# ``topic`` comes last because it is the partition column.
_STORED_MESSAGE_SCHEMA = make_struct(
    message_id=LONG,
    broker_time=TIMESTAMP,
    tag=STRING,
    value=BinaryType(),
    headers=MapType(STRING, STRING),
    topic=STRING,
)
_OFFSET_BITS = 48


class Broker(Protocol):
    """Interface for producing and consuming messages."""

    def send(self, messages: DataFrame) -> None:
        """Publish a batch of messages to their topics."""

    def producer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages to their topics."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker using ``spark-sql-kafka``. New subscribers start at the latest offset.

    ``options`` are passed to the connector, e.g. ``minPartitions`` or ``maxOffsetsPerTrigger``.
    Delivery to Kafka is at least once.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.connection()
        ).save()

    def producer(self, messages: DataFrame) -> DataStreamWriter:
        writer = to_kafka_records(messages).writeStream
        return writer.format("kafka").options(**self.connection())

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        records = (
            spark.readStream.format("kafka").options(**self.subscription(topic)).load()
        )
        return from_kafka_records(records)

    def connection(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscription(self, topic: str) -> dict[str, str]:
        """Return the connector options for reading a topic."""
        return {"subscribe": topic, "startingOffsets": "latest", **self.connection()}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, leaving ``value`` unchanged."""
    headers = F.map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return _to_stored_messages(messages).select(
        "topic", "value", headers.alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing partition and offset into a topic-unique ID."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        "topic",
        F.col("timestamp").alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class FolderBroker:
    """Broker with one Parquet partition per topic under ``root``, for deployments without Kafka.

    New subscribers start at the earliest message, and delivery is exactly once. Each root accepts
    either batch writes or a single streaming writer. ``options`` are passed to the stream reader,
    e.g. ``maxBytesPerTrigger``.
    """

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame) -> None:
        if Storage(messages.sparkSession, self.root).exists("_spark_metadata"):
            raise ValueError(
                f"A stream feeds {self.root}; its readers would not see this batch."
            )
        _to_stored_messages(messages).write.partitionBy("topic").mode("append").parquet(
            self.root
        )

    def producer(self, messages: DataFrame) -> DataStreamWriter:
        writer = _to_stored_messages(messages).writeStream
        return writer.format("parquet").partitionBy("topic").option("path", self.root)

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        Storage(spark, self.root).create_folder()
        reader = spark.readStream.schema(_STORED_MESSAGE_SCHEMA).options(**self.options)
        return reader.parquet(self.root).filter(F.col("topic") == topic)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics as a batch."""
        messages = spark.read.schema(_STORED_MESSAGE_SCHEMA).parquet(self.root)
        return messages.filter(F.col("topic").isin(*topics))


def open_broker(address: str) -> Broker:
    """Open a Kafka broker for ``kafka://host:port,host:port?option=value``, else a folder broker."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaBroker(parts.netloc, dict(parse_qsl(parts.query)))
    return FolderBroker(address)


def header(name: str) -> Column:
    """Return the named header of a stored message, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name))


def _to_stored_messages(messages: DataFrame) -> DataFrame:
    null_cols = {
        name: F.lit(None).cast(_STORED_MESSAGE_SCHEMA[name].dataType)
        for name in ("tag", "headers")
    }
    defaults = {"broker_time": F.current_timestamp(), **null_cols}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in messages.columns
    }
    return messages.withColumns(missing_cols).select(_STORED_MESSAGE_SCHEMA.names)
