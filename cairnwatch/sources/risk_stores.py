"""Streaming sinks for risk records. Dashboards expect the processing time as ``@timestamp``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.times import utc_date
from cairnwatch.schemas import STORED_RISK_RECORD_SCHEMA

RISK_INDEX = "huts_weather_risk"

_PARTITION_COLUMN = "processed_date"


class RiskStore(Protocol):
    """A streaming sink for risk records."""

    def appender(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the records to this sink."""


@dataclass(frozen=True)
class ParquetStore:
    """A Parquet sink with exactly-once semantics, including across restarts.

    Output is partitioned by processing date rather than event date, so each micro-batch task
    writes a single file regardless of late-arriving data.
    """

    path: str

    def appender(self, records: DataFrame) -> DataStreamWriter:
        writer = _rename_timestamp_column(
            records.withColumn(_PARTITION_COLUMN, utc_date("processed_at"))
        ).writeStream
        return (
            writer.format("parquet")
            .partitionBy(_PARTITION_COLUMN)
            .option("path", self.path)
        )

    def read(self, spark: SparkSession, since: date | None = None) -> DataFrame:
        """Read committed records, optionally only those processed on or after ``since``."""
        schema = StructType([*STORED_RISK_RECORD_SCHEMA]).add(
            _PARTITION_COLUMN, DateType()
        )
        df = spark.read.schema(schema).parquet(self.path)
        if since is not None:
            df = df.filter(df[_PARTITION_COLUMN] >= since)
        return df.drop(_PARTITION_COLUMN).withColumnRenamed(
            "@timestamp", "processed_at"
        )


@dataclass(frozen=True)
class ElasticsearchStore:
    """An Elasticsearch sink that uses the ``elasticsearch-spark`` connector.

    Only the given ``nodes`` are contacted, so they can be behind a proxy. ``options`` are passed
    to the connector. Delivery is at least once; set ``es.mapping.id=record_id`` to make writes
    idempotent, so that a redelivered record overwrites the existing document.
    """

    nodes: str
    index: str = RISK_INDEX
    options: Mapping[str, str] = field(default_factory=dict)

    def appender(self, records: DataFrame) -> DataStreamWriter:
        writer = self.documents(records).writeStream
        return writer.format("org.elasticsearch.spark.sql").options(**self.connection())

    def documents(self, records: DataFrame) -> DataFrame:
        """Convert records to documents, nulling NaN wind chill values, which the index rejects."""
        documents = _rename_timestamp_column(records).withColumn(
            "wind_chill", nan_to_null("wind_chill")
        )
        if self.options.get("es.mapping.id") != "record_id":
            return documents
        return documents.withColumn(
            "record_id", F.concat_ws(":", "message_id", "hut_id")
        )

    def connection(self) -> dict[str, str]:
        """Return the connector options."""
        defaults = {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.nodes.wan.only": "true",
        }
        return {**defaults, **self.options}


def open_store(uri: str) -> RiskStore:
    """Open the sink at ``uri``: ``elasticsearch://host/index?option=value`` or a Parquet path."""
    parts = urlsplit(uri)
    if parts.scheme == "elasticsearch":
        index = parts.path.strip("/") or RISK_INDEX
        return ElasticsearchStore(parts.netloc, index, dict(parse_qsl(parts.query)))
    return ParquetStore(uri)


def _rename_timestamp_column(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("processed_at", "@timestamp")
