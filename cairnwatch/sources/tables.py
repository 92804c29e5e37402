"""Read tables with explicit schemas and write partitioned tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cairnwatch.schemas import TABLE_SCHEMAS
from cairnwatch.sources.versions import Snapshot, VersionedFolder

# Snapshot time of the archived tables. Queries over a data folder use it as the current time.
ARCHIVE_CLOCK = datetime(2024, 6, 20, 12, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table from the file or folder ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines file or folder, skipping blank lines and failing on malformed records."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path``, detecting whether it is a job's versioned output, JSON Lines or Parquet."""
    version = VersionedFolder(spark, path).current()
    if version.number:
        return Snapshot(spark, path, version).read().to(schema)
    if path.endswith((".json", ".jsonl")):
        return read_json_lines(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def create_partition_overwrite_writer(
    df: DataFrame, partition_col: str
) -> DataFrameWriter:
    """Create a dynamic partition overwrite writer. Partitions absent from ``df`` are preserved."""
    writer = df.write.partitionBy(partition_col).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")
