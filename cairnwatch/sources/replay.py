"""Replay archived tables, unmodified, as input to streaming and incremental jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cairnwatch.operators.rows import (
    repartition_across_cores,
    is_underpartitioned,
    repartition_if_needed,
)
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import create_temporary_folder

BYTES_PER_CORE_AND_TRIGGER = 512 * 2**20

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "weather_events": "received_at",
    "messages": "broker_time",
    "tailed_lines": "read_at",
}


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches."""
    max_bytes = BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table in place as a stream, with no ordering guarantee."""
    static_df = read_table(spark, data_dir, table_name)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    stream_df = (
        create_rate_limited_reader(spark)
        .schema(static_df.schema)
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )
    return (
        repartition_across_cores(stream_df)
        if is_underpartitioned(static_df)
        else stream_df
    )


def split_by_arrival(df: DataFrame, arrival_col: str, loads: int) -> list[DataFrame]:
    """Split all rows into ``loads`` batches of roughly equal size, ordered by ``arrival_col``."""
    quantiles = [i / loads for i in range(1, loads)]
    cutoffs = (
        df.agg(F.percentile_approx(F.unix_micros(arrival_col), quantiles, 100)).first()[
            0
        ]
        or []
    )
    batches = []
    for cutoff in cutoffs:
        in_batch = F.col(arrival_col) <= F.timestamp_micros(F.lit(cutoff))
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


def read_archived_batches(
    spark: SparkSession, data_dir: str, table_name: str, loads: int
) -> list[DataFrame]:
    """Read an archived table and split it into batches in arrival order."""
    return split_by_arrival(
        read_table(spark, data_dir, table_name), ARRIVAL_TIME_COLUMNS[table_name], loads
    )


class ReplayFeed:
    """A temporary landing folder for batches, and the ``stream`` that reads from it."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        self._folder = create_temporary_folder(spark, "feed")
        self.stream = (
            create_rate_limited_reader(spark).schema(schema).parquet(self._folder)
        )

    def deliver(self, batch_df: DataFrame) -> None:
        """Append a batch to the landing folder."""
        repartition_if_needed(batch_df).write.mode("append").parquet(self._folder)
