"""Streaming source for the JSON Lines files written by the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_FILE = "huts.json"
WEATHER_FILE = "weather.json"


def tail_lines(
    spark: SparkSession, input_dir: str, file_name: str, **options: str
) -> DataFrame:
    """Stream the lines of new files under ``input_dir``, tagged with the feed's ``file_name``.

    Each file is read once, so writers must add files rather than append to them. The text source
    has no line numbers, so every line, including duplicates, gets a random ``line_id`` that is
    stable once persisted. ``origin`` is the name of the file's parent directory.
    """
    lines = spark.readStream.options(recursiveFileLookup="true", **options).text(
        input_dir
    )
    return lines.select(
        F.xxhash64("_metadata.file_path", F.uuid()).alias("line_id"),
        F.lit(file_name).alias("file_name"),
        F.current_timestamp().alias("read_at"),
        F.col("value").alias("line"),
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("origin"),
    )
