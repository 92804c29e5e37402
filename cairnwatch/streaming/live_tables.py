"""Streaming upserts that maintain each hut's latest conditions and latest catalog record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cairnwatch.operators.rows import latest_per_key
from cairnwatch.plans.messages import extract_catalog_updates
from cairnwatch.plans.readings import (
    TIME_ORDER,
    TIMED_READING_INPUTS,
    get_timed_readings,
)
from cairnwatch.plans.scoring import fill_measures
from cairnwatch.schemas import (
    CATALOG_UPDATE_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    make_struct,
)
from cairnwatch.sources.merge_table import MergeTable, partition_by_hash
from cairnwatch.sources.workspace import new_run_folder
from cairnwatch.streaming.runner import for_each_batch, replay_table

HUT_STATUS_SCHEMA = make_struct(
    name_key=STRING,
    event_id=LONG,
    hut_name=STRING,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    risk_class=INT,
)

keep_latest_readings = partial(latest_per_key, keys=["name_key"], order=TIME_ORDER)
keep_latest_hut_records = partial(
    latest_per_key, keys=["hut_id"], order=["record_time", "message_id"]
)


def status_table(spark: SparkSession, output: str) -> MergeTable:
    """Open the table of the latest reading per hut name. Late data never overwrites newer rows."""
    return MergeTable(
        spark,
        output,
        HUT_STATUS_SCHEMA,
        keep_latest_readings,
        partition_by_hash("name_key"),
    )


def track_hut_status(events: DataFrame, output: str) -> DataStreamWriter:
    """Upsert a stream of events into ``status_table``."""
    table = status_table(events.sparkSession, output)
    statuses = fill_measures(get_timed_readings(events)).select(HUT_STATUS_SCHEMA.names)
    return for_each_batch(statuses, table.merge, output)


def live_catalog(spark: SparkSession, output: str) -> MergeTable:
    """Open the table of the latest catalog record per hut id. Huts are never deleted."""
    return MergeTable(
        spark,
        output,
        CATALOG_UPDATE_SCHEMA,
        keep_latest_hut_records,
        partition_by_hash("hut_id"),
    )


def track_catalog(messages: DataFrame, output: str) -> DataStreamWriter:
    """Upsert catalog updates from a stream of messages into ``live_catalog``."""
    table = live_catalog(messages.sparkSession, output)
    return for_each_batch(extract_catalog_updates(messages), table.merge, output)


def stream_hut_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events with one restart and return the status table."""
    output = new_run_folder(spark, "status")
    job_factory = partial(track_hut_status, output=output)
    replay_table(
        spark, data_dir, "weather_events", job_factory, columns=TIMED_READING_INPUTS
    )
    return status_table(spark, output).read()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived messages with one restart and return the live catalog."""
    output = new_run_folder(spark, "live-catalog")
    replay_table(spark, data_dir, "messages", partial(track_catalog, output=output))
    return live_catalog(spark, output).read()
