"""Upsert risk records on a stable key, so that replays and corrections replace existing rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cairnwatch.operators.rows import latest_per_key
from cairnwatch.plans.readings import get_timed_readings
from cairnwatch.plans.scoring import build_hut_lookup, match_huts
from cairnwatch.schemas import TIMESTAMP, INT, LONG, STRING, make_struct
from cairnwatch.sources.merge_table import (
    ARCHIVE_PERIOD,
    LIVE_PERIOD,
    MergeTable,
    partition_by_period,
)
from cairnwatch.sources.replay import read_archived_batches
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import new_run_folder

MERGE_KEYS = ("name_key", "event_time", "hut_id")
DELIVERY_ORDER = ("received_at", "event_id")

LEDGER_RECORD_SCHEMA = make_struct(
    name_key=STRING,
    event_time=TIMESTAMP,
    hut_id=LONG,
    event_id=LONG,
    region=STRING,
    weather_risk_index=INT,
    received_at=TIMESTAMP,
)


def open_risk_ledger(
    spark: SparkSession, output: str, period: timedelta = LIVE_PERIOD
) -> MergeTable:
    """Open the ledger table, which keeps the last received record per name, event time and hut."""
    deduplicate = partial(latest_per_key, keys=MERGE_KEYS, order=DELIVERY_ORDER)
    return MergeTable(
        spark,
        output,
        LEDGER_RECORD_SCHEMA,
        deduplicate,
        partition_by_period("event_time", period),
    )


def upsert_risk_records(
    events: DataFrame, huts: DataFrame, output: str, period: timedelta = LIVE_PERIOD
) -> None:
    """Upsert a batch of events into the ledger. Batches may arrive out of order or be repeated."""
    required_columns = ("name_key", "event_time", "risk_class", *DELIVERY_ORDER)
    records = match_huts(
        get_timed_readings(events).select(*required_columns), build_hut_lookup(huts)
    )
    ledger = open_risk_ledger(events.sparkSession, output, period)
    ledger.merge(records.withColumnRenamed("risk_class", "weather_risk_index"))


def risk_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in three batches and return the resulting ledger."""
    huts = read_table(spark, data_dir, "huts")
    output = new_run_folder(spark, "risk-ledger")
    for batch in read_archived_batches(spark, data_dir, "weather_events", loads=3):
        upsert_risk_records(batch, huts, output, ARCHIVE_PERIOD)
    return open_risk_ledger(spark, output).read().drop("received_at")
