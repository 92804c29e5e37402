"""Limit the size of the risk history by rolling up old partitions into daily summaries.

A day expires atomically in the commit that writes its summaries, after which readers skip its
records. The library never deletes data written by an earlier run. It returns the expired partition
paths so that storage lifecycle rules or an operator can remove them.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.risk import DANGER
from cairnwatch.operators.rows import union_all
from cairnwatch.plans.scoring import backfill_risk_history
from cairnwatch.schemas import DOUBLE, INT, LONG, make_struct
from cairnwatch.sources.merge_table import MergeTable, Partitioning
from cairnwatch.sources.storage import Storage
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.workspace import new_run_folder

RETENTION_DAYS = 90

DAILY_SUMMARY_SCHEMA = make_struct(
    event_date=DateType(),
    hut_id=LONG,
    records=LONG,
    danger_records=LONG,
    worst_class=INT,
    min_wind_chill=DOUBLE,
)
_HISTORY_RECORD_SCHEMA = make_struct(
    event_id=LONG,
    hut_id=LONG,
    weather_risk_index=INT,
    wind_chill=DOUBLE,
    event_date=DateType(),
)


def open_summary_table(spark: SparkSession, summary_path: str) -> MergeTable:
    """Open the summary table, which has one row per expired day and hut.

    Records that matched no hut are grouped under a null ``hut_id``.
    """
    by_year = Partitioning("event_date by year", F.year("event_date"))
    return MergeTable(spark, summary_path, DAILY_SUMMARY_SCHEMA, None, by_year)


def expire_days(
    spark: SparkSession,
    history_path: str,
    summary_path: str,
    days_kept: int = RETENTION_DAYS,
    clock: datetime | None = None,
) -> list[str]:
    """Summarise days older than ``days_kept`` and return the paths of all expired partitions.

    Each day is summarised only once, so a run is idempotent and safe to retry after interruption.
    """
    now = clock or datetime.now(UTC)
    cutoff_date = (now.astimezone(UTC) if now.tzinfo else now).date() - timedelta(
        days=days_kept
    )
    expiring = _read_unexpired_records(spark, history_path, summary_path).filter(
        F.col("event_date") < cutoff_date
    )
    open_summary_table(spark, summary_path).merge(
        expiring.groupBy("event_date", "hut_id").agg(
            *(F.sum(name).alias(name) for name in ("records", "danger_records")),
            F.max("worst_class").alias("worst_class"),
            F.min("min_wind_chill").alias("min_wind_chill"),
        )
    )
    storage = Storage(spark, history_path)
    expired_partitions = {
        f"event_date={day}" for day in _get_expired_days(spark, summary_path)
    }
    return [
        storage.path(folder)
        for folder in storage.subfolders()
        if folder in expired_partitions
    ]


def read_retained(
    spark: SparkSession, history_path: str, summary_path: str
) -> DataFrame:
    """Union the summaries with unexpired records, each as a one-record summary with ``event_id``."""
    unexpired = _read_unexpired_records(spark, history_path, summary_path)
    return union_all([unexpired, open_summary_table(spark, summary_path).read()])


def _get_expired_days(spark: SparkSession, summary_path: str) -> list[date]:
    return (
        open_summary_table(spark, summary_path)
        .read()
        .agg(F.collect_set("event_date"))
        .first()[0]
    )


def _read_unexpired_records(
    spark: SparkSession, history_path: str, summary_path: str
) -> DataFrame:
    records = spark.read.schema(_HISTORY_RECORD_SCHEMA).parquet(history_path)
    risk_index = F.col("weather_risk_index")
    return records.filter(
        ~F.col("event_date").isin(_get_expired_days(spark, summary_path))
    ).select(
        "event_date",
        "hut_id",
        "event_id",
        F.lit(1).cast("long").alias("records"),
        (risk_index == DANGER).cast("long").alias("danger_records"),
        risk_index.alias("worst_class"),
        nan_to_null("wind_chill").alias("min_wind_chill"),
    )


def risk_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's risk history after retention runs on 1 March and at ``ARCHIVE_CLOCK``."""
    run_dir = new_run_folder(spark, "retention")
    history_path = f"{run_dir}/history"
    summary_path = f"{run_dir}/summaries"
    events, huts = (
        read_table(spark, data_dir, name) for name in ("weather_events", "huts")
    )
    backfill_risk_history(events, huts, history_path, ARCHIVE_CLOCK)
    for clock in (ARCHIVE_CLOCK.replace(month=3, day=1), ARCHIVE_CLOCK):
        expire_days(spark, history_path, summary_path, clock=clock)
    return read_retained(spark, history_path, summary_path)
