"""The main streaming job, which scores weather messages and writes risk records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cairnwatch.models.store import load_models
from cairnwatch.models.training import train_to_new_dir
from cairnwatch.plans.messages import decode_readings
from cairnwatch.plans.scoring import build_hut_lookup, build_risk_records, score_by_rule
from cairnwatch.schemas import MESSAGE_SCHEMA
from cairnwatch.sources.replay import ReplayFeed, read_archived_batches, stream_table
from cairnwatch.sources.risk_stores import ParquetStore, RiskStore
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.workspace import new_run_folder, stage
from cairnwatch.streaming.runner import run_until_caught_up


def score_messages(
    messages: DataFrame,
    huts: DataFrame,
    store: RiskStore,
    progress: str,
    model_dir: str | None = None,
    clock: datetime | None = None,
    season_from_clock: bool = False,
) -> DataStreamWriter:
    """Append one risk record to ``store`` per streamed reading and hut with a matching name.

    The catalog and saved models are loaded once, at call time. Without ``model_dir``, scoring is
    rule-based. Malformed messages and those without a hut name are counted and dropped; late and
    duplicate messages are scored.
    """
    scorer = (
        load_models(huts.sparkSession, model_dir).score if model_dir else score_by_rule
    )
    hut_lookup = stage(build_hut_lookup(huts))
    readings = decode_readings(messages)
    records = build_risk_records(
        readings, hut_lookup, "message_id", scorer, clock, season_from_clock
    )
    return store.appender(records).option("checkpointLocation", progress)


def risk_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived messages through newly trained models and return the risk records."""
    run_dir = new_run_folder(spark, "scoring")
    store = ParquetStore(f"{run_dir}/records")
    messages = stream_table(spark, data_dir, "messages")
    huts = read_table(spark, data_dir, "huts")
    model_dir = train_to_new_dir(spark, data_dir)
    run_until_caught_up(
        score_messages(
            messages, huts, store, f"{run_dir}/progress", model_dir, ARCHIVE_CLOCK
        )
    )
    return store.read(spark).drop("event_time")


def risk_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based scoring with a restart halfway through and return the risk records.

    The query is then restarted once more without new input, which must not add any records.
    """
    run_dir = new_run_folder(spark, "scoring")
    huts = read_table(spark, data_dir, "huts")
    feed = ReplayFeed(spark, MESSAGE_SCHEMA)
    store = ParquetStore(f"{run_dir}/records")
    job = score_messages(
        feed.stream, huts, store, f"{run_dir}/progress", clock=ARCHIVE_CLOCK
    )
    for batch_df in read_archived_batches(spark, data_dir, "messages", loads=2):
        feed.deliver(batch_df)
        run_until_caught_up(job)
    run_until_caught_up(job)
    return store.read(spark).drop("event_time", "climate_cluster")
