"""Stream scoring that hot-swaps retrained models and catalog snapshots without a restart."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cairnwatch.models.features import split_samples, filter_training_rows
from cairnwatch.models.store import load_models, save_models
from cairnwatch.models.training import fit_models, train_to_new_dir
from cairnwatch.operators.rows import repartition_across_cores
from cairnwatch.plans.catalog import publish_catalog
from cairnwatch.plans.messages import decode_readings
from cairnwatch.plans.scoring import build_hut_lookup, build_risk_records
from cairnwatch.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    STORED_RISK_RECORD_SCHEMA,
    make_struct,
)
from cairnwatch.sources.merge_table import MergeTable
from cairnwatch.sources.replay import ReplayFeed
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.versions import VersionedFolder, get_current_snapshot
from cairnwatch.sources.workspace import new_run_folder
from cairnwatch.streaming.runner import await_available_data, for_each_batch, started

log = logging.getLogger(__name__)

VERSIONED_RISK_RECORD = StructType(
    [*STORED_RISK_RECORD_SCHEMA, *make_struct(model_version=LONG, catalog_version=LONG)]
)


def versioned_records(spark: SparkSession, output: str) -> MergeTable:
    """Open the table of risk records tagged with their model and catalog versions."""
    return MergeTable(spark, output, VERSIONED_RISK_RECORD)


def score_with_latest_versions(
    messages: DataFrame,
    catalog_dir: str,
    model_dir: str,
    output: str,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Score each micro-batch with the model and catalog versions that are current when it starts.

    Checking for a new version is cheap. Loading the models and parsing and sizing the catalog
    happen only once per version.
    """
    spark = messages.sparkSession
    table = versioned_records(spark, output)
    models, catalog = load_models(spark, model_dir), get_current_snapshot(
        spark, catalog_dir
    )
    hut_lookup = build_hut_lookup(catalog.read()).persist()

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal models, catalog, hut_lookup
        if VersionedFolder(spark, model_dir).current().number != models.version:
            models = load_models(spark, model_dir)
            log.info("Batch %d takes up models %d", batch_id, models.version)
        if (
            latest_catalog := get_current_snapshot(spark, catalog_dir)
        ).version != catalog.version:
            hut_lookup.unpersist()
            catalog, hut_lookup = (
                latest_catalog,
                build_hut_lookup(latest_catalog.read()).persist(),
            )
            log.info("Batch %d takes up catalog %d", batch_id, catalog.version.number)
        # A period's messages are often skewed into one or two files, however many the batch has.
        # Repartition first, since decoding and scoring cost far more than the shuffle.
        readings = decode_readings(repartition_across_cores(batch_df, "message_id"))
        records = build_risk_records(
            readings, hut_lookup, "message_id", models.score, clock
        )
        tagged_records = records.withColumnRenamed(
            "processed_at", "@timestamp"
        ).withColumns(
            {
                "model_version": F.lit(models.version),
                "catalog_version": F.lit(catalog.version.number),
            }
        )
        table.merge(tagged_records, batch_id)

    return for_each_batch(messages, score_batch, output)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived messages in a single query while new versions are published.

    Each training data version retrains both models, and each catalog version replaces the previous
    one. A message that arrives exactly at publish time is scored with the new version.
    """
    run_dir = new_run_folder(spark, "model-swap")
    model_dir = train_to_new_dir(spark, data_dir)
    catalog_dir = f"{run_dir}/catalog"
    output = f"{run_dir}/records"
    publish_catalog(read_table(spark, data_dir, "huts"), catalog_dir)

    def retrain(samples: DataFrame) -> None:
        save_models(
            spark,
            model_dir,
            fit_models(filter_training_rows(split_samples(samples))),
            report={},
        )

    publishers = {
        "hut_editions": lambda huts: publish_catalog(
            huts.dropDuplicates(["hut_id"]), catalog_dir
        ),
        "training_editions": retrain,
    }
    published_at = F.unix_micros("published_at")
    arrived_at = F.unix_micros("broker_time")
    publish_schedule = sorted(
        (publish_micros, table_name)
        for table_name in publishers
        for (publish_micros,) in read_table(spark, data_dir, table_name)
        .select(published_at)
        .distinct()
        .collect()
    )

    pending_messages = read_table(spark, data_dir, "messages")
    feed = ReplayFeed(spark, MESSAGE_SCHEMA)
    job = score_with_latest_versions(
        feed.stream, catalog_dir, model_dir, output, ARCHIVE_CLOCK
    )
    with started(job) as query:
        for publish_micros, table_name in publish_schedule:
            feed.deliver(pending_messages.filter(arrived_at < publish_micros))
            pending_messages = pending_messages.filter(arrived_at >= publish_micros)
            await_available_data(query)
            publishers[table_name](
                read_table(spark, data_dir, table_name).filter(
                    published_at == publish_micros
                )
            )
        feed.deliver(pending_messages)
        await_available_data(query)
    return (
        versioned_records(spark, output)
        .read()
        .withColumnRenamed("@timestamp", "processed_at")
    )
