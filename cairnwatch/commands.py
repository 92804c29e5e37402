"""CLI commands. Each reads its inputs from paths or URLs and runs a job to completion.

A command's parameters define its command-line options, and its docstring is used as help text.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cairnwatch import schemas
from cairnwatch.models.classifier import retrain_on_archive
from cairnwatch.models.features import synthesize_samples
from cairnwatch.models.store import load_models, model_report
from cairnwatch.models.training import train_models
from cairnwatch.plans import catalog as catalog_jobs
from cairnwatch.plans import collection, retention, scoring
from cairnwatch.plans.messages import replay_events
from cairnwatch.plans.risk_ledger import upsert_risk_records
from cairnwatch.queries import QUERIES
from cairnwatch.sources.brokers import WEATHER_TOPIC, open_broker
from cairnwatch.sources.lines import WEATHER_FILE, tail_lines
from cairnwatch.sources.merge_table import LIVE_PERIOD
from cairnwatch.sources.regions import create_italian_region_boxes
from cairnwatch.sources.replay import create_rate_limited_reader
from cairnwatch.sources.risk_stores import open_store
from cairnwatch.sources.tables import read_input
from cairnwatch.sources.versions import VersionedFolder, publish
from cairnwatch.streaming import (
    deduplication,
    end_to_end,
    escalations,
    live_tables,
    windows,
)
from cairnwatch.streaming.catalog_feed import following_catalog
from cairnwatch.streaming.model_swap import score_with_latest_versions
from cairnwatch.streaming.runner import run_until_caught_up, run_until_terminated
from cairnwatch.streaming.scoring import score_messages
from cairnwatch.streaming.shipping import ship_lines

SYNTHETIC_SAMPLES = 7000

LIVE_TABLES = {
    "hut-status": live_tables.track_hut_status,
    "reporting-sessions": windows.track_sessions,
    "alerts": escalations.raise_alerts,
}


def build_catalog(
    spark: SparkSession,
    map_responses: str,
    output: str,
    boxes: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Build and publish the hut catalog from stored map API responses."""
    responses_df = read_input(spark, map_responses, schemas.MAP_RESPONSE_SCHEMA)
    catalog_version = catalog_jobs.build_catalog(
        responses_df, _read_region_boxes(spark, boxes), output, clock
    )
    _show_report(catalog_version.read("region_counts").orderBy("priority"))


def import_catalog(
    spark: SparkSession,
    extract: str,
    output: str,
    boxes: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Build and publish the hut catalog from a bulk map extract."""
    nodes_df = read_input(spark, extract, schemas.MAP_NODE_SCHEMA)
    catalog_version = catalog_jobs.build_catalog_from_extract(
        nodes_df, _read_region_boxes(spark, boxes), output, clock
    )
    _show_report(catalog_version.read("region_counts").orderBy("priority"))


def refresh_catalog(
    spark: SparkSession,
    extract: str,
    catalog: str,
    boxes: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Apply inserts, updates and deletes from a new map extract to a published catalog."""
    nodes_df = read_input(spark, extract, schemas.MAP_NODE_SCHEMA)
    catalog_version = catalog_jobs.refresh_catalog(
        nodes_df, _read_region_boxes(spark, boxes), catalog, clock
    )
    _show_report(catalog_version.read("changes").groupBy("change_type").count())


def plan_requests(
    spark: SparkSession,
    catalog: str,
    output: str,
    boxes: str | None = None,
    blocklist: Sequence[str] = catalog_jobs.BLOCKLIST,
    batch_size: int = collection.BATCH_SIZE,
) -> None:
    """Publish batched weather requests for the monitored huts, with each hut's batch position."""
    huts_df = _read_huts(spark, catalog)
    collection.plan_requests(
        huts_df, _read_region_boxes(spark, boxes), output, blocklist, batch_size
    )


def collect(
    spark: SparkSession, weather_responses: str, polled: str, catalog: str, output: str
) -> None:
    """Parse stored weather responses into events partitioned by cycle, and publish coverage."""
    inputs = _read_collection_inputs(spark, weather_responses, polled, catalog)
    _show_report(
        collection.collect_events(*inputs, output).orderBy("cycle_id", ascending=False)
    )


def ship(
    spark: SparkSession,
    weather_lines: str,
    broker: str,
    progress: str,
    catalog_lines: str | None = None,
    once: bool = False,
) -> None:
    """Tail the collectors' files and publish each new line to its topic."""
    with _open_line_stream(spark, weather_lines, catalog_lines, progress) as (
        lines_df,
        upstream_queries,
    ):
        _run_streaming_job(
            ship_lines(lines_df, open_broker(broker), progress), once, upstream_queries
        )


def train(
    spark: SparkSession,
    models: str,
    samples: str | None = None,
    synthetic_samples: int = SYNTHETIC_SAMPLES,
) -> None:
    """Train, evaluate and save the risk classifier and the climate clustering model."""
    if samples:
        samples_df = read_input(spark, samples, schemas.TRAINING_SAMPLE_SCHEMA)
    else:
        samples_df = synthesize_samples(
            spark.range(synthetic_samples).toDF("sample_id")
        )
    train_models(samples_df, models)
    print(json.dumps(model_report(spark, models)))


def retrain(spark: SparkSession, events: str, models: str, test_from: datetime) -> None:
    """Replace the risk classifier with one trained on archived readings."""
    retrain_on_archive(
        read_input(spark, events, schemas.ARCHIVED_EVENT_SCHEMA), models, test_from
    )
    print(json.dumps(model_report(spark, models)))


def score(
    spark: SparkSession,
    broker: str,
    catalog: str,
    store: str,
    progress: str,
    models: str | None = None,
    clock: datetime | None = None,
    season_from_clock: bool = False,
    interval: int = 0,
    once: bool = False,
) -> None:
    """Score messages from the weather topic and write risk records."""
    messages_df = open_broker(broker).subscribe(spark, WEATHER_TOPIC)
    huts_df = _read_huts(spark, catalog)
    sink = open_store(store)
    writer = score_messages(
        messages_df, huts_df, sink, progress, models, clock, season_from_clock
    )
    _run_streaming_job(writer.trigger(processingTime=f"{interval} seconds"), once)


def score_newest(
    spark: SparkSession,
    broker: str,
    catalog: str,
    models: str,
    output: str,
    clock: datetime | None = None,
    once: bool = False,
) -> None:
    """Score the weather topic, loading new model and catalog versions without a restart."""
    messages_df = open_broker(broker).subscribe(spark, WEATHER_TOPIC)
    _run_streaming_job(
        score_with_latest_versions(messages_df, catalog, models, output, clock), once
    )


def relay(
    spark: SparkSession,
    weather_lines: str,
    catalog: str,
    broker: str,
    store: str,
    progress: str,
    catalog_lines: str | None = None,
    models: str | None = None,
) -> None:
    """Run the shipping and scoring streams in one application until either fails."""
    huts_df = _read_huts(spark, catalog)
    with (
        _open_line_stream(spark, weather_lines, catalog_lines, progress) as (
            lines_df,
            _,
        ),
        end_to_end.relay(
            lines_df, huts_df, open_broker(broker), open_store(store), progress, models
        ),
    ):
        spark.streams.awaitAnyTermination()


def advise(
    spark: SparkSession,
    weather_responses: str,
    polled: str,
    catalog: str,
    output: str,
    models: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Collect, ship and score stored weather responses in a single run."""
    inputs = _read_collection_inputs(spark, weather_responses, polled, catalog)
    end_to_end.run_advice_pipeline(*inputs, output, models, clock)


def backfill(
    spark: SparkSession,
    events: str,
    catalog: str,
    output: str,
    models: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Backfill the risk history by scoring archived events, overwriting the days they cover."""
    events_df = read_input(spark, events, schemas.ARCHIVED_EVENT_SCHEMA)
    scorer = load_models(spark, models).score if models else scoring.score_by_rule
    scoring.backfill_risk_history(
        events_df, _read_huts(spark, catalog), output, clock, scorer
    )


def retain(
    spark: SparkSession,
    history: str,
    output: str,
    days_kept: int = retention.RETENTION_DAYS,
    clock: datetime | None = None,
) -> None:
    """Roll up expired days of risk history and list the directories that can be deleted."""
    print(*retention.expire_days(spark, history, output, days_kept, clock), sep="\n")


def list_superseded(spark: SparkSession, output: str, versions_kept: int = 1) -> None:
    """List the directories of a versioned output that its latest versions no longer reference."""
    print(*VersionedFolder(spark, output).superseded(versions_kept), sep="\n")


def upsert(
    spark: SparkSession,
    events: str,
    catalog: str,
    output: str,
    period: timedelta = LIVE_PERIOD,
) -> None:
    """Upsert archived events into the risk ledger; corrections overwrite existing records."""
    events_df = read_input(spark, events, schemas.ARCHIVED_EVENT_SCHEMA)
    upsert_risk_records(events_df, _read_huts(spark, catalog), output, period)


def track(
    spark: SparkSession, table: str, events: str, output: str, once: bool = False
) -> None:
    """Keep a live table up to date as files are added to the event archive."""
    _run_streaming_job(
        LIVE_TABLES[table](_read_event_stream(spark, events), output), once
    )


def deduplicate(
    spark: SparkSession,
    events: str,
    output: str,
    period: timedelta = LIVE_PERIOD,
    once: bool = False,
) -> None:
    """Deduplicate readings as files are added to the event archive."""
    _run_streaming_job(
        deduplication.deduplicate_events(
            _read_event_stream(spark, events), output, period
        ),
        once,
    )


def watch_storms(
    spark: SparkSession,
    events: str,
    output: str,
    period: timedelta = LIVE_PERIOD,
    once: bool = False,
) -> None:
    """Track dangerous three-hour windows per hut as files are added to the event archive."""
    _run_streaming_job(
        windows.watch_storms(_read_event_stream(spark, events), output, period), once
    )


def replay(spark: SparkSession, events: str, broker: str) -> None:
    """Replay archived events to the weather topic."""
    replay_events(
        read_input(spark, events, schemas.ARCHIVED_EVENT_SCHEMA), open_broker(broker)
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query over a directory of tables and publish the result or show its first rows."""
    result_df = QUERIES[name](spark, data)
    if output:
        publish(result_df, output)
    else:
        _show_report(result_df)


def _read_huts(spark: SparkSession, catalog: str) -> DataFrame:
    return read_input(spark, catalog, schemas.HUT_SCHEMA)


def _read_region_boxes(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_input(spark, path, schemas.REGION_BOX_SCHEMA)
        if path
        else create_italian_region_boxes(spark)
    )


def _read_collection_inputs(
    spark: SparkSession, weather_responses: str, polled: str, catalog: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, weather_responses, schemas.WEATHER_RESPONSE_SCHEMA),
        read_input(spark, polled, schemas.POLLED_HUT_SCHEMA),
        _read_huts(spark, catalog),
    )


def _read_event_stream(spark: SparkSession, path: str) -> DataFrame:
    return (
        create_rate_limited_reader(spark)
        .schema(schemas.ARCHIVED_EVENT_SCHEMA)
        .parquet(path)
    )


@contextmanager
def _open_line_stream(
    spark: SparkSession, weather: str, catalog: str | None, progress: str
) -> Iterator[tuple[DataFrame, list[StreamingQuery]]]:
    """Yield the stream of collector lines and the upstream queries that feed it."""
    weather_lines_df = tail_lines(spark, weather, WEATHER_FILE)
    if catalog is None:
        yield weather_lines_df, []
        return
    with following_catalog(spark, catalog, progress) as (hut_lines_df, catalog_query):
        yield weather_lines_df.union(hut_lines_df), [catalog_query]


def _run_streaming_job(
    writer: DataStreamWriter,
    once: bool,
    upstream_queries: Sequence[StreamingQuery] = (),
) -> None:
    print(
        json.dumps(
            run_until_caught_up(writer)
            if once
            else run_until_terminated(writer, upstream_queries)
        )
    )


def _show_report(report_df: DataFrame) -> None:
    report_df.show(50, truncate=False)
