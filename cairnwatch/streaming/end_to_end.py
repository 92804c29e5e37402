"""End-to-end pipelines that connect jobs through the weather topic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairnwatch.plans.collection import (
    build_weather_events,
    read_collection_tables,
    write_cycles,
)
from cairnwatch.sources.brokers import WEATHER_TOPIC, Broker, FolderBroker
from cairnwatch.sources.lines import WEATHER_FILE, tail_lines
from cairnwatch.sources.risk_stores import ParquetStore, RiskStore
from cairnwatch.sources.tables import ARCHIVE_CLOCK
from cairnwatch.sources.workspace import new_run_folder
from cairnwatch.streaming.runner import run_until_caught_up, started
from cairnwatch.streaming.scoring import score_messages
from cairnwatch.streaming.shipping import ship_lines


def run_advice_pipeline(
    responses: DataFrame,
    polled_huts: DataFrame,
    huts: DataFrame,
    output: str,
    model_dir: str | None = None,
    clock: datetime | None = None,
) -> ParquetStore:
    """Collect, ship and score stored weather responses. Each stage writes under ``output``.

    Reruns append records only for new or changed polling cycles.
    """
    spark = responses.sparkSession
    broker = FolderBroker(f"{output}/topics")
    store = ParquetStore(f"{output}/records")

    events = build_weather_events(responses, polled_huts, huts).drop("hut_id")
    write_cycles(events, responses, f"{output}/events")

    lines = tail_lines(spark, f"{output}/events", WEATHER_FILE)
    run_until_caught_up(
        ship_lines(lines, broker, f"{output}/progress/shipping", max_line_bytes=None)
    )

    messages = broker.subscribe(spark, WEATHER_TOPIC)
    run_until_caught_up(
        score_messages(
            messages, huts, store, f"{output}/progress/scoring", model_dir, clock
        )
    )
    return store


@contextmanager
def relay(
    lines: DataFrame,
    huts: DataFrame,
    broker: Broker,
    store: RiskStore,
    progress: str,
    model_dir: str | None = None,
    clock: datetime | None = None,
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Run the shipping and scoring jobs concurrently and yield both streaming queries.

    Scoring subscribes first, because a consumer that starts at the latest offset would otherwise
    miss the first messages.
    """
    messages = broker.subscribe(huts.sparkSession, WEATHER_TOPIC)
    scoring_writer = score_messages(
        messages, huts, store, f"{progress}/scoring", model_dir, clock
    )
    with started(scoring_writer) as scoring_query:
        while scoring_query.lastProgress is None and not scoring_query.status[
            "message"
        ].startswith("Waiting"):
            if scoring_query.awaitTermination(0.1):
                raise RuntimeError("Scoring was stopped before it had subscribed.")
        with started(
            ship_lines(lines, broker, f"{progress}/shipping")
        ) as shipping_query:
            yield shipping_query, scoring_query


def responses_to_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the stored weather responses and return the risk records."""
    output = new_run_folder(spark, "advice")
    store = run_advice_pipeline(
        *read_collection_tables(spark, data_dir), output, clock=ARCHIVE_CLOCK
    )
    return store.read(spark).drop("message_id", "climate_cluster")
