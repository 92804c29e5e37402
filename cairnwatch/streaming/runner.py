"""Helpers to start, monitor and stop streaming queries."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cairnwatch.sources.replay import ReplayFeed, read_archived_batches
from cairnwatch.sources.workspace import staging_scope

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 10


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], output: str
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch id.

    The checkpoint is stored under ``output`` because the tables there track batch ids, so the two
    must be kept together. Data staged by ``process_batch`` is released after each micro-batch.
    """
    writer = stream.writeStream.foreachBatch(staging_scope()(process_batch))
    return writer.option("checkpointLocation", f"{output}/_progress")


@contextmanager
def started(job: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the ``with`` block exits."""
    query = job.start()
    try:
        yield query
    finally:
        query.stop()


def await_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call may return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


def run_until_terminated(
    job: DataStreamWriter, upstream_queries: Sequence[StreamingQuery] = ()
) -> Counter[str]:
    """Run a streaming query until it terminates, logging each micro-batch's metrics.

    Returns the totals of ``input_rows`` and of the job's observed metrics. If any of the
    ``upstream_queries`` fails, its exception is raised.
    """
    totals = Counter()
    last_batch_id = -1
    terminated = False
    with started(job) as query:
        while not terminated:
            terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
            for upstream_query in upstream_queries:
                if error := upstream_query.exception():
                    raise error
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.numInputRows:
                    metrics = {"input_rows": progress.numInputRows}
                    for observed in progress.observedMetrics.values():
                        metrics |= observed.asDict()
                    log.info("Micro-batch %d: %s", progress.batchId, metrics)
                    totals.update(metrics)
                    last_batch_id = progress.batchId
    return totals


def run_until_caught_up(job: DataStreamWriter) -> Counter[str]:
    """Like ``run_until_terminated``, but stop once all currently available data is processed."""
    return run_until_terminated(job.trigger(availableNow=True))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[DataFrame], DataStreamWriter],
    loads: int = 2,
    columns: Sequence[str] = ("*",),
) -> Counter[str]:
    """Replay an archived table's columns in arrival order, restarting the job between batches."""
    totals = Counter()
    batches = [
        batch_df.select(*columns)
        for batch_df in read_archived_batches(spark, data_dir, table_name, loads)
    ]
    with staging_scope():
        feed = ReplayFeed(spark, batches[0].schema)
        job = job_factory(feed.stream)
        for batch_df in batches:
            feed.deliver(batch_df)
            totals.update(run_until_caught_up(job))
    return totals
