"""Collect Spark task metrics for a block of code from a dedicated event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark, folder):
    """Yield ``ExecutionMetrics``, populated on exit. The event log is written to ``folder``."""
    metrics = ExecutionMetrics()
    log_path = folder / uuid4().hex
    with _capture_event_log(spark, log_path):
        yield metrics
    for event in map(json.loads, log_path.read_bytes().splitlines()):
        if task := event.get("Task Metrics"):
            metrics.rows_read += task["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


@contextmanager
def _capture_event_log(spark, file):
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(file.parent.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
