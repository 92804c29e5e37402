"""Staging space on shared cluster storage, which survives executor loss."""

import gc
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cairnwatch.sources.storage import Storage, generate_unique_name

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="cairnwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job run."""
    return f"{get_checkpoint_folder(spark)}/{generate_unique_name(prefix)}"


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the enclosing ``staging_scope`` or application exits."""
    return Storage(spark, get_checkpoint_folder(spark)).create_temporary_folder(
        prefix, _scope.get()
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to a temporary folder on shared storage and read it back.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from
    column pruning, and the planner gets accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_temporary_folder(spark, "staged")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_with_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Return the staged DataFrame and a small global aggregate computed during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, agg_expr.alias("value")))
    return staged_df, observation.get["value"]


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data this thread staged in the block on exit, so streams do not accumulate it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def trigger_driver_gc(spark: SparkSession) -> None:
    """Trigger driver GC so that Spark cleans up unreferenced plans, broadcasts and shuffles.

    Cleanup only happens after a full GC on the driver, which Spark requests every 30 minutes.
    In the meantime, a loop that runs hundreds of short jobs keeps growing the heap.
    """
    gc.collect()
    spark._jvm.System.gc()
