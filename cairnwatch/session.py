"""SparkSession configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings, fixed at session startup. No setting in this module affects query results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording each expression's Python call site triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override this module's defaults."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = builder.getOrCreate()
    set_defaults(spark, JOB_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently to reduce idle time between stages."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
