"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

import gc
from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnwatch.operators.rows import with_column_evaluated_once
from cairnwatch.session import set_defaults
from cairnwatch.sources.storage import Storage
from cairnwatch.sources.workspace import get_checkpoint_folder

Batches = Iterator[pa.RecordBatch]

# Memory use scales with batch size. Limit bytes rather than rows, as text lengths vary widely.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
CODE_ARCHIVE = "cairnwatch-code.zip"

_code_upload_lock = Lock()
# Per-worker cache holding the most recently run function under its cache key.
_worker_cache: dict[str, Callable] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this library to the Python workers once."""
    set_defaults(spark, BATCH_SETTINGS)
    with _code_upload_lock:
        if not any(
            path.endswith(CODE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            _distribute_code(spark)


def _distribute_code(spark: SparkSession) -> None:
    """Ship the zipped package via shared storage, so replacement executors can fetch it too."""
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    storage = Storage(
        spark,
        Storage(spark, get_checkpoint_folder(spark)).create_temporary_folder("code"),
    )
    storage.create_bytes(CODE_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.path(CODE_ARCHIVE))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(cache_on_worker(func), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for limiting the group size."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(cache_on_worker(func), schema)


def with_fields(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    input_col: Column,
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each batch of ``input_col``."""
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names
    temp_col = f"_{uuid4().hex}"
    cached_func = cache_on_worker(func)

    def compute_fields(values: pa.Array) -> pa.Array:
        columns = pa.StructArray.from_arrays(cached_func(values), field_names)
        _release_unused_memory()
        return columns

    result_df = with_column_evaluated_once(
        df, temp_col, F.arrow_udf(compute_fields, return_type)(input_col)
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def cache_on_worker[A, R](func: Callable[[A], R]) -> Callable[[A], R]:
    """Wrap ``func`` so each worker reuses its first copy, including its state, across tasks.

    Workers outlive jobs, so the copy is evicted as soon as the worker runs a different function.
    """
    cache_key = uuid4().hex
    return lambda arg: _get_cached_function(cache_key, func)(arg)


def _get_cached_function(cache_key: str, func: Callable) -> Callable:
    if cache_key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _release_unused_memory()
    return _worker_cache.setdefault(cache_key, func)


def _release_unused_memory() -> None:
    """Release unused memory, as the Arrow and system allocators otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitized_text() -> Column:
    """Make ``text`` safe for Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
