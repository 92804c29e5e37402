"""Equi-joins for a large left side whose join keys may be heavily skewed."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.skew import find_skewed_keys, key_hash
from cairnwatch.sources.storage import Storage

BROADCAST_BYTES = 64 * 2**20
# Skip size estimation for tables whose input files total more than this many bytes.
MEASURED_FILE_BYTES = 4 * BROADCAST_BYTES

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is cheap to read but may be of any size.

    Broadcast the table if its estimated size is small enough, to avoid shuffling ``rows``;
    otherwise fall back to ``salted_join``. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table fits in ``BROADCAST_BYTES`` and the session allows broadcasts.

    Tables with large input files are rejected without a scan. For the rest, the size is
    estimated once and cached.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if table not in _table_size_cache:
        file_sizes = (
            Storage(table.sparkSession, unquote(path)).size()
            for path in table.inputFiles()
        )
        if any(
            total_bytes > MEASURED_FILE_BYTES for total_bytes in accumulate(file_sizes)
        ):
            return False
        estimated_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        _table_size_cache[table] = table.agg(estimated_bytes).first()[0] or 0
    return _table_size_cache[table] <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each skewed key to spread its rows across several tasks.

    Only the table's rows for those keys are replicated. The salt is a hash of the whole row, so it
    is deterministic across task retries. Streams cannot be sampled in advance, so they rely on
    adaptive query execution (AQE) to handle skew in each micro-batch.
    """
    skewed_keys_df = None if rows.isStreaming else find_skewed_keys(rows, keys)
    if skewed_keys_df is None:
        return rows.join(table, list(keys), how)

    def with_salt_bucket_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash(keys)).join(
            F.broadcast(skewed_keys_df), "_key", "left"
        )
        return joined_df.drop("_key").fillna({"_parts": 1})

    salted_df = with_salt_bucket_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), "_parts")
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    replicated_df = with_salt_bucket_count(table).withColumn("_salt", salt_values)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_parts", "_salt")


def unmatched(
    aggregated_df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose join keys have no match in ``table``.

    Uses a left outer join because the optimizer may push an anti join below the aggregation,
    where it would process every row of a skewed key. Outer joins are not pushed down.
    """
    existing_keys_df = (
        table.select(*keys).distinct().withColumn("_present", F.lit(True))
    )
    return (
        aggregated_df.join(existing_keys_df, list(keys), "left")
        .filter(F.isnull("_present"))
        .drop("_present")
    )
