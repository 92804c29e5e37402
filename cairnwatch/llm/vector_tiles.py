"""Partition a maximum inner product search across tasks.

Rows are hash-partitioned into shards and queries into blocks, both by id, so duplicate vectors do
not cause skew. A task searches one tile: one shard for one block of queries. Nothing is broadcast
or collected, and the tile size is independent of the size of either table.
"""

from collections.abc import Callable, Iterable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cairnwatch.llm.tasks import map_groups
from cairnwatch.operators.rows import top_n_per_key

TILE_SIDE = 8192

# A query's current top matches: their positions in the shard and their scores.
Matches = tuple[np.ndarray, np.ndarray]
# Takes a shard's vectors, the queries and k, and returns each query's top k matches, best first.
ShardSearch = Callable[[np.ndarray, np.ndarray, int], Iterable[Matches]]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite vector, cast to longs if integral and doubles otherwise."""
    is_integral = isinstance(
        df.select("embedding").schema[0].dataType.elementType, IntegralType
    )
    vector = F.col("embedding").cast("array<long>" if is_integral else "array<double>")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors_df = df.select(F.col("vec_id").cast("long"), vector.alias("embedding"))
    return vectors_df.filter(F.isnotnull("vec_id") & is_finite)


def search_tiles(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    search: ShardSearch,
    tile_side: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` rows.

    Self-matches are excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_query = F.col("is_query")
    vectors_df = corpus_df.withColumn("is_query", F.lit(False))
    vectors_df = vectors_df.unionByName(queries_df.withColumn("is_query", F.lit(True)))
    sizes_df = vectors_df.agg(
        F.count_if(~is_query), F.count_if(is_query), F.max(F.size("embedding"))
    )
    row_count, query_count, dimensions = sizes_df.first()
    num_shards, num_blocks = (
        max(1, ceil(count / tile_side)) for count in (row_count, query_count)
    )

    deduplicated_df = vectors_df.groupBy("is_query", "vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    tiled_df = deduplicated_df.withColumn(
        "shard", _assign_partitions(~is_query, num_shards)
    )
    tiled_df = tiled_df.withColumn("block", _assign_partitions(is_query, num_blocks))
    # Tiles are compute-heavy for their size, so distribute them evenly and never coalesce by size.
    num_tasks = min(
        num_shards * num_blocks,
        int(corpus_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    task_id = ((F.col("shard") * num_blocks + F.col("block")) % num_tasks).cast("int")

    score_type = vectors_df.schema["embedding"].dataType.elementType.simpleString()
    matches_df = map_groups(
        tiled_df.withColumn("task", task_id).repartitionById(num_tasks, "task"),
        ["task", "shard", "block"],
        partial(_search_tile, search=search, k=k, dimensions=dimensions or 1),
        f"query_id long, vec_id long, score {score_type}",
    )
    ranked_df = top_n_per_key(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def merge_top_k(
    current: Matches, positions: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    """Return the top ``k`` current and new matches, best first. Ties go to earlier positions."""
    positions = np.concatenate((current[0], positions))
    scores = np.concatenate((current[1], scores))
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        positions = positions[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((positions, -scores))[:k]
    return positions[order], scores[order]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each vector with ``query``.

    Every row is summed in the same order so that equal vectors tie. BLAS does not guarantee this.
    """
    return np.einsum("ij,j->i", vectors, query)


def _assign_partitions(is_partitioned: Column, num_partitions: int) -> Column:
    """Hash rows matching ``is_partitioned`` to one partition, and replicate the rest to all."""
    hash_partition = F.array(F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)))
    return F.explode(
        F.when(is_partitioned, hash_partition).otherwise(
            F.sequence(F.lit(0), F.lit(num_partitions - 1))
        )
    )


def _search_tile(
    tile: pa.Table, search: ShardSearch, k: int, dimensions: int
) -> pa.Table:
    rows = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    queries = tile.filter(tile["is_query"])
    if not rows.num_rows or not queries.num_rows:
        empty_ids = tile["vec_id"][:0]
        empty_scores = pc.list_flatten(tile["embedding"])[:0]
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": empty_scores}
        )

    # Request one extra match, because the results may include the query's own row.
    positions, scores = zip(
        *search(
            _to_padded_matrix(rows, dimensions),
            _to_padded_matrix(queries, dimensions),
            k + 1,
        )
    )
    query_ids = np.repeat(
        queries["vec_id"].to_numpy(), [len(hits) for hits in positions]
    )
    row_ids = rows["vec_id"].to_numpy()[np.concatenate(positions)]
    matches = pa.table(
        {"query_id": query_ids, "vec_id": row_ids, "score": np.concatenate(scores)}
    )
    return matches.filter(query_ids != row_ids)


def _to_padded_matrix(vectors: pa.Table, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding short vectors."""
    values = pc.list_flatten(vectors["embedding"]).to_numpy()
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((vectors.num_rows, dimensions), values.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix
