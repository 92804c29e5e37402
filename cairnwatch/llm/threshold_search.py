"""Exact top-k by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

A shard keeps one sorted list per dimension. A query scans a list in descending order where its own
component is positive and in ascending order where it is negative, scoring each vector it sees.
The last values read give an upper bound on the score of any unseen vector, so the scan stops once
the kth best score exceeds that bound.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from cairnwatch.llm.vector_tiles import (
    TILE_SIDE,
    Matches,
    merge_top_k,
    inner_products,
    search_tiles,
    filter_valid_vectors,
)

INITIAL_DEPTH = 8


def exact_top_k(
    rows: DataFrame, queries: DataFrame, k: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` rows.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product, and is an exact
    long if both hold integers. A query never matches its own id, and gets all rows if there are
    fewer than ``k``. Ties go to the smaller id. Rows with a null id, and vectors that are null or
    contain a null or non-finite value, are ignored. Short vectors are zero-padded, and duplicate
    ids are deduplicated by keeping the greatest vector. Integers large enough that a score could
    overflow a long raise an error rather than produce an incorrect ranking.
    """
    return search_tiles(
        filter_valid_vectors(rows),
        filter_valid_vectors(queries),
        k,
        _search_shard,
        tile_side,
    )


class SortedListIndex:
    """An index of a shard's vectors, sorted in both directions along each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack((ascending, ascending[:, ::-1]))
        self.scored = 0

    def top(self, query: np.ndarray, k: int) -> Matches:
        """Return the top ``k`` matches, doubling the scan depth on each iteration."""
        # An all-zero query still needs one list to scan for candidates.
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        weights = query[dimensions]
        directions = (weights > 0).astype(np.int64)
        is_unseen = np.ones(len(self._vectors), bool)
        top_k = np.empty(0, np.int64), np.empty(0, query.dtype)
        start, depth = 0, INITIAL_DEPTH
        while is_unseen.any():
            entries = self._lists[directions, dimensions, start:depth]
            is_candidate = np.zeros_like(is_unseen)
            is_candidate[entries.ravel()] = True
            new_positions = np.flatnonzero(is_candidate & is_unseen)
            is_unseen[new_positions] = False
            self.scored += len(new_positions)
            top_k = merge_top_k(
                top_k,
                new_positions,
                inner_products(self._vectors[new_positions], query),
                k,
            )

            last_read = np.zeros_like(query)
            last_read[dimensions] = self._vectors[entries[:, -1], dimensions]
            # Compare strictly: an unseen vector that equals the bound could still win a tie by id.
            if (
                len(top_k[1]) == k
                and top_k[1][-1] > inner_products(last_read[None], query)[0]
            ):
                break
            start, depth = depth, 2 * depth
        return top_k


def _search_shard(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[Matches]:
    max_magnitudes = [
        np.abs(matrix.astype(np.float64)).max(axis=0) for matrix in (vectors, queries)
    ]
    if vectors.dtype.kind == "i" and np.dot(*max_magnitudes) >= 2.0**63:
        raise OverflowError(
            "Inner products of these integer vectors may not fit in 64 bits."
        )
    index = SortedListIndex(vectors)
    return (index.top(query, k) for query in queries)
