"""Approximate top-k inner product search using collision counting (Huang et al., 2015).

Vectors are mapped onto a unit sphere, which reduces maximum inner product search to nearest
neighbour search (Neyshabur and Srebro, 2015). Each shard keeps one sorted array per random
projection. A vector collides with a query in a projection if it falls in a window centred on the
query, and it is scored exactly once it has enough collisions. Increasing the search radius only
widens the windows, so no rehashing is needed. A query terminates when its kth best match lies
within the search radius.
"""

from functools import partial
from itertools import accumulate
from math import ceil, comb, erf, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.vector_tiles import (
    TILE_SIDE,
    Matches,
    merge_top_k,
    inner_products,
    search_tiles,
    filter_valid_vectors,
)

# Window half-width as a multiple of the radius. Values near this best discriminate distances.
BUCKET_HALF_WIDTH = 1.4
INITIAL_RADIUS = 0.5
RADIUS_GROWTH = 2
# Number of equal-sized pages per sorted array. A window includes every page it overlaps.
NUM_PAGES = 256


def approximate_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.9,
    projections: int = 128,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs must have ``vec_id`` and ``embedding``. Every row is indexed, each true neighbour
    is found with probability at least ``recall``, and scores are inner products of the original
    vectors. Increasing ``projections`` reduces the number of candidates to verify.

    A query never matches its own id and returns all rows if there are fewer than ``k``. Ties go to
    the smaller id. Rows with a null id are dropped, as are vectors that are null, all zero, or
    contain a null or non-finite value. Shorter vectors are zero-padded, and rows are deduplicated
    by id, keeping the greatest vector.
    """
    search = partial(_search_shard, recall=recall, projections=projections, seed=seed)
    return search_tiles(
        _filter_nonzero_vectors(rows),
        _filter_nonzero_vectors(queries),
        k,
        search,
        tile_side,
    )


def collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision threshold that achieves ``recall`` at the search radius."""
    hit_prob = erf(BUCKET_HALF_WIDTH / sqrt(2))
    pmf = (
        comb(projections, hits)
        * hit_prob**hits
        * (1 - hit_prob) ** (projections - hits)
        for hits in range(projections)
    )
    return sum(cdf <= 1 - recall for cdf in accumulate(pmf))


class ProjectionIndex:
    """Index of a shard's vectors, sorted along each of several random projections."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int) -> None:
        self._vectors = vectors
        self._longest = _l2_norms(vectors).max()
        scaled = vectors / self._longest
        augmented = np.column_stack(
            (scaled, np.sqrt(np.maximum(0, 1 - _l2_norms(scaled) ** 2)))
        )
        self._directions = _random_directions(projections, augmented.shape[1], seed)
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._page_size = ceil(len(vectors) / NUM_PAGES)
        self._before_page = np.stack([self._page_sets(indices) for indices in order])
        self.verified = 0

    def top(self, queries: np.ndarray, k: int, threshold: int) -> list[Matches]:
        """Return each query's top ``k`` matches among vectors reaching ``threshold`` collisions."""
        k = min(k, len(self._vectors))
        norms = _l2_norms(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        unverified = np.ones((len(queries), len(self._vectors)), bool)
        active, radii = np.arange(len(queries)), np.full(len(queries), INITIAL_RADIUS)
        while len(active):
            starts = self._places_of(
                centres[:, active] - BUCKET_HALF_WIDTH * radii, "left"
            )
            ends = self._places_of(
                centres[:, active] + BUCKET_HALF_WIDTH * radii, "right"
            )
            pages = starts // self._page_size, -(-ends // self._page_size)
            for query, start, end in zip(active, *pages):
                collisions = self._collisions(start, end)
                # Always verify the k vectors with the most collisions to bound the search radius.
                min_collisions = min(threshold, np.partition(collisions, -k)[-k])
                candidates = np.flatnonzero(
                    (collisions >= min_collisions) & unverified[query]
                )
                unverified[query, candidates] = False
                self.verified += len(candidates)
                scores = inner_products(self._vectors[candidates], queries[query])
                top_k[query] = merge_top_k(top_k[query], candidates, scores, k)

            kth_scores = np.array([top_k[query][1][-1] for query in active])
            cosines = kth_scores / norms[active] / self._longest
            distances = np.sqrt(2 - 2 * np.clip(cosines, -1, 1))
            outside_radius = distances > radii
            active = active[outside_radius]
            radii = np.minimum(RADIUS_GROWTH * radii, distances)[outside_radius]
        return top_k

    def _places_of(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion index of each query's value in each sorted array."""
        indices = [
            np.searchsorted(array, row, side)
            for array, row in zip(self._sorted, values)
        ]
        return np.array(indices).T

    def _page_sets(self, order: np.ndarray) -> np.ndarray:
        """Build a bitset of the vectors before each page boundary, including the array's end."""
        pages = (np.argsort(order) // self._page_size).astype(np.int16)
        return np.packbits(
            pages < np.arange(NUM_PAGES + 1, dtype=np.int16)[:, None], axis=1
        )

    def _collisions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls within the given page range."""
        indices = np.arange(len(starts))
        windows = self._before_page[indices, starts] ^ self._before_page[indices, ends]
        counts = np.unpackbits(windows, axis=1).sum(
            axis=0, dtype=np.min_scalar_type(len(indices))
        )
        return counts[: len(self._vectors)].astype(np.int32)


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    embeddings = rows.select("vec_id", F.col("embedding").cast("array<double>"))
    return filter_valid_vectors(embeddings).filter(
        F.exists("embedding", lambda value: value != 0)
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without squaring, to avoid overflow and underflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample Gaussian vectors, orthogonalized in blocks to reduce correlation."""
    rng = np.random.default_rng(seed)
    blocks = rng.normal(
        size=(ceil(count / dimensions), dimensions, min(count, dimensions))
    )
    unit_vectors = np.linalg.qr(blocks).Q.swapaxes(1, 2).reshape(-1, dimensions)[:count]
    return unit_vectors * np.sqrt(rng.chisquare(dimensions, (count, 1)))


def _search_shard(
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    recall: float,
    projections: int,
    seed: int,
) -> list[Matches]:
    index = ProjectionIndex(vectors, projections, seed)
    return index.top(queries, k, collision_threshold(projections, recall))
