"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different rotation of the signature. The first four hashes
determine a document's *region* (its LSH bucket). The following hashes, truncated to two bits each,
form its *path* within the region. Regions are split by path prefix until their leaves are small,
so the trees are shallow in sparse regions and deep in dense ones.
"""

from collections.abc import Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.shingles import SHINGLES_PER_CHUNK, WORD_HASH_MULTIPLIER
from cairnwatch.llm.tasks import Batches, map_batches
from cairnwatch.operators.joins import salted_join
from cairnwatch.operators.rows import top_n_per_key
from cairnwatch.sources.workspace import stage

REGION_DEPTH = 4
PATH_DEPTH = 31
LEAF_SIZE = 4
MIN_TREES = 9
# In crowded regions, the first pass compares a document with at most this many nearest neighbours.
MAX_INITIAL_CANDIDATES = 3
SEED = 0


def required_tree_count(threshold: float, miss_probability: float) -> int:
    """Return the tree count needed to meet ``miss_probability`` for a pair at the threshold."""
    tree_miss_rate = 1 - threshold**REGION_DEPTH
    return max(
        MIN_TREES,
        ceil(log(miss_probability) / log(tree_miss_rate)) if tree_miss_rate else 0,
    )


def compute_forest_positions(
    shingle_sets: Sequence[np.ndarray], trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region and path matrices, with one row per set and one column per tree."""
    signatures = _compute_minhash_signatures(shingle_sets, trees * REGION_DEPTH)
    regions = np.tile(np.arange(trees), (len(shingle_sets), 1))
    paths = np.zeros_like(regions)
    for depth in range(REGION_DEPTH + PATH_DEPTH):
        hashes = np.roll(signatures, -depth, axis=1)[:, ::REGION_DEPTH]
        if depth < REGION_DEPTH:
            regions = regions * WORD_HASH_MULTIPLIER + hashes
        else:
            paths = paths << 2 | hashes & 3
    return regions, paths


def find_region_collisions(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``region``, ``path`` and ``crowded`` for documents that share a region.

    ``signatures`` must have the array columns ``regions`` and ``paths``. A region is crowded if it
    has more than one leaf.
    """
    positions = signatures.select("doc_id", F.inline(F.arrays_zip("regions", "paths")))
    positions = positions.toDF("doc_id", "region", "path")
    region_sizes = positions.groupBy("region").count().filter(F.col("count") > 1)
    shared_regions = stage(
        region_sizes.select("region", (F.col("count") > LEAF_SIZE).alias("crowded"))
    )
    return salted_join(positions, shared_regions, ["region"])


def find_candidate_pairs(positions: DataFrame) -> DataFrame:
    """Return candidate pairs by longest common prefix, with ``other_id`` less than ``doc_id``.

    Candidates are documents in the same leaf or adjacent across a leaf boundary. Range
    partitioning can split a crowded region across tasks, but keeps every other region together.
    """
    is_crowded = F.col("crowded")
    split_key = F.when(is_crowded, F.struct("path", "doc_id"))
    sorted_positions = positions.repartitionByRange("region", split_key)
    sorted_positions = sorted_positions.sortWithinPartitions("region", "path", "doc_id")
    schema = "doc_id long, other_id long, depth long, crowded boolean"
    pairs = map_batches(sorted_positions, _scan_trees, schema).groupBy(
        "doc_id", "other_id"
    )
    pairs = stage(
        pairs.agg(F.sum("depth").alias("depth"), F.every(is_crowded).alias("crowded"))
    )
    deepest_first = [F.desc("depth"), "other_id"]
    top_pairs = top_n_per_key(
        pairs.filter(is_crowded),
        ["doc_id"],
        deepest_first,
        MAX_INITIAL_CANDIDATES,
        "rank",
    )
    return (
        pairs.filter(~is_crowded)
        .unionByName(top_pairs.drop("rank"))
        .select("doc_id", "other_id")
    )


def find_prefix_neighbours(
    regions: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index pairs of neighbours in sorted trees and their common prefix lengths."""
    # Depth of each entry's deepest ancestor that is too large to be a leaf.
    split_depths = np.pad(
        _common_prefix_lengths(regions, paths, LEAF_SIZE), (LEAF_SIZE, LEAF_SIZE + 1)
    )
    split_depths = sliding_window_view(split_depths, LEAF_SIZE + 1).max(axis=1)
    neighbours = []
    for offset in range(1, LEAF_SIZE):
        depths = _common_prefix_lengths(regions, paths, offset)
        left = np.flatnonzero(
            depths > (0 if offset == 1 else split_depths[: len(depths)])
        )
        neighbours.append((left, left + offset, depths[left]))
    return tuple(map(np.concatenate, zip(*neighbours)))


def _common_prefix_lengths(
    regions: np.ndarray, paths: np.ndarray, offset: int
) -> np.ndarray:
    """Count the leading hashes shared by entries ``offset`` apart; 0 if their regions differ."""
    suffix_lengths = np.searchsorted(
        4 ** np.arange(PATH_DEPTH), paths[offset:] ^ paths[:-offset], "right"
    )
    return np.where(
        regions[offset:] == regions[:-offset],
        REGION_DEPTH + PATH_DEPTH - suffix_lengths,
        0,
    )


def _scan_trees(batches: Batches) -> Batches:
    """Yield neighbour pairs, overlapping batches by one leaf to catch pairs across boundaries."""
    overlap = []
    for batch in batches:
        entries = pa.concat_batches([*overlap, batch])
        ids, regions, paths, is_crowded = (
            entries[name].to_numpy(False)
            for name in ("doc_id", "region", "path", "crowded")
        )
        left, right, depths = find_prefix_neighbours(regions, paths)
        min_ids, max_ids = np.sort((ids[left], ids[right]), axis=0)
        pairs = {
            "doc_id": max_ids,
            "other_id": min_ids,
            "depth": depths,
            "crowded": is_crowded[left],
        }
        yield pa.record_batch(pairs).filter(right >= len(entries) - len(batch))
        overlap = [entries[-LEAF_SIZE:]]


def _compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash signature, using random odd multipliers as the permutations."""
    multipliers = (
        np.random.default_rng(SEED).integers(
            2**32, size=(num_hashes, 1), dtype=np.uint32
        )
        | 1
    )
    signatures = np.full((len(shingle_sets), num_hashes), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, shingle_sets):
        high_bits = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(high_bits), SHINGLES_PER_CHUNK):
            permuted = multipliers * high_bits[start : start + SHINGLES_PER_CHUNK]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures
