"""Word shingle sets, stored as sorted 64-bit hashes, and their Jaccard similarity."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cairnwatch.llm.words import hash_words

# Any large odd multiplier makes a shingle's hash depend on word order.
WORD_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
SHINGLES_PER_CHUNK = 1024


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of ``width`` words in each text.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    word_hashes, offsets = hash_words(texts)
    return [
        _build_shingle_set(word_hashes[start:end], width)
        for start, end in pairwise(offsets)
    ]


def are_similar(intersection_size, total_size, threshold: Fraction):
    """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    postings = [_build_postings(left), _build_postings(right)]
    common_shingles = np.intersect1d(
        *(_deduplicate_sorted(shingles) for shingles, _ in postings), assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), SHINGLES_PER_CHUNK):
        columns = common_shingles[start : start + SHINGLES_PER_CHUNK]
        (left_indices, left_matrix), (right_indices, right_matrix) = (
            _build_incidence_matrix(*side, columns) for side in postings
        )
        sizes[np.ix_(left_indices, right_indices)] += (
            left_matrix @ right_matrix.T
        ).astype(np.int64)
    return sizes


def _build_shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = (
            shingles * WORD_HASH_MULTIPLIER
            + word_hashes[offset : offset + num_shingles]
        )
    return _deduplicate_sorted(np.sort(shingles))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _build_postings(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of all sets in ascending order, and the set index of each."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    return (
        shingles[order],
        np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
            order
        ],
    )


def _build_incidence_matrix(
    shingles: np.ndarray, set_indices: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0/1 matrix of the sets containing any of the sorted ``columns``."""
    span = slice(
        shingles.searchsorted(columns[0]), shingles.searchsorted(columns[-1], "right")
    )
    column_indices = columns.searchsorted(shingles[span])
    is_match = columns[column_indices] == shingles[span]
    matched_sets, row_indices = np.unique(
        set_indices[span][is_match], return_inverse=True
    )
    matrix = np.zeros((len(matched_sets), len(columns)), np.float32)
    matrix[row_indices, column_indices[is_match]] = 1
    return matched_sets, matrix
