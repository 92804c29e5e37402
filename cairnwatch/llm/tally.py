"""Aggregate counts by integer key within a task."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with the count of each."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Count the occurrences of each key."""
        return cls(*np.unique(keys, return_counts=True))

    @classmethod
    def total(cls, partial_counts: Iterable[Self]) -> Self:
        """Sum one or more partial counts.

        Inputs are buffered only until they hold more keys than the running total.
        """
        buffer, num_buffered_keys = [], 0
        for key_counts in partial_counts:
            buffer.append(key_counts)
            num_buffered_keys += len(key_counts.keys)
            if num_buffered_keys > 2 * len(buffer[0].keys):
                buffer = [cls._merged(buffer)]
                num_buffered_keys = 0
        return cls._merged(buffer) if len(buffer) > 1 else buffer[0]

    @classmethod
    def _merged(cls, partial_counts: list[Self]) -> Self:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        distinct_keys, indices = np.unique(keys, return_inverse=True)
        return cls(
            distinct_keys,
            np.bincount(indices, counts, len(distinct_keys)).astype(np.int64),
        )


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(indices, mode="clip") == keys, indices, len(sorted_keys)
    )
