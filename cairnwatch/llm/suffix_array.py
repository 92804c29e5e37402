"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of one bucket of bytes.

Only S-type suffixes, which are smaller than their successors, are sorted directly. The order of
the remaining L-type suffixes is induced from them in one scan of the first-byte buckets.
"""

from collections import defaultdict

import numpy as np

# A sort key packs a suffix's tie group id into the high bits and its next five bytes below that.
KEY_BYTES = 5
MAX_BYTES = 2 ** (64 - 8 * KEY_BYTES)


class SuffixArray:
    """A suffix array over the positions of ``data`` selected by ``suffix_mask``.

    ``order`` holds the suffixes sorted by their first ``depth`` bytes. The data is treated as
    zero-padded past its end.
    """

    def __init__(self, data: np.ndarray, suffix_mask: np.ndarray, depth: int) -> None:
        if not 0 < len(data) < MAX_BYTES:
            raise ValueError(
                f"A suffix array takes between 1 and {MAX_BYTES - 1} bytes."
            )
        self._data, self._depth = data, depth
        padded = np.concatenate((data, np.zeros(depth + 8, np.uint8)))
        # Read the eight bytes at each position as one big-endian integer.
        self._words = np.ndarray(len(data) + depth, ">u8", padded, strides=1).astype(
            np.uint64
        )

        is_s_type = _s_type_mask(data)
        is_required = _required_suffixes(suffix_mask, is_s_type)
        sorted_s_type = self._sort_directly(np.flatnonzero(is_required & is_s_type))
        order = self._induce(sorted_s_type, is_required & ~is_s_type)
        self.order = order[suffix_mask[order]]

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix lengths of neighbours in ``order``, up to ``depth``."""
        left, right = self.order[:-1], self.order[1:]
        lengths = np.full(len(left), self._depth)
        pairs = np.arange(len(left))
        byte_thresholds = 256 ** np.arange(8, dtype=np.uint64)
        for offset in range(0, self._depth, 8):
            diff_bits = self._words[offset:][left] ^ self._words[offset:][right]
            mismatches = np.flatnonzero(diff_bits)
            unmatched_bytes = byte_thresholds.searchsorted(
                diff_bits[mismatches], "right"
            )
            lengths[pairs[mismatches]] = np.minimum(
                offset + 8 - unmatched_bytes, self._depth
            )
            is_equal = diff_bits == 0
            pairs = pairs[is_equal]
            left = left[is_equal]
            right = right[is_equal]
        return lengths

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by their leading bytes, then break ties using the following bytes."""
        order = suffixes[np.argsort(self._words[suffixes])]
        positions = np.arange(len(order))
        tied_suffixes = order
        keys = self._words[order]
        for offset in range(8, self._depth, KEY_BYTES):
            is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
            tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
            if not len(tied_indices):
                break
            positions = positions[tied_indices]
            tied_suffixes = tied_suffixes[tied_indices]
            group_ids = np.cumsum(is_group_start[tied_indices], dtype=np.uint64)
            keys = (
                group_ids << 8 * KEY_BYTES
                | self._words[offset:][tied_suffixes] >> 64 - 8 * KEY_BYTES
            )
            sort_indices = np.argsort(keys, kind="stable")
            tied_suffixes = tied_suffixes[sort_indices]
            keys = keys[sort_indices]
            order[positions] = tied_suffixes
        return order

    def _induce(self, sorted_s_type: np.ndarray, l_type_mask: np.ndarray) -> np.ndarray:
        """Scan buckets in ascending order, queueing each L-type suffix on reaching its successor.

        Within a bucket, L-type suffixes come first, in the order they were queued.
        """
        data = self._data
        bounds = self._data[sorted_s_type].searchsorted(np.arange(257))
        # The first byte of the suffix that each position induces, or -1 if it induces none.
        induced_bytes = np.concatenate(
            ([-1], np.where(l_type_mask, data, np.int16(-1))), dtype=np.int16
        )
        queues = defaultdict(list)
        order = [sorted_s_type[:0]]
        queues[induced_bytes[-1]].append(np.array([len(data) - 1]))
        for byte in range(256):
            if byte not in queues and bounds[byte] == bounds[byte + 1]:
                continue
            # Stepping back through a run of this byte induces more suffixes into the same bucket.
            frontiers = [np.concatenate([order[0], *queues[byte]])]
            while len(frontier := frontiers[-1]):
                frontiers.append(frontier[induced_bytes[frontier] == byte] - 1)
            bucket = np.concatenate(
                [*frontiers, sorted_s_type[bounds[byte] : bounds[byte + 1]]]
            )
            order.append(bucket)

            deferred = bucket[induced_bytes[bucket] > byte] - 1
            deferred = deferred[np.argsort(data[deferred], kind="stable")]
            for group in np.split(
                deferred, np.flatnonzero(np.diff(data[deferred])) + 1
            ):
                if len(group):
                    queues[data[group[0]]].append(group)
        return np.concatenate(order)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose first byte is smaller than the next differing byte."""
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _required_suffixes(suffix_mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Flag the selected suffixes and the successors needed to induce their order."""
    is_required = suffix_mask.copy()
    run_ends = np.flatnonzero(suffix_mask[:-1] & ~suffix_mask[1:])
    s_positions = np.append(np.flatnonzero(is_s_type), len(suffix_mask))
    for run_end, next_s_position in zip(
        run_ends.tolist(), s_positions[s_positions.searchsorted(run_ends)].tolist()
    ):
        is_required[run_end : next_s_position + 1] = True
    return is_required
