"""Split bytes into overlapping segments so that identical windows always get the same anchor.

A window's anchor is the minimum hash of its shorter substrings (winnowing; Schleimer, Wilkerson
and Aiken, 2003), so it depends only on the window's content. Consecutive windows usually share an
anchor, and those that do form one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A position within one chunk of windows fits in the low bits of a hash.
POSITION_BITS = 16
WINDOWS_PER_CHUNK = 2**14
MAX_WINDOW = 2**POSITION_BITS - WINDOWS_PER_CHUNK
# Any large odd multiplier mixes the input bytes into all bits of the hash.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    # A segment can contain the same window twice only if its anchor recurs within it.
    recurs: np.ndarray


def split_into_segments(
    content: bytes, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield segments that together contain every window of ``content`` exactly once."""
    data = np.frombuffer(content, np.uint8)
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + WINDOWS_PER_CHUNK + window - 1]
        hashes = _substring_hashes(chunk, anchor_length)
        minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(window - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        run_bounds = _run_bounds(minimizers)
        anchors = hashes[minimizers[run_bounds[:-1]] % 2**POSITION_BITS].view(np.int64)
        anchor_bounds = _run_bounds(anchors)
        start_runs = anchor_bounds[:-1]
        end_runs = anchor_bounds[1:]
        lengths = run_bounds[end_runs] - run_bounds[start_runs] + window - 1
        yield Segments(
            offset + run_bounds[start_runs],
            lengths,
            anchors[start_runs],
            end_runs - start_runs > 1,
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(length):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
            + hashes[step:]
        )
    return (hashes ^ hashes >> 32) * np.uint64(HASH_MULTIPLIER)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``length``, at most doubling it each time."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate(([True], values[1:] != values[:-1], [True])).nonzero()[0]
