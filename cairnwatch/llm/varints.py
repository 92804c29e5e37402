"""Varint encoding for lists of non-negative integers, with seven data bits per byte.

Spark would otherwise shuffle eight bytes per array element, however small its value.
"""

import numpy as np
import pyarrow as pa


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into lists at ``offsets`` and encode each list as one binary value."""
    byte_widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << bits
    byte_offsets = np.concatenate(([0], np.cumsum(byte_widths, dtype=np.int64)))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        remaining = np.flatnonzero(values > 127)
        data[positions] = values.astype(np.uint8) | 128
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    data[byte_offsets[1:] - 1] &= 127
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into values and offsets."""
    combined = pa.concat_arrays(pa.chunked_array(encoded).cast(pa.binary()).chunks)
    _, byte_offsets, data_buffer = combined.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, len(combined) + 1)
    data = np.frombuffer(data_buffer, np.uint8, byte_offsets[-1])
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    # Index -1 wraps to the last byte, which ends a varint, so the first value is no special case.
    value_indices = np.arange(len(end_positions))
    positions = end_positions - 1
    while len(remaining := np.flatnonzero(data[positions] > 127)):
        value_indices = value_indices[remaining]
        positions = positions[remaining]
        values[value_indices] = values[value_indices] << 7 | data[positions] & 127
        positions -= 1
    return values, end_positions.searchsorted(byte_offsets)
