"""Utilities for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``operation``, returning 0 for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros(len(offsets) - 1, values.dtype)
    reduced[non_empty] = operation.reduceat(values, offsets[non_empty])
    return reduced


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as a binary value, which Spark transfers much faster than a list."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(encoded: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary` back into values and offsets."""
    encoded = encoded.cast(pa.large_binary())
    _, byte_offsets, data = encoded.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(encoded) + 1, 8 * encoded.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
