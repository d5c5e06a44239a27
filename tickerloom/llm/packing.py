"""Numeric arrays packed as binary values, which Spark moves without per-element overhead."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_AT_ONCE = 4 << 20


def pack(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``numbers`` at ``starts`` and pack each segment into one binary value."""
    bounds = np.append(starts, len(numbers)).astype(np.int64) * numbers.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat numeric array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    numbers = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return numbers, (bounds - bounds[0]) // numbers.itemsize


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold a few megabytes of the binary ``column``."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES_AT_ONCE)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch[start:end]
