"""Arrays packed into binary columns, so that one row carries many small values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of an array between neighbouring ``edges``, one binary value each."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(edges) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and where each row's begin and the last ends."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate([np.zeros(0, kind), *parts]), np.cumsum([0, *map(len, parts)])
