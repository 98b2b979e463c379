"""Hash every word of a batch of texts with NumPy, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds the working arrays.
RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_bytes(separators: bytes) -> np.ndarray:
    """One random 64-bit value per byte that belongs to words, 0 per separator; A-Z count as a-z."""
    values = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words parted by white space: space and the bytes 9 to 13.
SPACED = word_bytes(b" " + bytes(range(9, 14)))
#: Words of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, where each text begins and the last ends).

    A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a run of texts, and the first word of each text and the end.

    Each hash depends on the word alone, so equal words of different texts, batches and
    machines have equal hashes.
    """
    codes = values[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(codes)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    power, inverse = _powers(1 << max(20, int(len(codes) - 1).bit_length()))
    hashes = np.add.reduceat(codes * power[:len(codes)], starts) * inverse[starts]
    return mixed(hashes), np.searchsorted(starts, at)


def hashed_runs(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, first word of each text and the end) for runs of texts."""
    for first, data, at in text_runs(texts):
        yield first, *hash_words(data, at, values)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words, by its first word; fewer words give no run."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(total + np.uint64(size))


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text's words; a shorter text is one shingle, no words give none."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
