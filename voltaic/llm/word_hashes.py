"""Hash the words and word shingles of many texts at once.

Words are runs of bytes other than the ASCII spaces ``\\x20`` and ``\\x09`` to
``\\x0D``, with A to Z in lower case.  Equal word sequences have equal hashes in
every task; others differ but for a chance of about 1 in 2**64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 500_000
_STEP = 0x9E3779B97F4A7C15
#: Bytes that part words: white space, or all ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
NO_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * np.uint64(_STEP))


_BYTES = _byte_values()


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system, as workers live on between tasks and count towards their executor's limit."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``most`` bytes of text: rows, the texts' bytes end to end, and where each ends.

    The text column holds no nulls.
    """
    texts = batch.column(column)
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to
    give_back_memory()


def words(data: np.ndarray, ends: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and how many words the texts before each have."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~spaces[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    # A text's end also ends a word.
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_STEP, size)[: len(data)], out=sums[1:])
    back = _powers(pow(_STEP, -1, 1 << 64), size)
    h = mix((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))
    return h, starts, stops, np.searchsorted(starts, ends)


def chained(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` values."""
    count = len(h) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + h[k : k + count]
    return mix(out)


def shingle_sets(data: np.ndarray, ends: np.ndarray, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted set of ``n``-word shingles; a shorter text is one shingle, an empty one has none."""
    h, _, _, upto = words(data, ends)
    runs = chained(h, n)
    for a, b in zip(upto[:-1], upto[1:]):
        yield np.unique(runs[a : b - n + 1] if b - a >= n else chained(h[a:b], b - a) if b > a else runs[:0])
