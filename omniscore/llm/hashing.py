"""Hashes of words and word shingles for whole batches of texts at once.

Everything works on the UTF-8 buffer of an Arrow string column, so no Python object is
made per word. Words are maximal runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(n: int, base: int) -> np.ndarray:
    return _powers(1 << max(int(n).bit_length(), 20), base)[:n]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
_BYTE_VALUES[_SPACE] = 0


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes (a longer text is a run
    of its own): first row, row after the last, their bytes, and each row's bounds in them.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the rows of a slice, and each row's bounds in them."""
    if len(data) == 0:
        return np.empty(0, _U), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    begins = ~space
    before = np.empty_like(space)
    before[0] = True
    before[1:] = space[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True  # words end with their row
    begins &= before
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.empty(0, _U), np.zeros(len(bounds), np.int64)
    values = _BYTE_VALUES[data]
    values *= _power_table(len(data), _BASE)
    sums = np.add.reduceat(values, starts)
    sums *= _power_table(len(data), _INVERSE)[starts]
    return mix(sums), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words inside a row, and each row's bounds in them.

    A row with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if len(words) == 0:
        return np.empty(0, _U), out_bounds
    padded = np.concatenate([words, np.zeros(size - 1, _U)])
    sums = np.zeros(len(words), _U)
    for j in range(size):
        sums += padded[j : j + len(words)] * _U(pow(_BASE, 2 * j + 1, 1 << 64))
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[row] : bounds[row + 1]]
        sums[bounds[row]] = sum(int(w) * pow(_BASE, 2 * j + 1, 1 << 64) for j, w in enumerate(own)) % (1 << 64)
    at = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    return mix(sums[at]), out_bounds
