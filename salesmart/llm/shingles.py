"""Word shingles of many texts at once, as 64-bit hashes.

Everything works on the bytes of an Arrow string column, so a batch of texts costs a handful
of numpy passes instead of a Python loop over words.  Words are runs of bytes other than blank
and U+0009-U+000D; ASCII capitals are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # a task takes some ninety times that

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                 dtype=np.uint64)

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > SLICE_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts of about SLICE_BYTES: first row, bytes, offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word, in reading order."""
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    word = _IS_WORD[data]
    opens = np.zeros(n + 1, dtype=bool)
    opens[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | opens[1:n]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | opens[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:n], out=total[1:])
    hashes = mix((total[ends + 1] - total[starts]) * inverse[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text, in row order.

    A text of fewer than ``width`` words has its whole word sequence as its only shingle; a null
    text or one without words has none.
    """
    factors = np.resize(_STEP, width) * (np.arange(width, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    for first, data, offsets in slices(texts):
        words, owner = word_hashes(data, offsets)
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        full = max(len(words) - width + 1, 0)
        value = np.zeros(full, dtype=np.uint64)
        for i in range(width if full else 0):
            value += words[i:i + full] * factors[i]
        value = mix(value)
        for row in range(len(offsets) - 1):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= width:
                yield first + row, np.unique(value[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a) + (words[a:b] * factors[:b - a]).sum(dtype=np.uint64)
                yield first + row, mix(np.array([short], dtype=np.uint64))
            else:
                yield first + row, np.empty(0, np.uint64)
