"""Word splitting and hashing of whole Arrow columns with numpy.

The texts of many rows lie in one byte array, so that lower-casing, splitting
and hashing are a few array operations instead of a loop over words.  Words,
shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z

#: Every byte but ASCII white space (tab to carriage return, and the space).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False

#: Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BYTE_CODE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the odd multiplier of position-dependent hashes."""
    global _powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        _powers = np.concatenate(
            [np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, _STEP, np.uint64))]
        )
    return _powers[:n]


@dataclass
class Texts:
    """Some rows' texts as one byte array; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte spans, hashes, and each row's range of words (``bounds``)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string column in runs of rows of about ``limit`` bytes (a longer text is one run).

    NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def split_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` in the texts, A-Z lower-cased, with their hashes."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = LOWER[texts.data]
    inside = word_bytes[data]
    first, last = texts.offsets[:-1], texts.offsets[1:]
    filled = last > first
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = first[filled]
    begins[edges] = inside[edges]
    edges = last[filled] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, texts.offsets)
    if not len(start):
        return Words(start, end, np.zeros(0, np.uint64), bounds)
    length = end - start
    at = np.flatnonzero(inside)
    heads = np.cumsum(length) - length
    place = np.arange(len(at)) - np.repeat(heads, length)
    codes = _BYTE_CODE[data[at]] * powers(int(length.max()))[place]
    hashes = mix(np.add.reduceat(codes, heads) + length.astype(np.uint64))
    return Words(start, end, hashes, bounds)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one word sequence."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        total += hashes[k : k + count] * factor
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; with fewer words, the whole text is one shingle."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    found = shingle_hashes(hashes, min(size, len(hashes)))
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
