"""Word hashing over Arrow text columns, vectorised with NumPy.

Texts arrive as Arrow record batches. Each text is cut into words (maximal
runs of bytes that are no separators, A-Z lower-cased) and every word becomes
a 64-bit hash. All work is array arithmetic over the column's bytes; no
per-word Python objects are made. Texts are read in slices of a few megabytes,
so memory does not grow with the batch, and one very long text forms a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U64 = np.uint64
_P = _U64(0x9E3779B97F4A7C15)
_P_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U64(27))
    h = h * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _P)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Every ASCII byte but digits and lower-case letters (after lower-casing).
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = True
NOT_ALPHANUMERIC[48:58] = False
NOT_ALPHANUMERIC[97:123] = False

_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``P**i`` and ``P**-i`` modulo 2**64 for i below ``n``; kept for reuse up
    to a few slices' length."""
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS[0], _POWERS[1]
    size = max(n, SLICE_BYTES + 1)
    out = []
    for base in (_P, _P_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    if size <= 4 * SLICE_BYTES:
        _POWERS[:] = out
    return out[0], out[1]


@dataclass
class WordSlice:
    """Words of some consecutive rows: ``first_row`` is the batch row of text 0;
    ``bounds[i]:bounds[i+1]`` are the words of text ``i``; ``raw`` holds the
    texts' bytes as they are, ``starts`` and ``ends`` the place of each word in it."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    raw: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets; null counts as empty."""
    if pa.types.is_dictionary(column.type):
        column = column.dictionary_decode()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw, offsets if len(offsets) else np.zeros(1, dtype=np.int64)


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes, or a single longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span, from one prefix sum."""
    up, down = _powers(len(data) + 1)
    prefix = np.empty(len(data) + 1, dtype=np.uint64)
    prefix[0] = 0
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def word_slices(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[WordSlice]:
    """Hashed words of every text of the column, a slice of rows at a time."""
    raw, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        base = offsets[first]
        own = raw[base : offsets[last]]
        data = _LOWER[own]
        edges = offsets[first : last + 1] - base
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        begins = inside[1:-1] & ~inside[:-2]
        finishes = inside[1:-1] & ~inside[2:]
        # A text's first and last byte bound its words whatever lies beside them.
        begins[edges[:-1][edges[:-1] < len(data)]] = True
        finishes[edges[1:][edges[1:] > 0] - 1] = True
        begins &= inside[1:-1]
        finishes &= inside[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        hashes = span_hashes(data, starts, ends)
        yield WordSlice(first, np.searchsorted(starts, edges), hashes, own, edges, starts, ends)


def beginnings(words: WordSlice, size: int) -> np.ndarray:
    """Hash of each word's first ``size`` bytes, or of the whole shorter word."""
    return span_hashes(_LOWER[words.raw], words.starts, np.minimum(words.starts + size, words.ends))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; with fewer words, of the whole
    sequence as one (none without words)."""
    if len(words) == 0:
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = out * _P + words[i : len(words) - n + 1 + i]
    return mix(out)


@dataclass
class ShingleSlice:
    """Distinct shingles of some consecutive rows, sorted within each text."""

    first_row: int
    bounds: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """``ufunc`` over each text's part of ``values``; 0 for empty texts."""
        filled = np.flatnonzero(np.diff(self.bounds))
        out = np.zeros(len(self), dtype=values.dtype)
        if len(filled):
            out[filled] = ufunc.reduceat(values, self.bounds[filled])
        return out


def shingle_slices(column: pa.Array, size: int) -> Iterator[ShingleSlice]:
    """The set of word shingles of every text of the column."""
    for words in word_slices(column):
        sets = [
            np.unique(shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]], size)) for i in range(len(words))
        ]
        bounds = np.zeros(len(sets) + 1, dtype=np.int64)
        np.cumsum([len(s) for s in sets], out=bounds[1:])
        yield ShingleSlice(words.first_row, bounds, np.concatenate(sets) if sets else np.zeros(0, np.uint64))
