"""Words of whole texts as numpy arrays.

A word is a maximal run of bytes other than ASCII white space (space and
0x09-0x0D), which is the pattern ``[^\\x20\\x09-\\x0D]+`` on UTF-8 text.  All
functions work on slices of an Arrow column: many short texts, or one long
one, as one byte array, so the cost per text stays small and memory is bounded
by ``SLICE_BYTES`` or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; white space counts as nothing."""
    values = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


class Slice(NamedTuple):
    """Consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of a column."""

    first: int
    data: np.ndarray      # uint8, the texts one after the other
    offsets: np.ndarray   # int64, where each text starts, and the end


class Words(NamedTuple):
    """The words of a slice, in order."""

    start: np.ndarray     # first byte in the slice
    end: np.ndarray       # byte after the last
    bounds: np.ndarray    # index of each text's first word, and the number of words


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column (null: empty) in slices of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def terms(part: Slice) -> Words:
    """The runs of letters of each text of a slice; every character that is not ASCII counts as a letter."""
    return split(part, _NO_LETTER)


def split(part: Slice, gaps: np.ndarray = _SPACE) -> Words:
    """The words of each text of a slice, with ``gaps`` between them; a word never spans two texts."""
    inside = ~gaps[part.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = part.offsets[part.offsets < len(inside)]
    before[edges] = False
    after[part.offsets[part.offsets > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, part.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below ``n``, modulo 2**64; the table of usual length is kept."""
    usual = SLICE_BYTES + (SLICE_BYTES >> 3)
    if n <= usual and int(base) in _powers:
        return _powers[int(base)][:n]
    table = np.full(max(n, usual), base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if n <= usual:
        _powers[int(base)] = table
    return table[:n]


def hashes(part: Slice, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    n = len(part.data)
    weighted = _VALUES[fold_case][part.data] * _power(_BASE, n)
    return mix(np.add.reduceat(weighted, words.start) * _power(_INVERSE, n)[words.start])


def order(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes.

    Sorting plain numbers is many times quicker, so each key's lowest bits make way for its
    place.  Where two keys differ in no other bits and come out of order, all are sorted slowly.
    """
    bits = np.uint64(len(keys).bit_length())
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    found = (packed & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    ordered = keys[found]
    return found if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys, kind="stable")


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, by its first position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[:n].copy()
    for k in range(1, length):
        out *= _STEP
        out += values[k:k + n]
    return mix(out)


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed longs."""
    return values.view(np.int64)
