"""Finding any of very many terms in texts.

A lexicon of a few dozen terms compiles into one test for each (see ``lexicon``).
A large vocabulary is looked up instead, which reads each text once however many
terms there are: a term takes a few bytes as a hash, so workers hold millions of
them.  From sums over a text the hash of any stretch follows at once.  Most places
are ruled out by the few bytes that a term would begin with there; at the others
each length of a term is looked up.  Found terms are compared with the vocabulary
as text in the end, so equal hashes never count for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of the terms that one pass over the texts looks up, and counts that a task holds before it hands them on.
SHARD_CHARS, HELD_COUNTS = 200_000_000, 500_000
#: Bytes that a place is first judged by, and bytes of text that are read at a time.
HEAD, SLICE_BYTES = 8, 1 << 18

_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class Stretches:
    """Texts in one array of bytes, with a 64-bit hash of any stretch of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        size = 1 << max(18, len(data).bit_length())
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, size)[:len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD1342543DE82EF95)


def read_slices(column: pa.Array) -> Iterator[tuple[int, Stretches]]:
    """The texts of a column in slices of about ``SLICE_BYTES``, each with its first row."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, Stretches(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Marks(NamedTuple):
    """A bitmap of hashes; it may hold others, too, but lacks none."""

    bits: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, hashes: np.ndarray) -> Marks:
        size = max(16, (16 * len(hashes)).bit_length())
        table = np.zeros(1 << size, bool)
        table[hashes >> np.uint64(64 - size)] = True
        return cls(np.packbits(table, bitorder="little"), np.uint64(64 - size))

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Vocabulary(NamedTuple):
    lengths: list[int]     # of terms, in bytes
    heads: Marks           # how terms begin
    marks: Marks
    hashes: np.ndarray     # sorted

    def places(self, texts: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Where terms start and end; the same term may be at several places."""
        n = len(texts.data)
        starts, ends = [], []
        for head in sorted({min(length, HEAD) for length in self.lengths}):
            if head > n:
                break
            likely = np.flatnonzero(self.heads.hold(texts.hashes(slice(0, n - head + 1), slice(head, n + 1))))
            for length in self.lengths:
                if min(length, HEAD) != head:
                    continue
                start = likely[:np.searchsorted(likely, n - length, "right")]
                found = texts.hashes(start, start + length)
                held = self.marks.hold(found)
                start, found = start[held], found[held]
                at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
                start = start[self.hashes[at] == found]
                starts.append(start)
                ends.append(start + length)
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(ends)


def vocabulary(terms: DataFrame) -> Vocabulary:
    """The terms as hashes, which are taken in parallel."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in read_slices(batch.column("term")):
                start, end = part.offsets[:-1], part.offsets[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((end - start).astype(np.int32)),
                     pa.array(part.hashes(start, np.minimum(end, start + HEAD)).view(np.int64)),
                     pa.array(part.hashes(start, end).view(np.int64))], ["length", "head", "hash"])

    rows = terms.select("term").mapInArrow(hashed, "length int, head long, hash long").toArrow()
    heads, hashes = (np.unique(rows[name].to_numpy().view(np.uint64)) for name in ("head", "hash"))
    return Vocabulary(np.unique(rows["length"].to_numpy()).tolist(), Marks.of(heads), Marks.of(hashes), hashes)


def count_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many texts each term occurs as a substring: ``term``, ``name`` and ``n``, for those that occur.

    ``texts`` has ``text`` and ``names``, an array of strings.  Each text counts once under
    each of its names, and once under a null name.  ``terms`` has distinct, non-empty
    strings ``term``.  Counts are summed within a task before the shuffle.
    """
    context = texts.sparkSession.sparkContext
    n_shards = (terms.agg(F.sum(F.length("term"))).first()[0] or 0) // SHARD_CHARS + 1
    counts = None
    for k in range(n_shards):
        own = terms if n_shards == 1 else terms.where(F.pmod(F.xxhash64("term"), F.lit(n_shards)) == k)
        found = _count_shard(texts, context.broadcast(vocabulary(own)))
        counts = found if counts is None else counts.union(found)
    return counts.groupBy("term", "name").agg(F.sum("n").alias("n")).join(terms.select("term"), "term", "left_semi")


def _count_shard(texts: DataFrame, shared) -> DataFrame:
    def rows(counts: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([term.decode() for term, _ in counts], pa.string()), pa.array([name for _, name in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["term", "name", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[bytes, str | None], int] = {}
        for batch in batches:
            names = batch.column("names")
            for first, part in read_slices(batch.column("text")):
                start, end = shared.value.places(part)
                row = np.searchsorted(part.offsets, start, "right") - 1
                inside = end <= part.offsets[row + 1]
                data = part.data.tobytes()
                found: dict[int, set[bytes]] = {}
                for k, a, b in zip(*(x[inside].tolist() for x in (row, start, end))):
                    found.setdefault(k, set()).add(data[a:b])
                for k, own in found.items():
                    under = (None, *names[first + k].as_py())
                    for term in own:
                        for name in under:
                            counts[term, name] = counts.get((term, name), 0) + 1
                if len(counts) > HELD_COUNTS:
                    yield rows(counts)
                    counts = {}
        yield rows(counts)

    return texts.select("text", "names").mapInArrow(count, "term string, name string, n long")
