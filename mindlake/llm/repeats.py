"""Removing passages that earlier documents already hold.

A passage repeats where a window of ``WINDOW`` consecutive words also starts in
a document with a smaller id.  Finding that takes three steps:

1. Seeds.  A window's anchor is the smallest hash among its runs of ``SEED``
   words.  Neighbouring windows mostly share theirs, so a text has far fewer
   anchors than windows, and equal windows always have equal anchors.  Anchors
   of a single document are dropped.
2. Extension.  Around the anchors that are left, whole windows are compared,
   which extends each match to both sides as far as it goes.
3. Overlapping windows make up the maximal repeats, which are cut out.

Each document meets only the smallest holder of a window, never all others.
Anchors of very many stretches, as of a licence that every third document
holds, never meet in one task: their smallest holders combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.llm.components import settle
from mindlake.sources.tables import read_table

#: Words of a window, and of the runs that anchors are chosen from.
WINDOW = 13
SEED = 5
#: Anchors that occur once are sorted out by a bitmap of 2 ** FILTER_BITS bits (16 MB).
FILTER_BITS = 27
#: An anchor of more stretches than this is crowded: they are spread over tasks.
CROWD = 100_000


def windows(part: words.Slice, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a slice of texts: text, first word, anchor and a hash of the whole window."""
    values = words.hashes(part, found)
    n = len(values) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    at = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    seeds = words.runs(values, SEED)
    least = seeds[:n].copy()
    for k in range(1, WINDOW - SEED + 1):
        np.minimum(least, seeds[k:k + n], out=least)
    return owner[at], at, least[at], words.runs(values, WINDOW)[at]


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each slice of texts: row, first word, anchor and first window of every stretch of neighbouring windows
    that share an anchor, and the hashes of all windows."""
    for part in words.slices(batch.column("text")):
        found = words.split(part)
        owner, at, anchor, window = windows(part, found)
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        yield part.first + owner[first], at[first] - found.bounds[owner[first]], anchor[first], first, window


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text, one for each stretch."""
    for batch in batches:
        for _, _, anchor, _, _ in _stretches(batch):
            yield pa.RecordBatch.from_arrays([pa.array(words.signed(anchor))], ["anchor"])


def _frequent(texts: DataFrame) -> np.ndarray:
    """Two bitmaps of ``FILTER_BITS`` bits, set at the lowest bits of anchors: those that occur twice, and crowded ones.

    They may let an anchor of one document pass, but never drop one that documents share.
    """
    twice = texts.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    place = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    low = twice.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit((1 << 15) - 1)).alias("low"),
                       (F.col("count") > CROWD).cast("int").alias("crowded"))
    parts = low.groupBy("part", "crowded").agg(F.bitmap_construct_agg("low").alias("bits")).toArrow()
    bits = np.zeros((2, 1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for part, crowded, held in zip(parts["part"].to_pylist(), parts["crowded"].to_pylist(), parts["bits"]):
        held = np.frombuffer(held.as_buffer(), np.uint8)
        bits[0, part] |= held
        if crowded:
            bits[1, part] = held
    return bits.reshape(2, -1)


def _marked(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether a bitmap is set at each anchor."""
    place = (anchor & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _first_of_crowded(dealt: DataFrame) -> DataFrame:
    """Windows at crowded anchors that a smaller doc_id holds too.

    Minima combine within each task first, and the join back may split what a single window has.
    """
    held = settle(dealt).select("anchor", "doc_id", "at", F.posexplode("windows").alias("k", "window"))
    first = (held.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    return held.join(first, ["anchor", "window"]).where("first < doc_id").select("doc_id", "at", "k")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For each doc_id with repeats, ``starts``: first words of its windows that smaller ids hold too.

    An anchor and the whole hash of a window identify it.  Only stretches whose anchor
    may be in other documents too are dealt out, once, by anchor.  Texts are read
    once more for crowded anchors, if there are any.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    marks = _frequent(texts)
    some_crowded = bool(marks[1].any())
    frequent = docs.sparkSession.sparkContext.broadcast(marks if some_crowded else marks[:1])  # each worker holds a copy

    def stretches(crowded: bool) -> DataFrame:
        def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            twice, *many = frequent.value
            for batch in batches:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for row, at, anchor, first, window in _stretches(batch):
                    wanted = _marked(twice, anchor)
                    if many:
                        wanted &= _marked(many[0], anchor) == crowded
                    kept = np.flatnonzero(wanted)
                    hashes = pa.ListArray.from_arrays(pa.array(np.append(first, len(window)), pa.int32()),
                                                      pa.array(words.signed(window)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words.signed(anchor[kept])), pa.array(ids[row[kept]]),
                         pa.array(at[kept].astype(np.int32)), hashes.take(pa.array(kept))],
                        ["anchor", "doc_id", "at", "windows"])

        return texts.mapInArrow(seeds, "anchor long, doc_id long, at int, windows array<long>")

    dealt = stretches(crowded=False).repartition("anchor")
    same_anchor = Window.partitionBy("anchor")
    shared = (dealt.withColumn("first", F.min("doc_id").over(same_anchor))
              .withColumn("last", F.max("doc_id").over(same_anchor)).where("first < last"))
    extended = shared.select("anchor", "doc_id", "at", F.posexplode("windows").alias("k", "window"))
    first = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    repeated = extended.withColumn("first", first).where("first < doc_id").select("doc_id", "at", "k")
    if some_crowded:
        repeated = repeated.union(_first_of_crowded(stretches(crowded=True)))
    return repeated.groupBy("doc_id").agg(F.collect_set(F.col("at") + F.col("k")).alias("starts"))


def cut(text: Column, starts: Column) -> Column:
    """A struct of the text's words outside the windows, joined by one space, and counts of words and of removed ones."""
    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove(column: pa.Array, spans: pa.Array) -> pa.Array:
        texts, totals, removed = [], [], []
        spans = spans.fill_null([])
        ends = spans.offsets.to_numpy()
        flat = spans.values.to_numpy(zero_copy_only=False)
        for part in words.slices(column):
            found = words.split(part)
            counts = np.diff(found.bounds)
            last = part.first + len(counts)
            own = np.diff(ends[part.first:last + 1])
            start = flat[ends[part.first]:ends[last]] + np.repeat(found.bounds[:-1], own)
            depth = np.bincount(start, minlength=len(found.start) + WINDOW + 1)
            depth -= np.bincount(start + WINDOW, minlength=len(depth))[:len(depth)]
            gone = np.cumsum(depth)[:len(found.start)] > 0
            stays = ~gone
            # A word is kept with the white space after it, unless its text ends there.
            limit = np.repeat(part.offsets[1:], counts)
            inner = found.end < limit
            data = part.data.copy()
            data[found.end[inner]] = 0x20
            edge = np.zeros(len(data) + 1, np.int8)
            edge[found.start[stays]] += 1
            edge[(found.end + inner)[stays]] -= 1
            kept = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
            places = np.concatenate([[0], np.cumsum(kept)])[part.offsets]
            whole = data[kept].tobytes()
            texts += [whole[a:b].rstrip(b" ") for a, b in zip(places[:-1], places[1:])]
            totals.append(counts)
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds]))
        number = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), number(totals), number(removed)],
            ["text", "n_words", "n_removed"])

    # Otherwise Spark would cut each text again for a filter on the counts, in two workers at once.
    return remove.asNondeterministic()(text, starts)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``kept``: its text without repeats, n_words and n_removed.

    A null text has no words.  A row without doc_id keeps all of its text and
    takes none from others.  Rows with the same doc_id are one document, which
    repeats nothing of itself.
    """
    rows = docs.select(F.col("doc_id").alias("_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    starts = repeated_windows(docs).withColumnRenamed("doc_id", "_of")
    joined = rows.join(starts, F.col("_id") == F.col("_of"), "left")
    return joined.select("row", cut(F.col("row.text"), F.col("starts")).alias("kept"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document keeps when passages of earlier documents are cut out, as counts and a digest."""
    kept = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "kept.n_words", "kept.n_removed",
                       F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
