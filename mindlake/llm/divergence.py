"""Which sources of a language differ most from each other, and by which terms.

Only terms that occur in enough documents of their language are compared.  Most
distinct terms are rarer, and counting them all would cost more than the rest.
So prefixes of terms are counted first: a term can't be in more documents than
its prefix.  Each level extends only the prefixes that enough documents hold, and
the last one counts whole terms by source.

Shares of terms are whole numbers of billionths, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.llm.components import settle
from mindlake.sources.tables import read_table

#: Lengths in bytes, eight at most, of the prefixes that are counted before whole terms.
PREFIXES = (4, 8)
#: Frequent prefixes are passed on as a bitmap of 2 ** FILTER_BITS bits (32 MB).
FILTER_BITS = 28
#: Bytes of text whose terms are counted together in a task.
PIECE = 8 << 20
#: Shares that one group of the comparison holds at once.
CELLS = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)


class Terms:
    """The terms of consecutive texts, without those whose prefixes are rare."""

    def __init__(self, column: pa.Array, languages: np.ndarray, frequent: list[np.ndarray]):
        """``frequent`` has bitmaps for the first of ``PREFIXES``."""
        part = next(words.slices(column, 1 << 40))
        self.data = np.append(_LOWER[part.data], np.zeros(8, np.uint8))
        # The eight bytes that begin at each place, as one number.
        self.eight = np.ndarray(len(part.data) + 1, "<u8", self.data, strides=(1,))
        found = words.terms(part)
        self.text = np.repeat(np.arange(len(found.bounds) - 1, dtype=np.int32), np.diff(found.bounds))
        self.start, self.end, self.languages = found.start.astype(np.int32), found.end.astype(np.int32), languages
        for length, bits in zip(PREFIXES, frequent):
            kept = holds(bits, self.prefixes(length))
            self.text, self.start, self.end = self.text[kept], self.start[kept], self.end[kept]

    def prefixes(self, length: int) -> np.ndarray:
        """A hash of each term's language and first ``length`` bytes, eight at most."""
        inside = np.minimum(self.end - self.start, length)
        return words.mix(self.eight[self.start] & _FIRST[inside] ^ self.languages[self.text])

    def whole(self) -> np.ndarray:
        """A hash of each term and its language."""
        out, at = self.prefixes(8), self.start + 8
        longer = np.flatnonzero(at < self.end)
        while len(longer):
            at[longer] += 8
            inside = np.minimum(self.end[longer] - at[longer] + 8, 8)
            out[longer] = words.mix(out[longer] * _STEP + (self.eight[at[longer] - 8] & _FIRST[inside]))
            longer = longer[at[longer] < self.end[longer]]
        return out

    def counted(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct key: its first term, and how many terms and texts have it."""
        order = words.order(keys)
        ordered, text = keys[order], self.text[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        other = new.copy()
        other[1:] |= text[1:] != text[:-1]
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(order)))
        return order[first], n, np.add.reduceat(other, first, dtype=np.int64) if len(first) else n

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """The chosen terms, which must be in order, as strings."""
        # Terms and what lies between them alternate, so every other string is a term.
        edges = np.column_stack([self.start[chosen], self.end[chosen]]).ravel()
        strings = pa.Array.from_buffers(pa.binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        return strings.take(pa.array(np.arange(0, len(edges), 2))).cast(pa.string())


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a bitmap has the lowest bits of each hash."""
    place = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch in pieces of about ``PIECE`` bytes of text, with a hash of each row's language."""
    for part in words.slices(batch.column("text"), PIECE):
        rows = batch.slice(part.first, len(part.offsets) - 1)
        coded = rows.column("lang").dictionary_encode()
        known = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
        yield rows, np.array(known, np.uint64)[coded.indices.to_numpy()]


def frequent_prefixes(texts: DataFrame, least: int) -> list[np.ndarray]:
    """Bitmaps of the prefixes that ``least`` documents of a language hold, by length.

    A bitmap may let rarer ones pass, but never drops a frequent one.
    """
    found: list = []
    for level in range(len(PREFIXES)):
        shared = texts.sparkSession.sparkContext.broadcast(list(found))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, languages in pieces(batch):
                    terms = Terms(rows.column("text"), languages, shared.value)
                    keys = terms.prefixes(PREFIXES[level])
                    first, _, n_texts = terms.counted(keys)
                    yield pa.RecordBatch.from_arrays([pa.array(words.signed(keys[first])), pa.array(n_texts)], ["key", "n"])

        often = texts.select("lang", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(
            F.sum("n").alias("n")).where(F.col("n") >= least)
        found.append(bitmap(often, "key"))
        shared.unpersist()
    return found


def bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits, set at the lowest bits of each key."""
    place = F.col(key).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = (keys.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).toArrow())
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for part, held in zip(parts["part"].to_pylist(), parts["bits"]):
        bits[part] = np.frombuffer(held.as_buffer(), np.uint8)
    return bits.reshape(-1)


def kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """The terms that ``least`` documents of their language hold: lang, term, and ``counts`` by source."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_prefixes(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, languages in pieces(batch):
                terms = Terms(rows.column("text"), languages, frequent.value)
                source = rows.column("source").dictionary_encode().indices.to_numpy().astype(np.uint64)
                first, n, n_texts = terms.counted(words.mix(terms.whole() + source[terms.text]))
                order = np.argsort(first)
                row = pa.array(terms.text[first[order]])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(row), rows.column("source").take(row), terms.spelled(first[order]),
                     pa.array(n[order]), pa.array(n_texts[order])], ["lang", "source", "term", "n", "n_texts"])

    # Rows come counted by piece, so they are dealt by term once, and both counts need no further shuffle.
    dealt = texts.mapInArrow(count, "lang string, source string, term string, n long, n_texts long").repartition("lang", "term")
    by_source = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n_texts").alias("n_texts"), F.collect_list(F.struct("source", "n")).alias("counts")
    ).where(F.col("n_texts") >= least).select("lang", "term", "counts")


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total``, in billionths, from 1."""
    whole = lambda value: value.cast("decimal(25,0)")
    return F.lit(1).cast("long") + F.call_function(
        "div", whole(n + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), whole(total + 5 * n_terms))


def distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """For each pair of sources of a language, ``value``: the sum of differences of their shares over all terms.

    ``cells`` has the ``share`` of each lang, source and term that occurs there, and
    ``groups`` for each lang and source the share ``rest`` of all other terms.
    Terms are dealt into groups with at most about ``CELLS`` shares.
    """
    def compare(table: pa.Table) -> pa.Table:
        named = pc.is_null(table["term"])
        sources, held = table.filter(named).sort_by("source"), table.filter(pc.invert(named))
        names = sources["source"].combine_chunks()
        terms = held["term"].combine_chunks().dictionary_encode()
        shares = np.repeat(sources["share"].to_numpy()[:, None], len(terms.dictionary), 1)
        shares[pc.index_in(held["source"], names).to_numpy(), terms.indices.to_numpy()] = held["share"].to_numpy()
        found = [np.abs(shares[k + 1:] - shares[k]).sum(1) for k in range(len(names))]
        a, b = np.triu_indices(len(names), 1)
        return pa.table({"lang": table["lang"].take(pa.array(np.zeros(len(a), np.int64))), "a": names.take(pa.array(a)),
                         "b": names.take(pa.array(b)), "value": np.concatenate(found)})

    parts = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.first("n_terms") / CELLS).alias("parts"))
    parts = parts.withColumn("parts", F.greatest("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("term"), "parts").alias("part")
    every = groups.join(parts, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "source",
        F.lit(None).cast("string").alias("term"), F.col("rest").alias("share"))
    dealt = cells.join(parts, "lang").select("lang", part, "source", "term", "share").union(every)
    pairs = dealt.groupBy("lang", "part").applyInArrow(compare, "lang string, a string, b string, value long")
    return pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How far each source is from the others of its language, and the terms that it uses more than the language.

    ``docs`` has text, lang and source; a null counts as empty, and each row is a
    document.  A term is a run of letters, with A-Z as a-z, that at least ``least``
    documents of its language hold.  Returns lang, source, part, item, value and rank:
    with part ``pair``, every other source of the language by the sum of differences
    between both sources' shares of all terms; with part ``term``, the ``top`` terms whose
    share exceeds that of the language most.  Shares are in billionths.  Equal values rank
    by item.  A source without terms, or in a language without any, is compared too.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = settle(kept_terms(texts, least))
    counts = kept.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    n_terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = settle(texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(n_terms, "lang", "left").select(
        "lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("n_terms", none).alias("n_terms")))
    absent = F.when(F.col("n_terms") > 0, share(none, F.col("total"), F.greatest("n_terms", F.lit(1)))).otherwise(0).alias("rest")
    cells = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"))
    pairs = distances(cells, groups.select("*", absent))
    both = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(pairs.select("lang", "b", "a", "value"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_terms").alias("n_terms"))
    usual = kept.select("lang", "term", F.aggregate("counts", none, lambda n, c: n + c.n).alias("n")).join(whole, "lang").select(
        "lang", "term", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("usual"))
    more = cells.join(usual, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return both.select("*", F.lit("pair").alias("part"), place).select(columns).union(
        more.select("*", F.lit("term").alias("part"), place).where(F.col("rank") <= top).select(columns))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents by language and source."""
    return audit(read_table(spark, root, "documents"))
