"""Packing documents into training sequences along a space-filling curve.

Words are hashed to random directions, and their mean places a document in a
space of few dimensions.  Documents are sorted by their position on a Hilbert
curve through that space, so neighbours in a sequence share vocabulary.  The
curve is divided into partitions of about equal text.  Each fills its sequences
one after the other and cuts a document where a sequence ends.  What is left at the end is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.llm.token_counts import share_tokenizer, word_ids
from mindlake.sources.tables import read_table

DIMENSIONS = 4
BITS = 12
#: Stretches of the curve whose text is measured: two to this power, at most.
STRETCH_BITS = 16
#: Bytes of text in a partition, at least and at most; in between the session's number of partitions decides.
LEAST, MOST = 4 << 20, 128 << 20
#: Token that ends each document.
END = 2
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_FLUSH_BYTES = 8 << 20


def place(part: words.Slice) -> np.ndarray:
    """Grid coordinates of each text: the mean of its words' random signs, scaled to ``BITS`` bits."""
    found = words.split(part)
    values = words.hashes(part, found, fold_case=True)
    counts = np.diff(found.bounds)
    out = np.zeros((len(counts), DIMENSIONS))
    filled = np.flatnonzero(counts)
    for k in range(DIMENSIONS):
        if len(filled):
            signs = ((values >> np.uint64(k)) & np.uint64(1)).astype(np.float64) * 2 - 1
            out[filled, k] = np.add.reduceat(signs, found.bounds[:-1][filled]) / counts[filled]
    return ((np.clip(out, -0.5, 0.5) + 0.5) * ((1 << BITS) - 1)).astype(np.int64)


def curve_position(grid: np.ndarray) -> np.ndarray:
    """Positions of grid points on the Hilbert curve, for any number of dimensions.

    The curve is a Gray code walk through ever smaller cubes; each cube's walk
    is turned so that it begins where the last one ended.
    """
    x = grid.T.copy()
    dims = len(x)
    for level in range(BITS - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(dims):
            upper = (x[k] >> level) & 1 == 1
            change = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, change)
            x[k] ^= change
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(BITS - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    position = np.zeros_like(x[0])
    for level in range(BITS - 1, -1, -1):
        for k in range(dims):
            position = (position << 1) | ((x[k] >> level) & 1)
    return position


def curve_key(text: Column) -> Column:
    """Where each text lies on the curve; null counts as empty."""
    @F.arrow_udf("long")
    def keyed(column: pa.Array) -> pa.Array:
        found = [curve_position(place(part)) for part in words.slices(column)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return keyed(text)


class _Filler:
    """Fills sequences of one partition in order."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id, self.used = length, first_id, 0
        self.held: list[tuple] = []   # pieces of the sequence that is not yet full
        self.done: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            n = min(total - start, self.length - self.used)
            self.held.append((doc_id, start, n, total, self.next_id, self.used, ids[4 * start:4 * (start + n)]))
            start += n
            self.used += n
            if self.used == self.length:
                self.done += self.held
                self.held, self.used, self.next_id = [], 0, self.next_id + 1

    def finish(self) -> None:
        """Cut what is left into powers of two, the largest first."""
        held, left = self.held, self.used
        self.held, self.used, full = [], 0, self.length
        for doc_id, start, n, total, _, _, ids in held:
            while n:
                if not self.used:
                    full = 1 << (left.bit_length() - 1)
                m = min(n, full - self.used)
                self.done.append((doc_id, start, m, total, self.next_id, self.used, ids[:4 * m]))
                start, n, ids, left = start + m, n - m, ids[4 * m:], left - m
                self.used += m
                if self.used == full:
                    self.used, self.next_id = 0, self.next_id + 1
                    # ``left`` counts what is still to place, which the next sequence starts with.


def along_curve(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with their ``key`` on the curve, sorted by it, in partitions of about equal text.

    A stretch with much text, such as thousands of copies, is dealt to several partitions.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", curve_key(F.col("text")).alias("key"))
    stretch = F.shiftright("key", DIMENSIONS * BITS - STRETCH_BITS).alias("stretch")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")
    sizes = keyed.groupBy(stretch).agg(size).toArrow().sort_by("stretch")
    own = sizes["size"].to_numpy().astype(np.float64)
    total = max(own.sum(), 1)
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // MOST) + 1)
    n = min(wanted, int(total // LEAST) + 1)
    starts = spark.createDataFrame(pa.table({"stretch": sizes["stretch"], "first": (np.cumsum(own) - own) * n / total, "wide": own * n / total}))
    within = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    part = F.least(F.floor(F.col("first") + within * F.col("wide")), F.lit(n - 1)).cast("int")
    dealt = keyed.withColumn("stretch", stretch).join(F.broadcast(starts), "stretch").select("doc_id", "text", "key", part.alias("part"))
    return dealt.repartitionById(n, "part").sortWithinPartitions("key", "doc_id", F.xxhash64("text"))


def pack(docs: DataFrame, tokenizer: Broadcast, length: int = 4096) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, without padding.

    ``docs`` has doc_id and text; a null text counts as empty, and each document
    ends with the token ``END``.  A piece says where it begins in its document
    and in its sequence, and holds its ids as little-endian 32-bit numbers.
    Equal rows are packed as often as they occur.
    """
    schema = pa.schema([(name, pa.int64()) for name in
                        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        filler = _Filler(length, TaskContext.get().partitionId() << 36)
        size = 0

        def flush() -> pa.RecordBatch:
            done, filler.done = filler.done, []
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = (ids.of(text.as_buffer().to_pybytes()) if text.is_valid else b"") + END.to_bytes(4, "little")
                filler.add(doc_id, own)
                size += len(own)
                if size > _FLUSH_BYTES and filler.done:
                    yield flush()
                    size = 0
        filler.finish()
        if filler.done:
            yield flush()

    return along_curve(docs).select("doc_id", "text").mapInArrow(fill, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"), share_tokenizer(spark, tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
