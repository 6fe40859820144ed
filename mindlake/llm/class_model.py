"""A class-based bigram model: how likely a text is, judged by words and the classes of their neighbours.

Exchange clustering puts words that occur between the same neighbours into one
class.  A word's probability is that of its class after the class before it, times
its own share of the class.

1. Texts are turned into pieces once: each has its distinct words and the places
   where these occur, so later steps read numbers and not texts.
2. Words that make up at least one of ``FREQUENT`` tokens, of which there are at most
   so many, are exchanged between the classes until these settle.  Their pairs
   of neighbours are counted once, over all texts.
3. Every other word joins the class that its neighbours speak for.
4. Each piece gets the counts and classes of its own words by a join, so no
   vocabulary ever has to fit into one place.

Words that training never saw share the probability that words seen once suggest,
and leave the class before them in force.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.llm.components import settle
from mindlake.sources.tables import read_table

CLASSES = 48
#: Class of the end of a text, which is also what comes before a text's first word.
END_CLASS = CLASSES
#: Words with at least this share of all tokens, as its inverse, are exchanged.
FREQUENT = 1 << 15
ROUNDS = 15
#: Bytes of text in a piece, and words whose neighbours a task looks at together.
PIECE, TOGETHER = 16 << 20, 1 << 14
#: How much weight a class's overall share has against the classes counted after another.
PRIOR = 50.0
#: Count that is added to each word's own.
ADDED = 0.1
#: Stands for the end of a text among hashes of words.
END = np.uint64(0x5EED0FE2D)
_PIECE = "piece long, doc_ids array<long>, held_out array<boolean>, ends array<int>, places binary, words binary"


class Piece(NamedTuple):
    """Consecutive texts as numbers."""

    words: np.ndarray      # hashes of the distinct words, from frequent to rare, with END
    places: np.ndarray     # for each token, its word
    ends: np.ndarray       # where each text's tokens end
    training: np.ndarray   # for each token, whether it may be learned from

    @classmethod
    def of(cls, row: dict) -> "Piece":
        """A piece from a row that ``pieces`` made."""
        ends = np.array(row["ends"], np.int64)
        places = np.frombuffer(pa.decompress(row["places"], int(ends[-1]) * 4, "zstd"), np.uint8)
        places = np.ascontiguousarray(places.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
        held = np.repeat(np.array(row["held_out"]), np.diff(ends, prepend=0))
        return cls(np.frombuffer(row["words"], np.uint64), places, ends, ~held)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Of one value for each word: the one of the token before each token, which is END for a text's first."""
        own = values[self.places]
        return np.concatenate([values[self.words == END], own[:-1]])


def pieces(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` (doc_id, text) as rows that ``Piece.of`` reads; a null text is empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in words.slices(batch.column("text"), PIECE):
                rows = batch.slice(part.first, len(part.offsets) - 1)
                hashes, counts = [], []
                for few in words.slices(rows.column("text")):
                    found = words.split(few)
                    hashes.append(words.hashes(few, found, fold_case=True))
                    counts.append(np.diff(found.bounds))
                counts = np.concatenate(counts)
                tokens = np.insert(np.concatenate(hashes), np.cumsum(counts), END)
                order = words.order(tokens)
                new = np.ones(len(order), bool)
                new[1:] = tokens[order[1:]] != tokens[order[:-1]]
                first = np.flatnonzero(new)
                rank = np.argsort(-np.diff(np.append(first, len(order))), kind="stable")
                code = np.empty(len(rank), "<u4")
                code[rank] = np.arange(len(rank))
                places = np.empty(len(order), "<u4")
                places[order] = code[np.cumsum(new) - 1]
                # All lowest bytes first, then the next ones: most of the upper ones are zero and take no space.
                packed = pa.compress(places.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pylist([{
                    "piece": number, "doc_ids": rows.column("doc_id").to_pylist(), "held_out": rows.column("held_out").to_pylist(),
                    "ends": np.cumsum(counts + 1), "places": packed, "words": tokens[order[first]][rank].tobytes()}], _SCHEMA)
                number += 1

    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(encode, _PIECE)


_SCHEMA = pa.schema([("piece", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                     ("ends", pa.list_(pa.int32())), ("places", pa.binary()), ("words", pa.binary())])


def each_piece(held: DataFrame, read, schema: str) -> DataFrame:
    """What ``read`` returns for each piece: columns of equal length, in the order of ``schema``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, read(Piece.of(batch.slice(k, 1).to_pylist()[0])))), names)

    return held.select("doc_ids", "held_out", "ends", "places", "words").mapInArrow(run, schema)


def frequent_words(held: DataFrame) -> np.ndarray:
    """Hashes of the frequent words in ascending order, at most ``FREQUENT``.

    A piece leaves out words that are much rarer there, which hardly changes their sums.
    """
    def count(piece: Piece):
        n = np.bincount(piece.places[piece.training], minlength=len(piece.words))
        often = np.flatnonzero((n * (4 * FREQUENT) >= n.sum()) & (n > 0) & (piece.words != END))
        return np.append(words.signed(piece.words[often]), 0), np.append(n[often], n.sum()), np.arange(len(often) + 1) == len(often)

    counted = each_piece(held, count, "word long, n long, is_total boolean").groupBy("word", "is_total").agg(F.sum("n").alias("n"))
    total = counted.where("is_total").first()
    if not total or not total.n:
        return np.zeros(0, np.uint64)
    found = counted.where(~F.col("is_total") & (F.col("n") * FREQUENT >= total.n)).select("word").toArrow()["word"].to_numpy()
    return np.sort(found.view(np.uint64))


def places_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each hash is in the ascending ``known``, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def neighbours(held: DataFrame, frequent: np.ndarray) -> DataFrame:
    """How often two frequent words, or one and an end, follow each other: packed rows of word, side, other and n.

    All rows of a word are in one partition.  Ends count as the word after the last.
    """
    shared = held.sparkSession.sparkContext.broadcast(frequent)
    size = len(frequent) + 1

    def count(piece: Piece):
        code = places_of(piece.words, shared.value)
        code[piece.words == END] = size - 1
        a, b = piece.before(code), code[piece.places]
        pairs = np.sort((a * size + b)[piece.training & (a >= 0) & (b >= 0)])
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return (pairs[first] // size).astype(np.int32), (pairs[first] % size).astype(np.int32), np.diff(np.append(first, len(pairs)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{name: batch.column(name).to_numpy(zero_copy_only=False).tobytes() for name in _SIDES}],
                                             pa.schema([(name, pa.binary()) for name in _SIDES]))

    pairs = each_piece(held, count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("b").alias("word"), F.lit(0).alias("side"), F.col("a").alias("other"), "n"),
        F.struct(F.col("a").alias("word"), F.lit(1).alias("side"), F.col("b").alias("other"), "n"))).alias("s")).select("s.*")
    return settle(sides.repartition("word").mapInArrow(pack, ", ".join(f"{name} binary" for name in _SIDES)))


_SIDES = {"word": np.int32, "side": np.int32, "other": np.int32, "n": np.int64}


class Classes(NamedTuple):
    """Logarithms of how much more often a class follows another than by chance."""

    follows: np.ndarray    # by the class before, then the class

    @classmethod
    def counted(cls, transitions: np.ndarray) -> "Classes":
        total = max(transitions.sum(), 1)
        before, after = transitions.sum(1, keepdims=True), transitions.sum(0, keepdims=True)
        chance = before * after / total
        return cls(np.log((transitions + PRIOR * after / total + 1e-3) / (chance + PRIOR * after / total + 1e-3)))

    def best(self, beside: np.ndarray) -> np.ndarray:
        """The class that fits best between neighbours: ``beside`` counts classes before, then classes after, for each word."""
        width = END_CLASS + 1
        fit = beside[:, :width] @ self.follows[:, :CLASSES] + beside[:, width:] @ self.follows[:CLASSES].T
        return fit.argmax(1)


def exchange(sides: DataFrame, n_words: int) -> tuple[np.ndarray, Classes]:
    """The class of each frequent word, and how classes follow each other.

    In each round half of the words, dealt anew, move to the class that fits their neighbours best.
    """
    context = sides.sparkSession.sparkContext
    own = np.append(np.arange(n_words) % CLASSES, END_CLASS)
    width = END_CLASS + 1

    def run(read, schema: str) -> pa.Table:
        shared = context.broadcast(own)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [{name: np.frombuffer(row[name], kind) for name, kind in _SIDES.items()} for batch in batches for row in batch.to_pylist()]
            if rows:
                word, side, other, n = (np.concatenate([row[name] for row in rows]) for name in _SIDES)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, read(shared.value, word, side, other, n))),
                                                 [column.split()[0] for column in schema.split(", ")])

        found = sides.mapInArrow(task, schema).toArrow()
        shared.unpersist()
        return found

    def follow(classes, word, side, other, n):
        after = side == 0
        table = np.bincount(classes[other[after]] * width + classes[word[after]], n[after], width * width)
        return np.flatnonzero(table), table[table > 0]

    def transitions() -> Classes:
        found = run(follow, "pair long, n double")
        return Classes.counted(np.bincount(found["pair"], found["n"], width * width).reshape(width, width))

    for k in range(ROUNDS):
        classes = transitions()

        def move(known, word, side, other, n):
            chosen, at = np.unique(word, return_inverse=True)
            beside = np.bincount((at * 2 + side) * width + known[other], n, len(chosen) * 2 * width).reshape(len(chosen), -1)
            return chosen, classes.best(beside)

        found = run(move, "word int, class long")
        word, new = found["word"].to_numpy(), found["class"].to_numpy()
        turn = (word < n_words) & (words.mix(word.astype(np.uint64) + np.uint64(k << 32)) & np.uint64(1) == 1)
        changed = own.copy()
        changed[word[turn]] = new[turn]
        own = changed
    return own, transitions()


def vocabulary(held: DataFrame, frequent: np.ndarray, own: np.ndarray, follows: Classes) -> DataFrame:
    """Every training word with its ``class`` and count ``n``; rows without a word count classes ``pair`` that follow each other.

    In each piece a rarer word joins the class that fits its frequent neighbours, and
    the piece where it occurs most decides.
    """
    shared = held.sparkSession.sparkContext.broadcast((frequent, own, follows))
    width = END_CLASS + 1

    def classify(piece: Piece):
        frequent, own, follows = shared.value
        at = places_of(piece.words, frequent)
        known = np.where(at >= 0, own[at], -1)
        known[piece.words == END] = END_CLASS
        places = piece.places
        before, after = known[piece.before(np.arange(len(known)))], np.append(known[places[1:]], -1)
        after[piece.ends[piece.ends > 0] - 1] = -1
        found = known.copy()
        rare = np.flatnonzero(piece.training & (known[places] < 0))
        for low in range(0, len(known), TOGETHER):
            some = rare[(places[rare] >= low) & (places[rare] < low + TOGETHER)]
            if not len(some):
                continue
            row = (places[some] - low) * 2 * width
            beside = np.concatenate([(row + before[some])[before[some] >= 0], (row + width + after[some])[after[some] >= 0]])
            size = min(TOGETHER, len(known) - low)
            best = follows.best(np.bincount(beside, minlength=size * 2 * width).reshape(size, -1).astype(np.float32))
            found[low:low + size] = np.where(known[low:low + size] < 0, best, known[low:low + size])
        n = np.bincount(places[piece.training], minlength=len(known))
        used = np.flatnonzero(n)
        pairs = np.bincount((found[piece.before(np.arange(len(known)))] * width + found[places])[piece.training], minlength=1)
        seen = np.flatnonzero(pairs)
        nothing = np.zeros(len(seen), np.int64)
        return (pa.array(np.concatenate([words.signed(piece.words[used]), nothing]), mask=np.arange(len(used) + len(seen)) >= len(used)),
                np.concatenate([found[used], seen]), np.concatenate([n[used], pairs[seen]]))

    counted = each_piece(held, classify, "word long, class long, n long")
    return settle(counted.groupBy("word", F.when(F.col("word").isNull(), F.col("class")).alias("pair")).agg(
        F.sum("n").alias("n"), F.max_by("class", F.struct("n", "class")).cast("int").alias("class")))


class Model(NamedTuple):
    """What scoring needs besides the words: its size depends on the number of classes only."""

    total: int             # tokens in training
    distinct: int          # distinct ones
    unseen: float          # probability of a word that training never saw
    sizes: np.ndarray      # count of each class, with what is added
    follows: np.ndarray    # log10 of a class's probability, by the class before

    @classmethod
    def counted(cls, known: DataFrame) -> "Model":
        width = END_CLASS + 1
        classes = known.where("word is not null").groupBy("class").agg(
            F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once")).toArrow().to_pydict()
        pairs = known.where("word is null").select("pair", "n").toArrow()
        total, distinct = sum(classes["n"]), sum(classes["words"])
        sizes = np.bincount(np.array(classes["class"], int), np.array(classes["n"]) + ADDED * np.array(classes["words"]), width)
        after = np.bincount(pairs["pair"].to_numpy(), pairs["n"].to_numpy(), width * width).reshape(width, width)
        usual = sizes / max(sizes.sum(), ADDED)
        with np.errstate(divide="ignore"):  # classes without words never occur
            follows = np.log10((after + PRIOR * usual) / (after.sum(1, keepdims=True) + PRIOR))
        return cls(total, distinct, (sum(classes["once"]) + ADDED) / (total + ADDED * (distinct + 1)), sizes, follows)

    def scores(self, places: np.ndarray, ends: np.ndarray, n: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Of each text: numbers of tokens and known ones, and log10 of its probability by words alone and by the model."""
        seen = n > 0
        alone = np.log10((n + ADDED) / (self.total + ADDED * (self.distinct + 1)))
        within = np.where(seen, np.log10((n + ADDED) / np.where(seen, self.sizes[classes], 1)) + np.log10(max(1 - self.unseen, 1e-300)),
                          np.log10(self.unseen))
        known, own = seen[places], classes[places]
        last = np.maximum.accumulate(np.where(known, np.arange(len(places)), -1))
        last = np.append(-1, last[:-1])
        before = np.where(last >= 0, own[last], END_CLASS)
        score = within[places] + np.where(known, self.follows[before, own], 0)
        start = np.append(0, ends[:-1])
        return {"n_tokens": np.diff(ends, prepend=0), "n_known": np.add.reduceat(known, start, dtype=np.int64),
                "base_score": np.add.reduceat(alone[places], start), "score": np.add.reduceat(score, start)}


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is, by a model of those that ``held_out`` leaves to learn from.

    A null text is empty, and its end is its only token.  ``held_out`` must not be null.
    Repeated rows are learned from and scored each.  Returns doc_id, held_out,
    n_tokens, n_known (tokens that training has), train_tokens, and log10 of the text's
    probability: ``base_score`` by counts of words alone, ``score`` by the model.
    Without texts to learn from every word is as expected, at probability 1.
    """
    held = settle(pieces(docs, held_out))
    frequent = frequent_words(held)
    own, follows = exchange(neighbours(held, frequent), len(frequent))
    known = vocabulary(held, frequent, own, follows)
    model = Model.counted(known)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, packed in zip(batch.column("piece").to_pylist(), batch.column("words")):
                hashes = np.frombuffer(packed.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), piece)), pa.array(np.arange(len(hashes), dtype=np.int32)),
                                                  pa.array(hashes)], ["piece", "at", "word"])

    def judge(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        piece = Piece.of(row | {"words": b""})
        n, classes = np.zeros(row["n_words"], np.int64), np.zeros(row["n_words"], np.int64)
        at = found["at"].to_numpy()
        n[at], classes[at] = found["n"].to_numpy(), found["class"].to_numpy()
        values = model.scores(piece.places, piece.ends, n, classes)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], **values})

    used = held.select("piece", "words").mapInArrow(spell, "piece long, at int, word long").join(
        known.where("word is not null").select("word", "n", "class"), "word").select("piece", "at", "n", "class")
    texts = held.select("piece", "doc_ids", "held_out", "ends", "places", (F.octet_length("words") / 8).cast("int").alias("n_words"))
    scored = texts.groupBy("piece").cogroup(used.groupBy("piece")).applyInArrow(
        judge, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; those without doc_id are never learned from."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score(read_table(spark, root, "documents"), F.coalesce(tenth, F.lit(True)))
