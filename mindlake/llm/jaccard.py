"""Exact similarity join of documents on word n-grams.

Two documents link when their sets of n-word runs have at least a given Jaccard
similarity.  One minus that similarity is a metric, and the join uses it as one:

1. Equal sets become one node.
2. Each set is divided by hash into more parts than linked sets may differ in
   runs, so these have some parts in common, also among the rarest ones.  Each
   such part that several nodes of similar size have marks a region.  Its node
   with the smallest document is the pivot, and a node belongs to the regions of
   all pivots that it shares such a part with.  A part holds several runs, so
   unrelated documents hardly ever meet, however many there are.
3. Distances to the pivot divide a region into shells as wide as the largest
   distance of a link.  By the triangle inequality links stay within a shell or
   reach the next one, so each shell is joined with a copy of the one inside
   it.  Nodes next to the pivot are linked through it and need no comparison.
4. A shell is divided again by pivots of its own until it is small enough to
   compare all of it at once.

A region of up to ``BLOCK`` nodes is joined by one task, after small bit tables
have ruled out the nodes that only share a passage.  Larger ones are divided
into shells across tasks first, and shells that are still too large are dealt
into blocks that meet pair by pair.  No link is lost, and only links that join
groups are written, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.llm.components import components, settle
from mindlake.llm.sieve import sift
from mindlake.sources.tables import read_table

BLOCK = 2048
#: Sets that are compared at once.
LEAF = 128
#: Sizes of the tables of common runs, in bits, and of words.
MARKS, WORDS = 1 << 22, 1 << 16
#: Runs in so many texts of a slice of so many bytes, and in so many texts overall, are common.
LOCALLY, TOGETHER, OVERALL = 3, 1 << 20, 24
#: A run in more texts than this is crowded: nodes that share a part of such runs only are counted before they meet.
CROWD = 100_000


class Rule(NamedTuple):
    """When documents link: at least ``percent`` of their runs of ``size`` words are shared."""

    size: int = 5
    percent: int = 80

    def links(self, shared, a, b):
        """Whether sets of ``a`` and ``b`` runs link if they share so many."""
        return 100 * shared >= self.percent * (a + b - shared)

    def differ(self, a: int, b: int) -> int:
        """In how many runs linked sets of ``a`` and ``b`` runs may differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def classes(self, largest: int) -> list[int]:
        """The largest size of each class of sizes; linked sets are in the same class or in neighbouring ones."""
        tops = [1]
        while tops[-1] < largest:
            tops.append(max(tops[-1] + 1, self.reach(self.reach(tops[-1]))))
        return tops

    def reach(self, size: int) -> int:
        """The largest set that one of ``size`` runs may link with."""
        return 100 * size // self.percent

    @property
    def width(self) -> float:
        """The largest distance of a link, with room for rounding."""
        return 1 - self.percent / 100 + 1e-9


def shingle_sets(part: words.Slice, size: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The slice's word hashes, and for each text its sorted distinct n-gram hashes and where these first start.

    A text of fewer words is one n-gram, and one without words has none.
    """
    found = words.split(part)
    values = words.hashes(part, found, fold_case=True)
    grams = words.runs(values, size)
    sets, starts = [], []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= size:
            own, first = np.unique(grams[a:b - size + 1], return_index=True)
        else:
            own, first = words.runs(values[a:b], b - a) ^ np.uint64(b - a) if b > a else values[:0], np.zeros(min(1, b - a), int)
        sets.append(own)
        starts.append(first + a)
    return values, sets, starts


class Rarity(NamedTuple):
    """How common runs are, in tables of fixed size.

    It only orders the parts of a set.  Any order gives the same links; this one
    keeps phrases and passages that many documents share from making regions.
    """

    passages: np.ndarray   # bits: runs that many texts share, by hash
    crowded: np.ndarray    # bits: those of them that are crowded
    words: np.ndarray      # how often words occur, in eighths of powers of two, by hash
    rarest: int            # above the level of any run

    def levels(self, values: np.ndarray, size: int) -> np.ndarray:
        """How common the words of each run of a slice are, by its first word."""
        single = np.append(self.words[(values & np.uint64(WORDS - 1)).astype(np.int64)], np.zeros(size, np.int32))
        return sum(single[k:k + len(values)] for k in range(size))

    def weights(self, levels: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How rare each run of a set is, 0 for shared passages, and which runs are crowded."""
        place = (grams & np.uint64(MARKS - 1)).astype(np.int64)
        shared, crowded = (table[place >> 3] >> (place & 7).astype(np.uint8) & 1 for table in (self.passages, self.crowded))
        return np.where(shared, 0, np.maximum(1, self.rarest - levels)), crowded


def rarity(texts: DataFrame, size: int) -> Rarity:
    """Count words, and runs that several texts of a slice share, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS, np.int64)
        for batch in batches:
            for part in words.slices(batch.column("text"), TOGETHER):
                values, sets, _ = shingle_sets(part, size)
                total += np.bincount((values & np.uint64(WORDS - 1)).astype(np.int64), minlength=WORDS)
                grams, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= LOCALLY
                marks = (grams[often] % np.uint64(MARKS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(counts[often])], ["mark", "n"])
        # Words have negative marks.
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-WORDS, 0, dtype=np.int32)), pa.array(total)], ["mark", "n"])

    counted = texts.select("text").mapInArrow(count, "mark int, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= F.when(F.col("mark") < 0, 1).otherwise(OVERALL)).toArrow()
    marks, n = rows["mark"].to_numpy(), rows["n"].to_numpy()
    passages, crowded, frequent = np.zeros(MARKS, bool), np.zeros(MARKS, bool), np.zeros(WORDS, np.int32)
    passages[marks[marks >= 0]] = True
    crowded[marks[(marks >= 0) & (n > CROWD)]] = True
    frequent[marks[marks < 0] + WORDS] = np.log2(n[marks < 0]) * 8
    return Rarity(np.packbits(passages, bitorder="little"), np.packbits(crowded, bitorder="little"), frequent,
                  size * int(frequent.max()) + 1)


def parts(grams: np.ndarray, weights: np.ndarray, crowded: np.ndarray, rule: Rule) -> tuple[np.ndarray, int]:
    """Hashes of a set's rarest parts, of which any two linked sets share one.

    Those of crowded runs only come last; the second value tells how many others there are.
    ``grams`` are in order, so a part is a range of them.  A set is divided as its own class
    of sizes is, and also as the next one is if it may link with a set there.
    """
    n = len(grams)
    if not n:
        return grams, 0
    tops = rule.classes(rule.reach(n))
    own = next(k for k, top in enumerate(tops) if top >= n)
    sums = [np.concatenate([np.zeros(1, x.dtype), np.cumsum(x)]) for x in (grams, weights, crowded.astype(np.int64))]
    found, full = [], []
    for top in tops[own:]:
        differ = rule.differ(top, top)
        spare = (differ + 7) // 8
        number = np.arange(differ + 1 + spare, dtype=np.uint64)
        at = np.append(np.searchsorted(grams, number * np.uint64(((1 << 64) - 1) // len(number))), n)
        content, weight, many = (np.diff(x[at]) for x in sums)
        busy = (many > 0) & (many == np.diff(at))
        order = np.lexsort((-weight, busy))[:differ + 1]   # ties by number
        found.append(words.mix(words.mix(content + number) + np.uint64(top) * number + np.uint64(top))[order])
        full.append(busy[order])
    found, full = np.concatenate(found), np.concatenate(full)
    return found[np.argsort(full, kind="stable")], int((~full).sum())


def set_hash(grams: np.ndarray) -> np.int64:
    """A hash of a set of n-grams: a sum of well-mixed values does not depend on order."""
    return words.signed(words.mix(words.mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)))[0]


def bit_table(grams: np.ndarray) -> np.ndarray:
    """Which low bits of hashes occur in a set, in a table of two to four bits for each n-gram."""
    bits = 1 << max(6, (2 * len(grams) - 1).bit_length())
    table = np.zeros(bits, bool)
    table[(grams & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(table, bitorder="little")


def fold(tables: np.ndarray, size: int) -> np.ndarray:
    """Bit tables (rows of numbers) as they would be at ``size`` numbers."""
    while tables.shape[1] > size:
        half = tables.shape[1] // 2
        tables = tables[:, :half] | tables[:, half:]
    return tables


def may_link(sizes: np.ndarray, tables: list[np.ndarray], rule: Rule) -> np.ndarray:
    """Whether each set may link with another, as far as bit tables tell; never false for one that does.

    A bit that only one of two sets has proves an n-gram that the other lacks.
    """
    tables = [table.view(np.uint64) for table in tables]
    lengths = np.array([len(table) for table in tables])
    out = np.zeros(len(sizes), bool)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for other in (length, length // 2):   # sets of similar size have tables of at most twice the length
            rest = np.flatnonzero(lengths == other)
            if not len(rest):
                continue
            a, b = fold(np.stack([tables[k] for k in own]), other), np.stack([tables[k] for k in rest])
            for k, table in zip(own, a):
                shared = np.minimum(sizes[k] - np.bitwise_count(table & ~b).sum(1, dtype=np.int64),
                                    sizes[rest] - np.bitwise_count(b & ~table).sum(1, dtype=np.int64))
                found = rule.links(shared, sizes[k], sizes[rest]) & (rest != k)
                out[k] |= found.any()
                out[rest[found]] = True
    return out


def profile(text: Column, common: Rarity, rule: Rule) -> Column:
    """Of each text: its number of n-grams, a hash of the set, its bit table, and its rare ``parts``.

    The first ``free`` of them are not crowded.
    """
    @F.arrow_udf("n_shingles long, node long, bits binary, rare array<long>, free int")
    def profiled(column: pa.Array) -> pa.Array:
        sizes, nodes, tables, rare, free = [], [], [], [], []
        for part in words.slices(column):
            values, sets, starts = shingle_sets(part, rule.size)
            levels = common.levels(values, rule.size)
            for grams, first in zip(sets, starts):
                n = len(grams)
                sizes.append(n)
                nodes.append(set_hash(grams))
                tables.append(bit_table(grams).tobytes())
                marks, n_free = parts(grams, *common.weights(levels[first], grams), rule)
                rare.append(words.signed(marks))
                free.append(n_free)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(tables, pa.binary()),
             pa.array(rare, pa.list_(pa.int64())), pa.array(free, pa.int32())],
            ["n_shingles", "node", "bits", "rare", "free"])

    return profiled(text)


def packed_set(text: Column, size: int) -> Column:
    """The n-gram hashes of each text as bytes, with the hash of the set."""
    @F.arrow_udf("node long, grams binary")
    def packed(column: pa.Array) -> pa.Array:
        sets = [grams for part in words.slices(column) for grams in shingle_sets(part, size)[1]]
        return pa.StructArray.from_arrays([pa.array(map(set_hash, sets), pa.int64()),
                                           pa.array((grams.tobytes() for grams in sets), pa.binary())], ["node", "grams"])

    return packed(text)


def distance(own: Column, pivot: Column, rule: Rule) -> Column:
    """The Jaccard distance of two packed sets; -1 if they link."""
    @F.arrow_udf("double")
    def measured(own: pa.Array, pivot: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(own, pivot):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(a) + len(b) - len(np.union1d(a, b))
            out.append(-1.0 if rule.links(shared, len(a), len(b)) else 1 - shared / (len(a) + len(b) - shared))
        return pa.array(out, pa.float64())

    return measured(own, pivot)


def compare(sets: list[np.ndarray], rule: Rule) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among ``sets``, by comparing all of them in one matrix product."""
    sizes = np.array([len(grams) for grams in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    used = counts[codes] > 1
    places = np.cumsum(counts > 1) - 1
    owner, codes = owner[used], places[codes[used]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    width = 2048
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        chunk = np.zeros((len(sets), width), np.float32)
        chunk[owner[a:b], codes[a:b] - low] = 1
        shared += chunk @ chunk.T
    return spanning(rule.links(shared.astype(np.int64), sizes[:, None], sizes[None, :]))


def spanning(links: np.ndarray) -> list[tuple[int, int]]:
    """A link from each row to the first of its connected group."""
    label = np.arange(len(links))
    links = links | np.eye(len(links), dtype=bool)
    while True:
        least = np.where(links, label[None, :], len(links)).min(1)
        least = least[least]
        if (least == label).all():
            return [(int(k), int(first)) for k, first in enumerate(label) if first != k]
        label = least


def join_region(sets: list[np.ndarray], rule: Rule) -> list[tuple[int, int]]:
    """Links that connect whatever is linked in a region, by dividing it at pivots."""
    found, waiting = [], [np.arange(len(sets))]
    while waiting:
        members = waiting.pop()
        if len(members) > LEAF:
            pivot = sets[members[0]]
            # All members' runs in one array, so that one search finds what each shares with the pivot.
            ends = np.cumsum([0] + [len(sets[k]) for k in members])
            inside = np.isin(np.concatenate([sets[k] for k in members]), pivot)
            shared = np.diff(np.concatenate([[0], np.cumsum(inside)])[ends])
            sizes = np.diff(ends)
            away = 1 - shared / (sizes + len(pivot) - shared)
            near = rule.links(shared, sizes, len(pivot))
            found += [(int(k), int(members[0])) for k in members[near] if k != members[0]]
            shell = np.where(near, 0, np.maximum(1, away // rule.width)).astype(int)
            parts = [members[(shell == s) | (shell == s - 1)] for s in np.unique(shell[~near])]
            if sum(len(p) ** 2 for p in parts) < 0.7 * len(members) ** 2:
                waiting += parts
                continue
        found += [(int(members[a]), int(members[b])) for a, b in compare([sets[k] for k in members], rule)]
    return found


def meetings(nodes: DataFrame, crowded: bool) -> DataFrame:
    """The regions of each node: ``doc_id`` and the ``pivot`` of every rare part that several nodes share."""
    def marks(some: Column) -> DataFrame:
        return nodes.select("doc_id", F.explode(some).alias("part"))

    same = Window.partitionBy("part")
    met = marks(F.slice("rare", 1, F.col("free"))).select(
        "doc_id", F.min("doc_id").over(same).alias("pivot"), F.count("*").over(same).alias("nodes"))
    found = met.where("nodes > 1").select("doc_id", "pivot")
    if not crowded:
        return found
    # Of a crowded part only counts meet, each with its smallest document; the join back may be split.
    rest = marks(F.slice("rare", F.col("free") + 1, F.size("rare")))
    pivots = rest.groupBy("part").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("nodes")).where("nodes > 1")
    return found.union(rest.join(pivots, "part").select("doc_id", "pivot"))


def distinct_sets(profiles: DataFrame) -> DataFrame:
    """``doc_id``, ``rare`` and ``free`` of one document for each node, the smallest.

    Most nodes have one document only, whose long array stays in place.
    """
    several = profiles.groupBy("node").count().where("count > 1").select("node")
    repeated, single = sift(profiles, F.col("node"), several)
    smallest = repeated.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("rare").alias("rare"), F.first("free").alias("free"))
    return single.select("doc_id", "rare", "free").union(smallest.select("doc_id", "rare", "free"))


def links(docs: DataFrame, profiles: DataFrame, rule: Rule, crowded: bool) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect exactly what similar documents connect.

    ``crowded`` tells whether any run is.
    """
    def join_shell(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in table["grams"]]
        found = np.array(join_region(sets, rule), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    def plausible(table: pa.Table) -> pa.Table:
        tables = [np.frombuffer(value.as_buffer(), np.uint8) for value in table["bits"]]
        return table.select(["doc_id", "pivot"]).filter(pa.array(may_link(table["n_shingles"].to_numpy(), tables, rule)))

    regions = settle(meetings(distinct_sets(profiles.where("n_shingles > 0")), crowded).distinct())

    sizes = regions.groupBy("pivot").agg(F.count("*").alias("n"))
    whole = F.lit(0).cast("long")
    small = regions.join(sizes.where(F.col("n") <= BLOCK), "pivot").join(
        profiles.where("n_shingles > 0").select("doc_id", "n_shingles", "bits"), "doc_id")
    joined = small.select("doc_id", "pivot", "n_shingles", "bits").groupBy("pivot").applyInArrow(
        plausible, "doc_id long, pivot long").distinct().select(
        "doc_id", "pivot", F.lit(0).alias("shell"), whole.alias("i"), whole.alias("j"))
    large = regions.join(sizes.where(F.col("n") > BLOCK), "pivot").select("doc_id", "pivot")
    near = None
    if not large.isEmpty():
        away = settle(distances(docs, large, rule))
        near = away.where("away < 0").select(F.col("node").alias("a"), F.col("pivot_node").alias("b"))
        joined = joined.union(shells(away, rule))
    within = with_sets(docs, joined, rule).groupBy("pivot", "shell", "i", "j").applyInArrow(join_shell, "a long, b long")
    return within if near is None else within.union(near)


def with_sets(docs: DataFrame, places: DataFrame, rule: Rule) -> DataFrame:
    """Rows of ``places``, each with the n-grams of its document: one for each row of ``docs`` with that doc_id.

    A document's places are gathered first, so its text is moved and read once; texts without a place are not moved.
    """
    columns = [c for c in places.columns if c != "doc_id"]
    gathered = settle(places.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("places")))
    # A filter on the sets instead would make Spark read each text twice, in two workers at once.
    worded = docs.select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    placed, _ = sift(worded, F.col("doc_id"), gathered.select("doc_id"))
    sets = placed.join(gathered, "doc_id").select(
        "doc_id", "places", packed_set(F.col("text"), rule.size).alias("set"))
    return sets.select("doc_id", F.explode("places").alias("place"), "set").select(
        "doc_id", "place.*", "set.*")


def distances(docs: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """How far each member of a region is from the region's pivot."""
    sets = with_sets(docs, members, rule)
    pivots = sets.where("doc_id = pivot").groupBy("pivot").agg(
        F.min(F.struct(F.col("node").alias("pivot_node"), F.col("grams").alias("pivot_grams"))).alias("p"))
    return sets.join(pivots, "pivot").select(
        "doc_id", "node", "pivot", "p.pivot_node", distance(F.col("grams"), F.col("p.pivot_grams"), rule).alias("away"))


def shells(away: DataFrame, rule: Rule) -> DataFrame:
    """Nodes by shell around their pivot, dealt into pairs of blocks ``i`` and ``j``.

    A node is in its own shell and visits the next one out, if that has nodes of its own.
    """
    shell = F.when(F.col("away") < 0, 0).otherwise(F.greatest(F.lit(1), F.floor(F.col("away") / rule.width))).cast("int")
    homes = away.select("doc_id", "pivot", shell.alias("shell")).distinct()
    outer = homes.where("shell > 0")
    members = outer.union(homes.select("doc_id", "pivot", (F.col("shell") + 1).alias("shell")).join(
        outer.select("pivot", "shell").distinct(), ["pivot", "shell"], "left_semi").select("doc_id", "pivot", "shell"))
    blocks = members.groupBy("pivot", "shell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (members.join(blocks, ["pivot", "shell"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return dealt.select("doc_id", "pivot", "shell", F.least("block", "other").alias("i"),
                        F.greatest("block", "other").alias("j"))


def identified(rows: DataFrame, text_hash: str) -> DataFrame:
    """``rows`` with the hash of the text as doc_id where that is null; of these, one row for each text."""
    unnamed = rows.where("doc_id is null").withColumn("doc_id", F.expr(text_hash)).dropDuplicates(["doc_id"])
    return rows.where("doc_id is not null").union(unnamed)


def similar_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): a ``fingerprint`` of its text, n_shingles, ``group`` and ``component_id``.

    That is the smallest doc_id reachable by links, its own included; ``group`` is
    the same for linked texts only, also where doc_ids are null or repeated.  A text
    without words, or null, links with nothing.  Rows of the same doc_id are
    compared like any others; a null doc_id is never another row's component
    unless its group has no other.
    """
    texts = docs.select("doc_id", "text")
    common = rarity(texts, rule.size)
    found = texts.select("doc_id", F.xxhash64("text").alias("fingerprint"), profile(F.col("text"), common, rule).alias("p"))
    profiles = settle(found.select("doc_id", "fingerprint", "p.*"))
    linked = links(identified(texts, "xxhash64(text)"), identified(profiles, "fingerprint"), rule,
                   bool(common.crowded.any()))
    groups = components(linked, "a", "b")
    placed = profiles.select("doc_id", "fingerprint", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    smallest = placed.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    together = placed.where("n_shingles > 0").join(smallest, "group")
    alone = placed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return together.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", "fingerprint", "n_shingles", "group", "component_id")


def one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest doc_id.

    Rows that are equal in doc_id and text count as one; texts without words stay.
    Only texts that may have another in their group are moved.
    """
    own = F.xxhash64("doc_id", "fingerprint")
    groups = settle(similar_groups(docs, rule).select(
        "doc_id", "fingerprint", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(own).alias("group")))
    several = groups.groupBy("group").count().where("count > 1")
    together, alone = sift(docs, F.xxhash64("doc_id", F.xxhash64("text")),
                           groups.join(several, "group", "left_semi").select(own))
    first = F.min(F.struct("doc_id", "fingerprint")).alias("key")
    keys = groups.where("n_shingles > 0").groupBy("group").agg(first).select("key").union(
        groups.where("n_shingles = 0").select(F.struct("doc_id", "fingerprint")).distinct())
    # Structs are equal where both hold null.
    rows = together.select(F.struct("doc_id", F.xxhash64("text").alias("fingerprint")).alias("key"),
                           F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row")))
    kept = rows.join(keys, "key", "left_semi").withColumn("place", place).where("place = 1").select("row.*")
    return alone.union(kept)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word runs."""
    groups = similar_groups(read_table(spark, root, "documents"), Rule(4, 85))
    return groups.select("doc_id", "n_shingles", "component_id")
