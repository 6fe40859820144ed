"""The prefix tree of conversations: which openings they share, and what storing these once would save.

A node is a distinct sequence of first turns.  A running pair of hashes over a
conversation's turns names the nodes that it passes, so equal openings meet in a
grouped count that combines before the shuffle.

Totals over subtrees are rolled up in bands of ``BAND`` depths.  Within a band a
node adds what it holds to each of its ancestors there, at most ``BAND`` rows.
The top nodes of the bands make up a tree of their own, as many times lower; its
totals are found the same way and then passed to the band above.  Rounds grow
with the logarithm of the depth, and no row is copied more than ``BAND`` times.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mindlake.llm.components import settle

BAND = 16
#: Ids that differ by less are joined into one text before a digest reads them in order.
IDS = 4096
_TOTALS = ["n_leaves", "saved_tokens"]


def passed_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that each conversation passes: one at depth 0, and one for each of its turns.

    ``node`` stands for all turns up to ``depth``, ``n_bytes`` is the length of the
    last one's text, ``recent`` holds up to ``BAND`` nodes before it and itself,
    and ``is_last`` tells where the conversation ends.
    """
    nothing = F.lit(0).cast("long")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.lit(1).alias("start"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("start"), nothing.alias("turn"), F.lit("").alias("role"),
                                 nothing.alias("a"), nothing.alias("b"), nothing.alias("n_bytes"))
    in_order = Window.partitionBy("conv_id").orderBy("start", F.col("turn").asc_nulls_first(), "role", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Each turn is hashed with its place, so the exclusive or of all of them tells sequences apart.
    node = F.struct(F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("a"),
                    F.bit_xor(F.xxhash64("b", "depth", "a")).over(so_far).alias("b"))
    return (said.union(tops).where("conv_id is not null")
            .withColumn("depth", F.row_number().over(in_order) - 1)
            .withColumn("node", node)
            .select("conv_id", "depth", "n_bytes", "node",
                    F.collect_list("node").over(in_order.rowsBetween(-BAND, 0)).alias("recent"),
                    F.lead("depth").over(in_order).isNull().alias("is_last")))


def band_tops(passed: DataFrame) -> DataFrame:
    """Of the nodes that conversations pass, the top ones of each band, as nodes of a lower tree."""
    tops = passed.where(F.col("depth") % BAND == 0).select("conv_id", (F.col("depth") / BAND).cast("int").alias("depth"), "node")
    last = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, 0)
    return tops.withColumn("recent", F.collect_list("node").over(last))


def subtree_totals(tree: DataFrame, passed: DataFrame, deepest: int) -> DataFrame:
    """For each ``node`` of ``tree``, ``n_children`` and the sums of its other values over its subtree.

    ``tree`` has one row for each node of ``passed``, with its depth, recent nodes and values.
    """
    place = F.col("depth") % BAND + 1
    sent = tree.select(place.alias("place"), *_TOTALS, F.posexplode(F.slice("recent", -place, place)).alias("k", "node"))
    sent = sent.select("node", F.when(F.col("k") == F.col("place") - 2, 1).otherwise(0).alias("n_children"), *_TOTALS)
    if deepest >= BAND:
        held = tree.groupBy(F.element_at("recent", -place).alias("node")).agg(*[F.sum(v).alias(v) for v in _TOTALS])
        higher = settle(band_tops(passed))
        tops = higher.groupBy("node").agg(F.first("depth").alias("depth"), F.first("recent").alias("recent"))
        totals = subtree_totals(settle(tops.join(held, "node")), higher, deepest // BAND).drop("n_children")
        # A top node hands its finished totals to the whole band above it, where its parent comes last.
        above = tree.where((F.col("depth") > 0) & (F.col("depth") % BAND == 0)).select("node", F.slice("recent", 1, BAND).alias("above"))
        handed = totals.join(above, "node").select(*_TOTALS, F.posexplode("above").alias("k", "node"))
        sent = sent.union(handed.select("node", F.when(F.col("k") == BAND - 1, 1).otherwise(0), *_TOTALS))
    return sent.groupBy("node").agg(*[F.sum(v).alias(v) for v in ["n_children", *_TOTALS]])


def digests_of_ends(passed: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, ``ends_sha256``: a digest of their ids, ascending, joined by commas.

    Neighbouring ids are joined in parallel.  Each digest then reads these texts in
    order, one at a time, since it has to see all ids of its node.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == open_node:
                    state.update(b",")
                else:
                    if state:
                        done.append((*open_node, state.hexdigest()))
                    open_node, state = (a, b), sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(*open_node, state.hexdigest())])

    near = F.floor(F.col("conv_id") / IDS).alias("near")
    ids = F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>"))
    texts = passed.where("is_last").groupBy("node.a", "node.b", near).agg(ids.alias("ids"))
    found = texts.repartition("a", "b").sortWithinPartitions("a", "b", "near").select("a", "b", "ids").mapInArrow(
        digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      ["a", "b", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.  Turns
    are ordered by ``turn``, null first, and equal ones by role and a hash of
    their text.  A null role or text counts as empty, repeated rows are repeated
    turns, and rows without conv_id belong to no conversation.  ``conversations``
    may name conversations (conv_id) that have no turns.  Without any conversation
    there is no node.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin this way;
    ``depth``, ``parent_conv_id`` (null at depth 0) and ``n_children`` place the node,
    ``n_leaves`` counts the childless nodes of its subtree, and ``saved_tokens`` the
    bytes that storing each of its turns once would save.  ``ends_sha256`` is a
    digest of the conversations that end here.
    """
    passed = settle(passed_nodes(turns, conversations))
    every = F.count("*")
    tree = settle(passed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("recent").alias("recent"), every.alias("n_convs"),
        (F.count_if("is_last") == every).cast("long").alias("n_leaves"),
        ((every - 1) * F.first("n_bytes")).alias("saved_tokens")))
    deepest = tree.agg(F.max("depth")).first()[0] or 0
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = tree.select("node", "conv_id", "depth", "n_convs", F.get("recent", F.size("recent") - 2).alias("parent"))
    return (nodes.join(subtree_totals(tree, passed, deepest), "node").join(digests_of_ends(passed), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.col("n_children").cast("long").alias("n_children"), *_TOTALS,
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
