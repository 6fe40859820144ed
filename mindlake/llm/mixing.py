"""Mixing document sources to target weights.

Sources differ in size from what a training mix wants of them.  Words are
summed per source, each source gets a target, and a document is emitted
``floor(rate)`` times plus one more time with probability ``rate - floor(rate)``,
where ``rate`` is its source's target over its size.

The draws are seeded by hashes, so a rerun takes the same documents.  They are
dealt systematically: a source's documents are put into bins of about
``BIN_DOCUMENTS`` by hash, ordered by size within a bin, and every 1/fraction-th
one is drawn from a random start.  Each document still has exactly that
probability, and the words taken stay close to the target even where a source
has few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mindlake.llm.components import settle
from mindlake.sources.tables import read_table

BIN_DOCUMENTS = 5_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """A target for each row of ``sizes`` (source, source_size).

    Sources by code point, null last, weigh ``weights`` in turn and share the
    total size.  No target exceeds ``max_repeats`` times its source's size; the
    excess is shared again by weight.  That fills all sources to one level per
    weight, except those that are full before: with sources ordered by the level
    at which they are full, one running sum finds the level.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(everything) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    full = F.lit(float(max_repeats)) * F.col("source_size")
    ranked = sizes.withColumn("weight", weight).withColumn("full", full)
    rising = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    reached = F.first(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level")), True).over(all_rows)
    return (ranked.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least("full", reached * F.col("weight")), F.col("full")))
            .select("source", "source_size", "n_keys", "target"))


def plan_mix(docs: DataFrame, weights: list[float], max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source; all may be null.  Returns one row for
    each different (doc_id, source, text): these with ``fingerprint`` for the
    text, ``n_rows`` equal rows, ``size``, ``source_size``, ``target`` and
    ``copies`` of each row.  An empty table gives an empty plan.
    """
    keys = ["doc_id", "source", "fingerprint", "size"]
    # Written once: the sizes need all texts, and the plan reads them three times.
    measured = settle(docs.select("doc_id", "source", F.xxhash64("text").alias("fingerprint"),
                                  word_count(F.col("text")).alias("size"))
                      .groupBy(*keys).agg(F.count("*").alias("n_rows")))
    sizes = measured.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                                           F.count("*").alias("n_keys"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source")
    rate = F.least(F.lit(float(max_repeats)),
                   F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id", "fingerprint")
    rated = (measured.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("rate", rate)
             .withColumn("draw", draw)
             .withColumn("bin", F.pmod(F.col("draw"), F.ceil(F.col("n_keys") / BIN_DOCUMENTS))))
    place = F.row_number().over(Window.partitionBy("source", "bin").orderBy("size", "draw", "doc_id"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "bin"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    part = F.col("rate") - F.floor("rate")
    drawn = F.floor(F.col("place") * part + start) - F.floor((F.col("place") - 1) * part + start)
    return (rated.withColumn("place", place)
            .withColumn("copies", (F.floor("rate") + drawn).cast("int"))
            .select(*keys, "n_rows", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: list[float], max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns they had."""
    plan = plan_mix(docs, weights, max_repeats, seed).where("copies > 0").select(
        F.struct("doc_id", "source", "fingerprint").alias("_key"), F.col("copies").alias("_copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.struct("doc_id", "source", F.xxhash64("text").alias("fingerprint")).alias("_own"))
    taken = rows.join(plan, F.col("_own").eqNullSafe(F.col("_key")))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each: sources weigh 5, 2, 1 in turn, at most threefold."""
    plan = plan_mix(read_table(spark, root, "documents"), [5, 2, 1])
    each = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return each.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
