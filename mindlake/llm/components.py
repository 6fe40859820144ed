"""Connected groups of a graph whose links are rows, and tables that cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mindlake.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and read it from the shared checkpoint folder from then on.

    The copy survives lost executors, and what follows does not repeat the work.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach: rows of ``node`` and ``component``.

    ``links`` holds undirected links between the longs ``a`` and ``b``.  Each
    round points every node's neighbours at the smallest node around it, first
    the larger and then the smaller ones, until only stars are left; the rounds
    grow with the logarithm of a group's diameter.  Grouped minima combine
    before the shuffle, and no group's links meet in one place.
    """
    ordered = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    ordered = settle(ordered)
    state = None
    while True:
        both = ordered.union(ordered.select("v", "u"))
        around = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(around, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ordered = settle(below.select("u", F.col("m").alias("v")).union(small).distinct())
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = ordered.select(F.col("v").alias("node")).distinct()
    return ordered.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        tops.select("node", F.col("node").alias("component")))
