"""The fact in force at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events and facts of one key are read in order in stretches of this many seconds, so a frequent key is split.
STRETCH = 30 * 86_400


def latest_before(events: DataFrame, facts: DataFrame, key: str, at: str, tie: str, stretch: int = STRETCH) -> DataFrame:
    """``events`` with ``fact``: the row of ``facts`` of the same key that is the latest at or before the event.

    Both have ``key`` and the timestamp ``at``; of facts at the same time the one with the
    smallest ``tie`` is in force.  ``fact`` is null if there is none, as for a null key.
    Events and facts meet in one sorted pass and never as pairs.  Each stretch of
    time also takes the last fact of the stretches before it.
    """
    micros = F.unix_micros(at)
    part = F.floor(micros / (stretch * 1_000_000)).alias("_part")
    fact, event = F.struct(*facts.columns), F.struct(*events.columns)
    known = facts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), part, micros.alias("_at"), F.col(tie).cast("string").alias("_tie"), fact.alias("fact"))
    asked = events.select(F.col(key).alias("_key"), part, micros.alias("_at"), event.alias("_event"))

    last = known.groupBy("_key", "_part").agg(F.min_by("fact", F.struct(-F.col("_at"), "_tie")).alias("_last"))
    stretches = last.unionByName(asked.select("_key", "_part").distinct(), allowMissingColumns=True).groupBy("_key", "_part").agg(
        F.first("_last", ignorenulls=True).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(F.col("_key").alias("_of"), F.col("_part").alias("_in"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    # At the same time facts come before events, and the one with the smallest tie comes last.
    both = known.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    in_order = Window.partitionBy("_key", "_part").orderBy("_at", "_asks", F.col("_tie").desc()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("fact", F.last("fact", ignorenulls=True).over(in_order)).where("_asks = 1")
    return met.join(carried, (F.col("_key") == F.col("_of")) & (F.col("_part") == F.col("_in")), "left").select(
        "_event.*", F.coalesce("fact", "_carried").alias("fact"))
