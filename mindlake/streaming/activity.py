"""How the live stream behaves over time: bursts of mentions, repeated deliveries and active authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mindlake.functions.lexicon import Lexicon
from mindlake.sources.tables import read_newest_version
from mindlake.streaming.posts import REFRESH_INTERVAL, arrival_day, tag_mentions

LAST_DELIVERIES = "post_id string, received_at timestamp, msg_offset long"
GAPS = "post_id string, msg_offset long, previous_offset long, gap_seconds double"
#: Logarithm of the number of registers of a day's sketch: 16,384 of them err by 0.8 percent.
SKETCH_BITS = 14


def mention_sessions(posts: DataFrame, lexicon: Lexicon, gap_seconds: int) -> DataFrame:
    """Bursts of mentions of each disorder: ``disorder, started, ended, mentions``.

    Mentions at most the gap apart, by posting time in whole seconds, belong together.
    Without a watermark no mention is too late: it can join two bursts that were apart.
    """
    timed = posts.withColumn("at", F.timestamp_seconds(F.floor("created_utc")))
    tagged = tag_mentions(timed, lexicon, keep=("at",))
    # Half a second more, so that a distance of exactly the gap is within it.
    burst = F.session_window("at", f"{gap_seconds * 1000 + 500} milliseconds")
    return tagged.groupBy("disorder", burst).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("mentions")).select(
        "disorder", "started", "ended", "mentions")


def store_gaps(posts: DataFrame, horizon_seconds: int, out_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Store the time between neighbouring deliveries of a post under ``gaps``, up to the horizon.

    Each micro-batch meets the last delivery of every post within the horizon, kept
    under ``last``; older ones are forgotten.  Both tables get one version for each batch,
    made from earlier versions only, so a batch that is repeated after a failure
    writes the same rows again.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_newest_version(spark, f"{out_path}/last", LAST_DELIVERIES, before=batch_id)
        new = batch.select("post_id", "received_at", "msg_offset", F.lit(True).alias("new"))
        both = new.unionByName(before.withColumn("new", F.lit(False)))
        in_order = Window.partitionBy("post_id").orderBy("received_at", "msg_offset")
        waited = (F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(in_order))) / 1e6
        gaps = both.select("post_id", "msg_offset", F.lag("msg_offset").over(in_order).alias("previous_offset"),
                           waited.alias("gap_seconds"), "new").where("new").where(F.col("gap_seconds") <= horizon_seconds)
        gaps.drop("new").write.mode("overwrite").parquet(f"{out_path}/gaps/version={batch_id}")
        newest = both.agg(F.max("received_at")).first()[0]
        last = both.groupBy("post_id").agg(F.max(F.struct("received_at", "msg_offset")).alias("d")).select("post_id", "d.*")
        kept = last.where(F.unix_micros("received_at") >= F.unix_micros(F.lit(newest)) - horizon_seconds * 1_000_000)
        kept.write.mode("overwrite").parquet(f"{out_path}/last/version={batch_id}")

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return writer.trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start()


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """One row for each day of arrival with a sketch of its distinct known authors; sketches of days can be combined."""
    known = F.when(F.col("author") != "None", F.col("author"))
    return posts.groupBy(arrival_day()).agg(F.hll_sketch_agg(known, SKETCH_BITS).alias("authors"))


def active_authors(sketches: DataFrame, days: int) -> DataFrame:
    """For each day of ``sketches``, about how many distinct authors there were in the ``days`` up to it."""
    ahead = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    within = sketches.select(ahead, "authors").join(sketches.select("day"), "day", "left_semi")
    return within.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors"))
