"""Jobs that follow the live stream over time; they run real streaming queries over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mindlake.plans.intake import _utc_timestamp
from mindlake.plans.live import ONCE, post_stream, stream_lexicon
from mindlake.session import scratch_dir
from mindlake.sources.sinks import write_parquet
from mindlake.sources.tables import read_newest_version, read_table
from mindlake.streaming import activity
from mindlake.streaming.posts import publish_totals


def mention_bursts(spark: SparkSession, root: str, gap_hours: int = 6) -> DataFrame:
    """Bursts of posts about each disorder, with their first and last mention and their size."""
    work = scratch_dir(spark, "bursts")
    bursts = activity.mention_sessions(post_stream(spark, root), stream_lexicon(spark, root), gap_hours * 3600)
    publish_totals(bursts, f"{work}/totals", f"{work}/checkpoint", trigger=ONCE, files=None).awaitTermination()
    return read_newest_version(spark, f"{work}/totals", "disorder string, started timestamp, ended timestamp, mentions long")


def redelivery_gaps(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Time between neighbouring deliveries of the same post, to decide how long counting must remember posts."""
    work = scratch_dir(spark, "gaps")
    activity.store_gaps(post_stream(spark, root), horizon_hours * 3600, work, f"{work}/checkpoint", ONCE).awaitTermination()
    return spark.read.schema(activity.GAPS).parquet(f"{work}/gaps/version=*")


def active_authors_30_days(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """About how many distinct authors posted in the 30 days up to each day.

    Posts are read once, for one stored sketch a day; any other range of days is answered from these.
    """
    path = f"{scratch_dir(spark, 'authors')}/sketches"
    posts = read_table(spark, root, "post_stream").select(_utc_timestamp("received_at"), "author")
    write_parquet(activity.daily_author_sketches(posts), path)
    return activity.active_authors(spark.read.parquet(path), days)
