"""Live-post jobs over the ``post_stream`` table.

The streaming functions run real Structured Streaming queries over the
landed post table (each new file is new input), with their checkpoints and
sinks in a fresh folder under the session's checkpoint root.  They process
everything available, then return the sink's contents; ``start_*`` functions
start the same queries to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mindlake.functions.lexicon import Lexicon, load_preset
from mindlake.session import scratch_dir
from mindlake.sources.tables import is_file, path_exists, read_newest_version, read_table, table_path
from mindlake.streaming import posts as live

ONCE = {"availableNow": True}
MENTION_TOTALS = "disorder string, count long"


def stream_lexicon(spark: SparkSession, root: str) -> Lexicon:
    return load_preset(spark, table_path(root, "term_map"), "stream")


def post_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed post table as a stream source.

    A table stored as a single file is addressed through a one-file glob,
    since a file stream source watches folders or globs.
    """
    path = table_path(root, "post_stream")
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return live.table_stream(spark, path)


def _run_totals(spark: SparkSession, counts: DataFrame, purpose: str, schema: str,
                files: int | None = 1) -> DataFrame:
    work = scratch_dir(spark, purpose)
    query = live.publish_totals(counts, f"{work}/totals", f"{work}/checkpoint", trigger=ONCE, files=files)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_newest_version(spark, f"{work}/totals", schema)


def _read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)


def live_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time posts per canonical disorder, maintained by a checkpointed stream."""
    counts = live.count_mentions(post_stream(spark, root), stream_lexicon(spark, root))
    return _run_totals(spark, counts, "live-mentions", MENTION_TOTALS)


def start_live_mention_counts(spark: SparkSession, root: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Run the live counter continuously, with new totals every 5 seconds (read by ``current_mention_counts``)."""
    counts = live.count_mentions(post_stream(spark, root), stream_lexicon(spark, root))
    return live.publish_totals(counts, out_path, checkpoint, name="live_mention_counts")


def current_mention_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete totals of a running live counter that publishes to ``out_path``."""
    return read_newest_version(spark, out_path, MENTION_TOTALS)


def batch_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same totals recounted over the whole post table in one batch."""
    return live.count_mentions(read_table(spark, root, "post_stream"), stream_lexicon(spark, root))


def tag_canonical_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names mentioned by each delivered post."""
    return live.tag_mentions(read_table(spark, root, "post_stream"), stream_lexicon(spark, root))


def rank_live_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Live totals ordered from most to least mentioned."""
    return live.rank_counts(live_mention_counts(spark, root))


def distinct_post_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live counts where only the first delivery of each post id counts."""
    work = scratch_dir(spark, "distinct-mentions")
    query = live.first_delivery_totals(post_stream(spark, root), stream_lexicon(spark, root),
                                       f"{work}/totals", f"{work}/checkpoint", trigger=ONCE)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_newest_version(spark, f"{work}/totals", live.FIRST_DELIVERY_SCHEMA)


def hourly_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per posting hour, maintained by a stream that keeps late posts."""
    counts = live.hourly_counts(post_stream(spark, root), stream_lexicon(spark, root))
    return _run_totals(spark, counts, "hourly-mentions", "hour timestamp, disorder string, count long",
                       files=None)


def daily_arrival_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per day of arrival, maintained by a stream, to monitor its volume."""
    counts = live.daily_arrival_counts(post_stream(spark, root), stream_lexicon(spark, root))
    return _run_totals(spark, counts, "daily-mentions", "day date, disorder string, count long", files=None)


def late_post_share(spark: SparkSession, root: str, delay_seconds: int = 7200) -> DataFrame:
    """Share of each day's deliveries that a watermark delay of ``delay_seconds`` would call late."""
    shares = live.late_share(post_stream(spark, root), delay_seconds)
    return _run_totals(spark, shares, "late-posts", "day date, posts long, late_posts long, late_share double",
                       files=None)


def store_topic_messages(raw: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Store the well-formed messages of a topic stream under ``posts``, the others, raw, under ``malformed``.

    Each table has its own query and checkpoint; the file sink's log keeps every
    message from being stored twice or lost after a restart.
    """
    tables = {"posts": live.decode_messages(raw), "malformed": live.malformed_messages(raw)}
    return [live.append_to_files(rows, f"{out_path}/{name}", f"{checkpoint}/{name}", fmt="parquet", trigger=trigger)
            for name, rows in tables.items()]


def windowed_mention_counts_with_watermark(spark: SparkSession, root: str, lateness: str = "2 hours") -> DataFrame:
    """Final per-hour counts; posts that arrive more than ``lateness`` after their hour do not count."""
    work = scratch_dir(spark, "windowed-mentions")
    counts = live.windowed_counts(post_stream(spark, root), stream_lexicon(spark, root), lateness)
    query = live.append_to_files(counts, f"{work}/windows", f"{work}/checkpoint", fmt="parquet", trigger=ONCE)
    query.awaitTermination()
    schema = "window_start timestamp, window_end timestamp, disorder string, count long"
    return _read_or_empty(spark, f"{work}/windows", schema, "parquet")


def archive_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery stored once as a JSON record by its own checkpointed query."""
    return _read_or_empty(spark, _store_archive(spark, root, scratch_dir(spark, "post-archive")), live.ARCHIVE_SCHEMA, "json")


def _store_archive(spark: SparkSession, root: str, work: str) -> str:
    """Archive all deliveries under ``work``; the archive's folder."""
    records = live.archive_records(post_stream(spark, root))
    live.append_to_files(records, f"{work}/archive", f"{work}/checkpoint", fmt="json", trigger=ONCE).awaitTermination()
    return f"{work}/archive"


def compact_post_archive(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct posts of each posting day, from the archive merged into few files per day.

    Deliveries without a posting time share a null day.
    """
    work = scratch_dir(spark, "post-archive")
    archive = _store_archive(spark, root, work)
    live.merge_archive(spark, archive, f"{work}/days", f"{work}/merge").awaitTermination()
    merged = _read_or_empty(spark, f"{work}/days", f"{live.ARCHIVE_SCHEMA}, day date", "parquet")
    return merged.groupBy("day").agg(F.count("*").alias("records"), F.countDistinct("post_id").alias("posts"))


def publish_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each post as the JSON message value published to the post topic."""
    return live.message_values(read_table(spark, root, "post_stream"))


def start_publish_posts(spark: SparkSession, root: str, checkpoint: str, bootstrap: str | None = None,
                        topic: str | None = None, path: str | None = None) -> StreamingQuery:
    """Stream post messages to the topic sink (or a stand-in folder) with a checkpoint."""
    return live.publish_to_topic(live.message_values(post_stream(spark, root)), checkpoint,
                                 bootstrap=bootstrap, topic=topic, path=path)


def mention_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries mentioning each pair of canonical disorders."""
    return live.cooccurrence(read_table(spark, root, "post_stream"), stream_lexicon(spark, root))


def approx_distinct_authors_per_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct known authors mentioning each canonical disorder."""
    return live.distinct_authors(read_table(spark, root, "post_stream"), stream_lexicon(spark, root))


# The same result stated in SQL (DuckDB, tables registered as views by name) for the mention
# queries: a canonical name is mentioned when any of its stream-preset variants
# is a substring of the lower-cased title and body joined by a space.
def _mention_tags_sql(source: str) -> str:
    return f"""
WITH variants AS (SELECT canonical, variant FROM term_map WHERE preset = 'stream'),
texts AS (
    SELECT msg_offset, post_id, lower(coalesce(title, '') || ' ' || coalesce(selftext, '')) AS text
    FROM {source}
)
SELECT DISTINCT t.msg_offset, t.post_id, v.canonical AS disorder
FROM texts t JOIN variants v ON contains(t.text, v.variant)
"""


MENTION_TAGS_SQL = _mention_tags_sql("post_stream")

MENTION_COUNTS_SQL = f"""
SELECT disorder, count(*) AS count FROM ({MENTION_TAGS_SQL}) GROUP BY disorder
"""

RANKED_MENTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, disorder) AS INTEGER) AS rank, disorder, count
FROM ({MENTION_COUNTS_SQL})
"""

_FIRST_DELIVERIES = """(
    SELECT * FROM post_stream
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY msg_offset) = 1
)"""

DISTINCT_POST_MENTIONS_SQL = f"""
SELECT disorder, count(*) AS posts FROM ({_mention_tags_sql(_FIRST_DELIVERIES)}) GROUP BY disorder
"""

HOURLY_MENTIONS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(CAST(p.created_utc * 1000000 AS BIGINT))) AS hour,
       m.disorder, count(*) AS count
FROM ({MENTION_TAGS_SQL}) m JOIN post_stream p ON p.msg_offset = m.msg_offset
GROUP BY 1, 2
"""

MENTION_PAIRS_SQL = f"""
WITH tags AS ({MENTION_TAGS_SQL})
SELECT a.disorder AS disorder_a, b.disorder AS disorder_b, count(*) AS posts
FROM tags a JOIN tags b ON a.msg_offset = b.msg_offset AND a.disorder < b.disorder
GROUP BY 1, 2
"""


def community_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries mentioning each canonical disorder per forum community.

    The community is the path segment after ``/r/`` in the post URL (``""``
    when the URL has none); matching is as in the live counts.
    """
    posts = read_table(spark, root, "post_stream").withColumn(
        "community", F.regexp_extract("url", r"/r/([^/]+)", 1))
    tagged = live.tag_mentions(posts, stream_lexicon(spark, root), keep=("community",))
    return tagged.groupBy("community", "disorder").agg(F.count(F.lit(1)).alias("count"))
