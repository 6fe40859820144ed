"""Live post stream: mention tagging, running counts, archive, publishing.

Batch and streaming share the same transforms: a post's text is its title
and body joined by a space (null as ``""``) and lower-cased, and a canonical
disorder is mentioned when any of its variants occurs as a substring.  Each
canonical name counts at most once per delivery; repeated deliveries count
again unless the de-duplicating variant is used.

Streaming queries keep their state in a checkpoint, so a restart neither
loses nor double-counts deliveries.  Counts are published as absolute totals
(complete output mode), which makes every publication idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from mindlake.functions.lexicon import Lexicon, mentioned_canonicals
from mindlake.sources.tables import complete_versions, delete_version, read_newest_version

# Fields of a post message on the topic.
POST_MESSAGE_SCHEMA = ("id string, title string, selftext string, created_utc double, "
                       "author string, url string")
# Rows of the decoded post table.
POST_TABLE_SCHEMA = ("msg_offset long, received_at timestamp, post_id string, title string, "
                     "selftext string, created_utc double, author string, url string")
POST_FIELDS = ("post_id", "title", "selftext", "created_utc", "author", "url")
REFRESH_INTERVAL = "5 seconds"
# Versions of the totals that a stream keeps, so that slow readers finish: a minute's worth.
VERSIONS_KEPT = 12
FIRST_DELIVERY_SCHEMA = "disorder string, posts long"


def post_text(title: str = "title", body: str = "selftext") -> F.Column:
    """Lower-cased title and body joined by one space; nulls read as ``""``."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                            F.coalesce(F.col(body), F.lit(""))))


def with_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``mentions``: canonical names mentioned by each delivery, each once.

    The lower-cased text is its own projection, computed once per row and
    shared by every variant test.
    """
    texts = posts.withColumn("_text", post_text())
    return texts.withColumn("mentions", mentioned_canonicals(F.col("_text"), lexicon)).drop("_text")


def _explode_mentions(df: DataFrame, keep) -> DataFrame:
    # explode_outer plus a null filter: an inner explode would make the
    # optimizer re-evaluate the whole mention array in an inferred filter.
    return (df.select(*keep, F.explode_outer("mentions").alias("disorder"))
            .where(F.col("disorder").isNotNull()))


def tag_mentions(posts: DataFrame, lexicon: Lexicon, keep: tuple[str, ...] = ("msg_offset", "post_id")) -> DataFrame:
    """One row per (delivery, canonical name mentioned); no row for posts mentioning nothing."""
    return _explode_mentions(with_mentions(posts, lexicon), keep)


def count_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``disorder, count``: deliveries mentioning each canonical name (batch or stream)."""
    return tag_mentions(posts, lexicon, keep=()).groupBy("disorder").agg(F.count(F.lit(1)).alias("count"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Totals ranked from most to least mentioned; ties by name, never sharing a rank.

    The totals hold one row per canonical name, so the global order runs over
    a lexicon-sized table.
    """
    w = Window.orderBy(F.col("count").desc(), F.col("disorder").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "disorder", "count")


def hourly_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mentions per UTC hour of posting time; late posts count like others."""
    # Whole hours since the epoch, so the result does not depend on the session time zone.
    hour = F.timestamp_seconds(F.floor(F.col("created_utc") / 3600) * 3600).alias("hour")
    tagged = _explode_mentions(with_mentions(posts, lexicon).select(hour, "mentions"), ["hour"])
    return tagged.groupBy("hour", "disorder").agg(F.count(F.lit(1)).alias("count"))


def arrival_day() -> F.Column:
    """UTC date of arrival, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")


def daily_arrival_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mentions per UTC day of arrival; every delivery counts on the day it arrives."""
    tagged = _explode_mentions(with_mentions(posts, lexicon).select(arrival_day(), "mentions"), ["day"])
    return tagged.groupBy("day", "disorder").agg(F.count(F.lit(1)).alias("count"))


def late_share(posts: DataFrame, delay_seconds: int) -> DataFrame:
    """Deliveries per UTC day of arrival, and how many were posted more than the delay before they arrived."""
    waited = F.unix_micros("received_at") - F.round(F.col("created_utc") * 1e6)
    late = F.count_if(waited > delay_seconds * 1_000_000)
    return (posts.groupBy(arrival_day())
            .agg(F.count(F.lit(1)).alias("posts"), late.alias("late_posts"))
            .withColumn("late_share", F.col("late_posts") / F.col("posts")))


def windowed_counts(posts: DataFrame, lexicon: Lexicon, lateness: str = "2 hours",
                    window: str = "1 hour") -> DataFrame:
    """Per-window mention counts under an event-time watermark.

    Posts that arrive more than ``lateness`` after the end of their window do not
    count, however the stream is cut into batches.  A window is emitted once,
    final, when the watermark (latest posting time seen minus ``lateness``)
    passes its end, which bounds the state.
    """
    timed = with_mentions(posts, lexicon).withColumn("event_time", F.timestamp_seconds("created_utc"))
    tagged = _explode_mentions(timed.withWatermark("event_time", lateness), ["event_time", "received_at"])
    windowed = tagged.withColumn("window", F.window("event_time", window))
    # Without an arrival time only the watermark decides.
    in_time = windowed.where(F.col("received_at").isNull() | (
        F.col("received_at") <= F.col("window.end") + F.expr(f"INTERVAL {lateness}")))
    counts = in_time.groupBy("window", "disorder").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "disorder", "count")


def first_deliveries(posts: DataFrame) -> DataFrame:
    """The first delivery (smallest offset) of each post id: ``post_id, msg_offset, title, selftext``.

    A grouped ``min_by`` combines map-side, so a post delivered many times
    does not pile up in one task.
    """
    first = posts.groupBy("post_id").agg(
        F.min_by(F.struct("msg_offset", "title", "selftext"), F.col("msg_offset")).alias("p"))
    return first.select("post_id", "p.msg_offset", "p.title", "p.selftext")


def distinct_post_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Batch form: mentions of the first delivery of each post id."""
    return (tag_mentions(first_deliveries(posts), lexicon, keep=("post_id",))
            .groupBy("disorder").agg(F.count(F.lit(1)).alias("posts")))


def first_delivery_totals(posts: DataFrame, lexicon: Lexicon, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Stream mention totals where only the first delivery of each post id counts.

    A streaming aggregation keyed by post id keeps, in the state store, the
    mentions of the delivery with the smallest offset and the timestamps of
    the first and latest micro-batch that delivered the id.  In update mode
    every emitted id was delivered in this batch, so it is new exactly when
    its first and latest batch timestamps are equal.  Each batch adds its new
    mentions to the totals of the batch before it and writes the sum as its own
    version (see :func:`publish_totals`), so a batch replayed after a failure
    counts nothing twice, and work per batch grows with the batch, not with history.
    """
    publish = _version_writer(out_path)
    stamped = with_mentions(posts, lexicon).withColumn("_batch", F.current_timestamp())
    per_post = stamped.groupBy("post_id").agg(
        F.min_by(F.col("mentions"), F.col("msg_offset")).alias("mentions"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col("first_batch") == F.col("last_batch"))
        added = _explode_mentions(new, []).groupBy("disorder").agg(F.count(F.lit(1)).alias("posts"))
        before = read_newest_version(spark, out_path, FIRST_DELIVERY_SCHEMA, before=batch_id)
        totals = before.unionByName(added).groupBy("disorder").agg(F.sum("posts").cast("long").alias("posts"))
        publish(totals.coalesce(1), batch_id)

    writer = (per_post.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return writer.trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start()


def cooccurrence(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Deliveries mentioning each unordered pair of distinct canonical names.

    Pairs come from two chained explodes of a delivery's mention set, which is
    bounded by the lexicon, so a post yields at most a lexicon-squared number
    of candidate pairs before the ``a < b`` filter.
    """
    # No size filter before the explodes: it would be pushed below the
    # projection and recompute the mention array.
    first = with_mentions(posts, lexicon).select("mentions", F.explode_outer("mentions").alias("disorder_a"))
    pairs = first.select("disorder_a", F.explode_outer("mentions").alias("disorder_b")).where(
        F.col("disorder_a") < F.col("disorder_b"))
    return pairs.groupBy("disorder_a", "disorder_b").agg(F.count(F.lit(1)).alias("posts"))


def distinct_authors(posts: DataFrame, lexicon: Lexicon, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known authors per canonical name (HyperLogLog++); 0 if only unknown ones mention it."""
    tagged = tag_mentions(posts, lexicon, keep=("author",))
    known = F.when(F.col("author") != "None", F.col("author"))
    return tagged.groupBy("disorder").agg(
        F.approx_count_distinct(known, rsd=rsd).cast("double").alias("authors"))


def message_values(posts: DataFrame) -> DataFrame:
    """``msg_offset, value``: each post as a UTF-8 JSON message body, no key.

    A null author becomes the text ``None``; other nulls are JSON nulls.
    """
    body = F.struct(F.col("post_id").alias("id"), "title", "selftext", "created_utc",
                    F.coalesce(F.col("author"), F.lit("None")).alias("author"), "url")
    return posts.select("msg_offset", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


ARCHIVE_SCHEMA = ("msg_offset long, post_id string, title string, selftext string, created_utc double, "
                  "author string, url string, object_name string")


def archive_records(posts: DataFrame) -> DataFrame:
    """Every delivery with its six post fields and an object name (post id + processing time)."""
    name = F.concat(F.lit("post_"), F.col("post_id"), F.lit("_"),
                    F.date_format(F.current_timestamp(), "yyyyMMdd_HHmmss_SSS"),
                    F.lit("_"), F.col("msg_offset").cast("string"), F.lit(".json"))
    return posts.select("msg_offset", *POST_FIELDS, name.alias("object_name"))


# --- sources ----------------------------------------------------------------

def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed post table read as a stream (new files become new micro-batches).

    ``path`` may be a folder or a glob naming files.
    """
    reader = spark.readStream.schema(POST_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap: str, topic: str, starting: str = "latest") -> DataFrame:
    """Posts decoded from a Kafka topic; malformed messages are dropped.

    The counter starts at ``latest``; the archiver reads from ``earliest``.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return decode_messages(raw)


def _parsed(raw: DataFrame) -> DataFrame:
    """Messages with their fields ``m`` and whether they are ``whole``: one complete JSON object with an id."""
    msg = F.from_json(F.col("value").cast("string"), f"{POST_MESSAGE_SCHEMA}, broken string",
                      {"columnNameOfCorruptRecord": "broken"})
    return raw.withColumn("m", msg).withColumn("whole", F.col("m.id").isNotNull() & F.col("m.broken").isNull())


def malformed_messages(raw: DataFrame) -> DataFrame:
    """The messages that :func:`decode_messages` leaves out, with their raw value."""
    return _parsed(raw).where(~F.coalesce("whole", F.lit(False))).select(*raw.columns)


def decode_messages(raw: DataFrame) -> DataFrame:
    """``offset, timestamp, value`` messages to post rows; malformed values give none, not even in part.

    A topic ``partition`` is kept as ``msg_partition``: offsets repeat across partitions.
    """
    partition = [F.col("partition").alias("msg_partition")] if "partition" in raw.columns else []
    rows = _parsed(raw).where("whole").select(
        *partition, F.col("offset").alias("msg_offset"), F.col("timestamp").alias("received_at"), "m")
    return rows.select(
        *rows.columns[:-1], F.col("m.id").alias("post_id"), "m.title", "m.selftext",
        "m.created_utc", "m.author", "m.url")


# --- sinks ------------------------------------------------------------------

def _version_writer(out_path: str):
    """A function that writes the totals of a micro-batch as version ``batch_id`` under ``out_path``.

    A version that is complete stays as it is.  Versions that this stream run wrote
    are removed once ``VERSIONS_KEPT`` newer ones exist.
    """
    written: list[int] = []

    def publish(totals: DataFrame, batch_id: int) -> None:
        spark = totals.sparkSession
        versions = complete_versions(spark, out_path)
        if versions and versions[-1] > batch_id:
            raise ValueError(f"{out_path} holds newer totals of a stream with another checkpoint")
        if batch_id in versions:
            return
        totals.write.mode("overwrite").parquet(f"{out_path}/version={batch_id}")
        written.append(batch_id)
        if len(written) > VERSIONS_KEPT:
            delete_version(spark, out_path, written.pop(0))

    return publish


def publish_totals(counts: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None, files: int | None = 1) -> StreamingQuery:
    """Keep current totals readable at ``out_path``: every micro-batch writes a new version.

    Readers take the newest complete version with ``read_newest_version``, so
    they never see a half-written one.  ``out_path`` belongs to one checkpoint.
    Complete mode hands each batch the full totals, so a replayed batch after a
    failure publishes the same numbers.  Totals
    keyed by a lexicon are tiny and written as one file (``files=1``); pass
    ``files=None`` for totals that grow with time, such as hourly counts.
    """
    publish = _version_writer(out_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        publish(batch.coalesce(files) if files else batch, batch_id)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start()


def append_to_files(rows: DataFrame, out_path: str, checkpoint: str, fmt: str = "json",
                    trigger: dict | None = None) -> StreamingQuery:
    """Append stream rows to a file table; the sink's log makes it exactly-once."""
    return (rows.writeStream.format(fmt).outputMode("append").option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start())


def merge_archive(spark: SparkSession, archive: str, merged: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Store archived records anew as Parquet, in few files per posting ``day`` (the UTC date of created_utc).

    Each run takes the files that arrived since the last one, and the sink's log
    makes it exactly-once.  The small files stay where they are: once they are
    merged nothing needs them, and the storage's retention rule may remove them.
    """
    records = spark.readStream.schema(ARCHIVE_SCHEMA).json(archive)
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86_400).cast("int"))
    return (records.withColumn("day", day).hint("rebalance", "day").writeStream.format("parquet").partitionBy("day")
            .option("path", merged).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def publish_to_topic(messages: DataFrame, checkpoint: str, bootstrap: str | None = None,
                     topic: str | None = None, path: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Send ``value`` messages (no key) to a Kafka topic, or to a file folder standing in for it."""
    writer = messages.select("value").writeStream.option("checkpointLocation", checkpoint)
    if bootstrap:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
    else:
        writer = writer.format("json").option("path", path)
    return writer.trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start()
