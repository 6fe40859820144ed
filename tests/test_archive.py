"""The post archive, merged into few files per posting day."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from mindlake.plans import live
from mindlake.sources.tables import read_table
from mindlake.streaming import posts


def test_days_of_the_archive(spark, data_root):
    root = f"{data_root}/sf0.001"
    days = defaultdict(list)
    for row in read_table(spark, root, "post_stream").select("created_utc", "post_id").collect():
        day = None if row.created_utc is None else date(1970, 1, 1) + timedelta(days=row.created_utc // 86_400)
        days[day].append(row.post_id)
    got = {r.day: (r.records, r.posts) for r in live.compact_post_archive(spark, root).collect()}
    assert got == {day: (len(ids), len(set(ids) - {None})) for day, ids in days.items()}


def test_merging_again_adds_only_new_records(spark, tmp_dir):
    # Made-up posts: a repeated delivery, null and empty texts, outer blanks and no posting time.
    first = [(1, "a", " t\n", None, 86_399.5, "x", "u", "o1"), (2, "a", " t\n", None, 86_399.5, "x", "u", "o2"),
             (3, "b", "", "é \"", 86_400.0, None, "", "o3")]
    later = [(4, "c", None, "s", None, "y", "u", "o4"), (5, "d", "t", "s", 3.0, "y", "u", "o5")]

    def merged(rows):
        if rows:
            spark.createDataFrame(rows, posts.ARCHIVE_SCHEMA).write.mode("append").json(f"{tmp_dir}/archive")
        posts.merge_archive(spark, f"{tmp_dir}/archive", f"{tmp_dir}/days", f"{tmp_dir}/merge").awaitTermination()
        stored = spark.read.schema(f"{posts.ARCHIVE_SCHEMA}, day date").parquet(f"{tmp_dir}/days")
        return sorted(tuple(r)[:-1] for r in stored.collect())

    assert merged(first) == first
    assert merged([]) == first
    assert merged(later) == first + later
