"""Rows sorted out in place: none that is wanted may be missed, and few others may go with them."""

from __future__ import annotations

from pyspark.sql import functions as F

from mindlake.llm import jaccard
from mindlake.llm.sieve import sift


def test_wanted_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("a.b"), (F.col("id") - 7).alias("k"))
    held, others = sift(rows, F.col("k"), spark.range(0, 20_000, 10))
    assert held.columns == others.columns == rows.columns
    found, rest = ({row.k for row in part.select("k").collect()} for part in (held, others))
    assert set(range(0, 19_993, 10)) <= found and len(found) < 2_100
    assert not found & rest and len(found) + len(rest) == 20_000


def test_texts_without_a_copy_stay_in_place(spark, monkeypatch):
    """Of made-up texts, only those that share a group are dealt out; the result has one of each."""
    moved = []

    def watched(rows, key, wanted):
        parts = sift(rows, key, wanted)
        if "source" in rows.columns:
            moved.append(parts[0].count())
        return parts

    monkeypatch.setattr(jaccard, "sift", watched)
    texts = [(k, " ".join(f"w{k}x{i}" for i in range(30)), "s") for k in range(40)]
    rows = texts + [(50, texts[3][1], "s"), (3, texts[3][1], "s"), (None, None, "s"), (None, None, "s"), (60, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = jaccard.one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(texts + [(None, None, "s"), (60, "", None)], key=str)
    assert moved == [5]
