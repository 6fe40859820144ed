"""Proposed lexicon entries and untagged papers against plain Python."""

from __future__ import annotations

import pytest

from mindlake.functions import term_index
from mindlake.sources.tables import read_table


def proposals_of(spark, root):
    return read_table(spark, root, "term_proposals").collect()


def test_a_large_vocabulary_in_shards(spark, monkeypatch):
    monkeypatch.setattr(term_index, "SHARD_CHARS", 300_000)
    monkeypatch.setattr(term_index, "HELD_COUNTS", 3)
    terms = [f"term{k}x" for k in range(100_000)] + ["a", "ab", "abc"]
    texts = [("xabcx term7x", ["n", "m"]), ("term7xterm99999x", []), ("ab a", ["n"]), ("", ["n"])]
    found = term_index.count_terms(spark.createDataFrame(texts, "text string, names array<string>"),
                                   spark.createDataFrame([(t,) for t in terms], "term string"))
    want = {(t, name): sum(t in text and (name is None or name in names) for text, names in texts)
            for t in ("a", "ab", "abc", "term7x", "term99999x") for name in (None, "n", "m")}
    assert {(r.term, r["name"]): r.n for r in found.collect()} == {key: n for key, n in want.items() if n}


def test_texts_are_read_once_for_half_a_million_terms(spark, capsys):
    terms = spark.range(500_000).selectExpr("concat('a term with number ', id, '.') AS term")
    texts = spark.createDataFrame([("a term with number 7. ÄÖ", ["n"]), ("a term with number 77", ["n"])], "text string, names array<string>")
    found = term_index.count_terms(texts, terms)
    found.explain()
    assert capsys.readouterr().out.count("MapIn") == 1
    assert {tuple(r) for r in found.collect()} == {("a term with number 7.", None, 1), ("a term with number 7.", "n", 1)}
