"""Removal of repeated passages against a plain search of all windows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from mindlake.llm import repeats, words
from mindlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts):
    """(words, removed, digest) of each text, by its id."""
    first, out = {}, {}
    split = {k: WORD.findall(text or "") for k, text in texts.items()}
    for k in sorted(split):
        for i in range(len(split[k]) - 12):
            first.setdefault(tuple(split[k][i:i + 13]), k)
    for k, ws in split.items():
        gone = {j for i in range(len(ws) - 12) if first[tuple(ws[i:i + 13])] < k for j in range(i, i + 13)}
        kept = " ".join(w for j, w in enumerate(ws) if j not in gone)
        out[k] = (len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_documents_lose_what_earlier_ones_hold(spark, data_root):
    root = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in repeats.documents_without_repeats(spark, root).collect()}
    assert got == plain(texts)


@pytest.mark.parametrize("crowd", [100_000, 10])
def test_odd_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    # Made-up texts: few different words, so that windows repeat within and between texts.
    pick = random.Random(3)
    texts = {k: pick.choice([" ", "\n", "\t \v"]).join(pick.choice("aé") for _ in range(pick.randrange(60))) for k in range(60)}
    texts |= {70: None, 71: "", 72: " \n ", 73: "x" * 9000, 74: texts[5], 75: f" {texts[5]}\n", 76: "a b " * 40}
    rows = [(k, text, "clash") for k, text in texts.items()]
    docs = spark.createDataFrame(rows + [(None, texts[5], None)] * 2, "doc_id long, text string, starts string")
    found = repeats.remove_repeats(docs).collect()
    got = {r.row.doc_id: (r.kept.n_words, r.kept.n_removed, hashlib.sha256(r.kept.text.encode()).hexdigest())
           for r in found if r.row.doc_id is not None}
    assert got == plain(texts)
    assert [r.kept.n_removed for r in found if r.row.doc_id is None] == [0, 0]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_passages_with_half_a_hash_in_common_stay(spark):
    # Made-up texts, searched for: their windows have the same anchor, and hashes with equal upper 32 bits.
    texts = {1: "a b c d we met at noon 181228 e f g 4610", 2: "a b c d we met at noon 181228 e f g 197028",
             3: "a b c d we met at noon 181228 e f g 4610"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.row.doc_id: r.kept.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert got == {1: 0, 2: 0, 3: 13}


def test_a_licence_in_every_text_is_split(spark, monkeypatch):
    # Made-up texts.
    monkeypatch.setattr(repeats, "CROWD", 50)
    licence = " ".join(f"term{k}" for k in range(30))
    texts = {k: f"own{k} text{k} {licence} end{k % 7} of a b c d e f g h i j k l m" for k in range(200)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.row.doc_id: (r.kept.n_words, r.kept.n_removed, hashlib.sha256(r.kept.text.encode()).hexdigest())
           for r in repeats.remove_repeats(docs).collect()}
    assert got == plain(texts)


def test_texts_are_searched_in_little_memory(monkeypatch):
    """4 MB of made-up texts take a worker 9 MB beside them."""
    monkeypatch.setattr(words, "_powers", {})
    batch = pa.record_batch({"text": [" ".join(f"word{k * j % 7919}" for k in range(300)) for j in range(1500)]})
    tracemalloc.start()
    for _ in repeats._stretches(batch):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16 << 20
