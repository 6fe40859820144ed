"""The n-gram similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mindlake.llm import jaccard
from mindlake.sources.tables import read_table

RULE = jaccard.Rule(4, 85)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    ws = WORD.findall(low)
    return {tuple(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))} if ws else set()


def plain(texts):
    """(size of the set, smallest reachable id) of each text, by its id."""
    sets, top = {k: grams(text) for k, text in texts.items()}, {k: k for k in texts}
    holders = {}
    for k, own in sets.items():
        for gram in own:
            holders.setdefault(gram, []).append(k)

    def root(k):
        while top[k] != k:
            k = top[k]
        return k

    for a, own in sets.items():
        for b in {b for gram in own for b in holders[gram] if b < a}:
            shared = len(own & sets[b])
            if 100 * shared >= 85 * (len(own) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def near_copies(count, seed):
    """Made-up texts that differ from one another in a few words."""
    pick = random.Random(seed)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    out = []
    for _ in range(count):
        own = list(pick.choice([base, *out[-3:]]))
        for _ in range(pick.randrange(5)):
            own[pick.randrange(len(own))] = f"v{pick.randrange(10_000)}"
        out.append(own)
    return [" ".join(own) for own in out]


def test_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.document_groups(spark, root).collect()}
    assert got == plain(texts)


@pytest.mark.parametrize("block, crowd", [(512, 100_000), (40, 100_000), (512, 30)])
def test_near_copies_and_odd_texts(spark, monkeypatch, block, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "LEAF", 16)
    texts = dict(enumerate(near_copies(150, 1) + near_copies(40, 2)))
    texts |= {300: None, 301: "", 302: " \n", 303: "One two", 304: "one\ttwo", 305: "two one", 306: "É a b c", 307: "é a b c",
              308: "x " * 5000, 309: texts[7].upper()}
    docs = spark.createDataFrame([(k, text, "clash") for k, text in texts.items()], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, RULE).collect()}
    assert got == plain(texts)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (5, "other words are in here"), (3, "Other words are in here"), (None, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in jaccard.similar_groups(docs, RULE).collect())
    assert got == [(0, 5), (3, 3), (5, 3), (5, 5), (5, 5)]
    assert jaccard.similar_groups(docs.limit(0), RULE).count() == 0
    assert sorted(r.text for r in jaccard.one_of_each(docs, RULE).collect()) == ["Other words are in here", "a b c d e"]


def test_a_divided_region_gives_the_same_groups(monkeypatch):
    words = near_copies(200, 5)
    sets = [np.array(sorted(hash(g) % (1 << 63) for g in grams(text)), np.uint64) for text in words]
    whole = jaccard.compare(sets, RULE)
    monkeypatch.setattr(jaccard, "LEAF", 8)

    def tops(found):
        links = np.eye(len(sets), dtype=bool)
        for a, b in found:
            links[a, b] = links[b, a] = True
        return sorted(jaccard.spanning(links))

    assert tops(jaccard.join_region(sets, RULE)) == tops(whole)


def test_bit_tables_never_rule_out_a_link():
    sets = [np.unique(np.array([hash(g) % (1 << 63) for g in grams(text)], np.uint64))
            for text in near_copies(60, 8) + ["a b c d e f", "a b c d e f g", "x y"]]
    likely = jaccard.may_link(np.array([len(s) for s in sets]), [jaccard.bit_table(s) for s in sets], RULE)
    for k, own in enumerate(sets):
        linked = any(RULE.links(len(np.intersect1d(own, s)), len(own), len(s)) for j, s in enumerate(sets) if j != k)
        assert likely[k] or not linked
    assert not likely[-1]


def test_linked_sets_share_a_part_and_unrelated_texts_of_common_words_none():
    # Made-up texts: near copies, and unrelated ones that share many runs of the same few words.
    pick = random.Random(4)
    loose = [" ".join(pick.choices(["the", "of", "and", "to", "in", "a", "is"], k=200)) for _ in range(60)]
    sets = [np.unique(np.array([hash(g) % (1 << 64) for g in grams(text)], np.uint64))
            for text in near_copies(80, 9) + ["a b c d", "a b c d e", "a b c d e f g h i j k", "a b c d e f g h i j k l"] + loose]
    sets = [jaccard.words.mix(own) for own in sets]
    sets = [np.sort(own) for own in sets]
    marks = [set(jaccard.parts(own, np.ones(len(own), int), np.zeros(len(own), int), RULE)[0].tolist()) for own in sets]
    for a in range(len(sets)):
        for b in range(a):
            if RULE.links(len(np.intersect1d(sets[a], sets[b])), len(sets[a]), len(sets[b])):
                assert marks[a] & marks[b]
    alike = sum(len(np.intersect1d(sets[-a], sets[-b])) > 0 for a in range(1, 61) for b in range(1, a))
    met = sum(bool(marks[-a] & marks[-b]) for a in range(1, 61) for b in range(1, a))
    assert alike > 1700 and met < alike / 10


def test_unrelated_texts_without_an_id_of_their_own_stay(spark):
    # Made-up texts.
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(None, "a b c d e f g"), (None, "h i j k l m n"), (7, "o p q r s t u"), (7, "v w x y z a b"),
            (None, long), (None, f"{long} more"), (None, long)]
    kept = [r.text for r in jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(text for text in kept if len(text) < 20) == sorted(text for _, text in rows[:4])
    assert len(kept) == 5


def test_texts_of_a_region_are_read_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, None), (3, " \n"), (4, "x")], "doc_id long, text string")
    sets = jaccard.with_sets(docs, docs.selectExpr("doc_id", "1L AS pivot"), jaccard.Rule())
    sets.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.pivot, len(r.grams)) for r in sets.collect()) == [(1, 1, 16), (4, 1, 8)]
