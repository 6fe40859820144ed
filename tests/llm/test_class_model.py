"""The class-based model: exact counts, probabilities that add up, and accuracy on texts held out."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mindlake.llm import class_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows):
    """(tokens, known ones, all in training, score by words alone) of (doc_id, text, held_out), by doc_id."""
    tokens = [(doc_id, [*WORD.findall((text or "").translate(LOWER)), None], held) for doc_id, text, held in rows]
    count = Counter(token for _, own, held in tokens if not held for token in own)
    total = sum(count.values())
    return {doc_id: (len(own), sum(count[t] > 0 for t in own), total, pytest.approx(
        sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own))) for doc_id, own, _ in tokens}


def made_up(seed, count):
    """Texts in which words of two kinds take turns, in one of two languages."""
    pick = random.Random(seed)
    return [" ".join(f"{pick.choice(['v', 'N'][k % 2])}{lang}{int(pick.paretovariate(1))}" for k in range(pick.randrange(80)))
            for lang in pick.choices("xy", k=count)]


def scored(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, held boolean, words string")
    return class_model.score(docs, F.col("held"))


def test_counts_and_accuracy(spark, monkeypatch):
    monkeypatch.setattr(class_model, "PIECE", 20_000)
    rows = [(k, text, k % 5 == 0) for k, text in enumerate(made_up(1, 400))]
    rows += [(900, None, True), (901, "", False), (902, " \n", True), (903, "unseen Été words", True), (904, "Vx1 " * 30_000, False), (None, "vx1", True)]
    found = scored(spark, rows).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == plain(rows)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in found)


def test_nothing_to_learn_from(spark):
    found = scored(spark, [(1, "a b", True), (2, None, True)]).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]
    assert class_model.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame(list(enumerate(made_up(2, 60))), "doc_id long, text string")
    held = class_model.pieces(docs, F.lit(False))
    frequent = class_model.frequent_words(held)
    own, follows = class_model.exchange(class_model.neighbours(held, frequent), len(frequent))
    known = class_model.vocabulary(held, frequent, own, follows)
    model = class_model.Model.counted(known)
    rows = known.where("word is not null").toPandas()
    n, classes = np.append(rows["n"], 0), np.append(rows["class"], 0)
    ended = int(np.flatnonzero(classes == class_model.END_CLASS)[0])
    for before in range(len(n) - 1):   # each known word after each other one
        places = np.array([ended, before] + [k for pair in zip(range(len(n)), [before] * len(n)) for k in pair])
        log = model.scores(places, np.arange(1, len(places) + 1), n, classes)["score"][2::2]
        assert (10.0 ** log).sum() == pytest.approx(1)
