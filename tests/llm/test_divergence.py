"""The divergence audit against a plain count of all terms."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

from mindlake.llm import divergence, words
from mindlake.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, top):
    """The audit's rows from (text, lang, source)."""
    n_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    out = []
    for lang, found in [*n_docs.items()]:
        kept = [term for term, n in found.items() if n >= least]
        sources = [s for of, s in counts if of == lang]

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, ranked in ("pair", pairs), ("term", terms):
                ranked = sorted(ranked, key=lambda r: (-r[0], r[1].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in read_table(spark, root, "documents").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, divergence.source_divergence(spark, root).collect())) == plain(rows, 30, 50)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 40)
    monkeypatch.setattr(divergence, "PIECE", 200)
    # Made-up texts, with terms that differ only past their frequent prefixes or have gaps of other characters.
    pick = random.Random(4)
    known = ["the", "The", "thermos", "thermometer", "thermometers", "thermometers-long", "straße", "ÉTÉ", "été", "a1b", "x" * 40, "x" * 41, "東京"]
    rows = [(pick.choice([" ", ", ", "\n"]).join(pick.choices(known, k=pick.randrange(12))), pick.choice(["en", "de", None]),
             pick.choice(["web", "books", None, ""])) for _ in range(90)]
    rows += [(None, "en", "empty"), ("", "xx", "one"), ("1 2 3", "xx", "two"), ("the " * 20_000, "de", "long"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, source string, term string")
    assert sorted(map(tuple, divergence.audit(docs, 6, 3).collect())) == plain(rows, 6, 3)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_order_is_a_stable_sort():
    values = np.random.default_rng(1).integers(0, 50, 3000, dtype=np.uint64)
    for keys in values, values << np.uint64(50), words.mix(values), values[:0]:
        assert (words.order(keys) == np.argsort(keys, kind="stable")).all()
