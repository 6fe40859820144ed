"""Language identification: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np

from mindlake.llm import language
from mindlake.sources.tables import read_table


def test_gradients_match_differences():
    random = np.random.default_rng(0)
    wide = lambda *shape: random.normal(0, 0.5, shape).astype(np.float32)
    net = language.Network(wide(2, 256, 2 * language.STATES), wide(2, language.STATES, 2 * language.STATES),
                           wide(2 * language.STATES, 3), wide(3))
    codes, valid = language.lay_out([np.frombuffer(text, np.uint8) for text in (b"some text", b"", b"more of it " * 20)])
    truth = np.array([0, 1, 2])
    _, slope = language.gradients(net, codes, truth, valid)
    for weights, found in zip(net, slope):
        place = np.unravel_index(np.abs(found).argmax(), found.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weights[place] += step
            losses.append(language.gradients(net, codes, truth, valid)[0])
        weights[place] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, found[place], rtol=0.05, atol=1e-3)


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in read_table(spark, root, "documents").collect()}
    rows = language.document_languages(spark, root).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.95


def test_odd_texts(spark):
    # Made-up texts; two "languages" with different letters.
    rows = [(k, "abab " * (k % 7 + 1), "aa", 1) for k in range(40)] + [(k, "xyyx " * 9, "xx", 1) for k in range(40, 80)]
    docs = spark.createDataFrame(rows + [(None, None, None, 1), (1, "", "aa", 1), (2, "12 !", "xx", 1)],
                                 "doc_id long, text string, lang string, score int")
    identify = language.fit(docs)
    assert identify.languages == ["aa", "xx"]
    texts = spark.createDataFrame([(t,) for t in (None, "", " 1 ", "a", "abab", "xyyx" * 50_000)], "text string")
    found = [r.found for r in texts.select(identify(texts.text).alias("found")).collect()]
    assert [f.lang for f in found[:3]] == ["und"] * 3 and [f.score for f in found[:3]] == [0] * 3
    assert found[4].lang == "aa" and found[5].lang == "xx"
    nothing = language.fit(docs.limit(0))
    assert texts.select(nothing(texts.text).alias("found")).first().found.lang == "und"
