"""Column functions on hand-written rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from mindlake.functions.lexicon import (
    Lexicon, canonical_of_label, first_whole_word_term, mentioned_canonicals, substring_terms,
)
from mindlake.functions.numbers import clip_range, parse_decimal, parse_whole
from mindlake.functions.paths import search_keyword, subject_digits
from mindlake.functions.text import flatten_text, normalize_text, percent_decode, standardize_date


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text_order_and_nulls(spark):
    got = _one_col(spark, [" ﬁ Ａ ™\n", None, "  France ", "\x1cabc\x1f"], normalize_text)
    assert got == ["fi a TM", None, "france", "abc"]
    got = _one_col(spark, [None], lambda c: normalize_text(c, null_as=""))
    assert got == [""]


def test_flatten_text(spark):
    values = ['["A", {"i": "b", "#text": "c"}, 7]', "[not json", "plain", None,
              '{"@id": "x", "p": ["one", {"b": null, "c": true}, "two"]}', "  [\"pad\"]"]
    got = _one_col(spark, values, flatten_text)
    assert got == ["A b c", "[not json", "plain", None, "x one two", "pad"]


def test_numbers(spark):
    got = _one_col(spark, ["120", "-3", "abc", None, "NaN", "1d", "1e-2", "2019.0", ".5"],
                   lambda c: clip_range(parse_decimal(c)))
    assert got == [100.0, 0.0, None, None, None, None, 0.01, 100.0, 0.5]
    got = _one_col(spark, ["2019.0", "2019.5", "1e3", "x", "99999999999"], parse_whole)
    assert got == [2019, None, 1000, None, None]


def test_standardize_date(spark):
    got = _one_col(spark, ["3/4/2020", "25/04/2020", "2020-05-01", "31/02/2020", "junk", None, "2020-5-1"],
                   standardize_date)
    assert got == ["04/03/2020", "25/04/2020", "01/05/2020", None, None, None, "01/05/2020"]


def test_percent_decode(spark):
    got = _one_col(spark, ["bipolar%2520disorder", "a+b", "%zz", None], lambda c: percent_decode(c, 2))
    assert got == ["bipolar disorder", "a+b", "%zz", None]
    got = _one_col(spark, ["data/json/semantic_scholar/semantic_scholar_panic%2520disorder_20210122_215843.json",
                           "no_keyword_here"], search_keyword)
    assert got == ["panic disorder", ""]


def test_subject_digits(spark):
    got = _one_col(spark, ["src_sub-01_T1w.nii.gz_20200101_000000.nii.gz", "src_sub-ctrl01_eeg.edf", "x"],
                   subject_digits)
    assert got == ["01", "", ""]


DATASET_TERMS = Lexicon.from_pairs([(t, t) for t in
                                    ["adhd", "autism", "depression", "anxiety", "parkinson"]])


def test_first_whole_word_term(spark):
    values = ["depression and adhd", "parkinson's gait", "parkinsonism", "ｐarkinson", "x_adhd", None]
    got = _one_col(spark, values, lambda c: first_whole_word_term(c, DATASET_TERMS))
    assert got == ["adhd", "parkinson", None, None, None, None]


STREAM = Lexicon.from_pairs([
    ("anxiety", "anxiety", 0), ("anxiety", "phobia", 0), ("anxiety", "ptsd", 0),
    ("mental health", "mental health", 1), ("depression", "depression", 2),
])


def test_mentioned_canonicals(spark):
    values = ["anxiety and ptsd", "homophobia", "mental health", "nothing", ""]
    got = _one_col(spark, values, lambda c: mentioned_canonicals(c, STREAM))
    assert got == [["anxiety"], ["anxiety"], ["mental health"], [], []]


def test_substring_terms_and_labels(spark):
    got = _one_col(spark, ["ptsd then anxiety", "none"], lambda c: substring_terms(c, STREAM))
    assert got == [["anxiety", "ptsd"], []]
    got = _one_col(spark, ["PTSD", "Depression", "bipolar", None], lambda c: canonical_of_label(c, STREAM))
    assert got == ["anxiety", "depression", None, None]


def test_normalize_text_fallback_matches_jvm_path(spark, monkeypatch):
    import mindlake.functions.text as text

    values = [" ﬁ Ａ ™\n", None, "  France ", "İstanbul ΣΑΣ", "　ｶﾞ ", "plain"]
    native = _one_col(spark, values, normalize_text)
    monkeypatch.setattr(text, "_icu_state", {"ok": False})
    fallback = _one_col(spark, values, normalize_text)
    assert native == fallback == [text.normalize_value(v) for v in values]


def test_nested_paragraphs_of_an_abstract_are_read_once():
    import io
    import tarfile

    from mindlake.operators.landing import read_article

    # A made-up article whose abstract has a list inside a paragraph.
    xml = (b"<article><front><article-meta><title-group><article-title>T</article-title></title-group><abstract><sec><p>Aims:"
           b"<list><p>first</p><p>second</p></list></p></sec><p>End</p></abstract></article-meta></front></article>")
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        member = tarfile.TarInfo("a.nxml")
        member.size = len(xml)
        tar.addfile(member, io.BytesIO(xml))
    assert read_article(out.getvalue())[1] == "Aims: first second End"


def test_long_batches_hold_few_python_strings_at_once():
    import tracemalloc

    import pyarrow as pa

    from mindlake.functions import text

    values = pa.array(["É" + "a" * 2_000, None] * 5_000)
    tracemalloc.start()
    found = text._each(values, text.normalize_value)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.equals(pa.array(["é" + "a" * 2_000, None] * 5_000))
    assert peak < 3_000_000
    assert text._each(values.slice(0, 0), text.normalize_value).equals(pa.array([], pa.string()))
