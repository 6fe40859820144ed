"""Jobs that judge each text or page alone, and the source mix, against plain Python."""

from __future__ import annotations

import collections
import re
import string
import time
import types
import zlib

import numpy as np
import pytest

from mindlake.llm import mixing, packing, quality, token_counts, url_rules
from mindlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up odd texts: null, empty, blank, other white space, letters outside ASCII, special tokens, one long word.
ODD = [None, "", " \n\t", "a", "one two", "x\u00a0y z\u0085w\x1cv", "É ß İ Σ. ΑΣ, ﬁ 中文 e\u0301", "<|endoftext|> A<|ENDOFTEXT|>b",
       "it's we'LL 12,5 a.. b., c!", "w" * 50_000, "a b c a b c\n\na b c\na b c\n \n", "the end. " * 3000, "# $ & | < >"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 4}", "clash") for k, text in enumerate(ODD * 2)]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, size string")


def texts_of(spark, data_root):
    return {r.doc_id: r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}


def test_targets_fill_by_weight_and_respect_the_cap(spark):
    sizes = {"a": 10, "b": 500, "c": 500, "d": 0, None: 90}
    table = spark.createDataFrame([(k, v, 1) for k, v in sizes.items()], "source string, source_size long, n_keys long")
    got = {r.source: r.target for r in mixing.source_targets(table, [5, 2, 1], 3).collect()}
    weights, left, want = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), dict(sizes), {}
    total = sum(sizes.values())
    while left:
        level = (total - sum(want.values())) / sum(weights[k] for k in left)
        over = [k for k in left if level * weights[k] > 3 * sizes[k]]
        want |= {k: 3 * sizes[k] for k in over} if over else {k: level * weights[k] for k in left}
        left = {k: v for k, v in left.items() if k not in want}
    assert got == pytest.approx(want)


def test_mix_takes_close_to_the_target_and_agrees_on_reruns(spark, data_root):
    rows = mixing.source_mix(spark, f"{data_root}/sf0.01").collect()
    assert sorted(rows) == sorted(mixing.source_mix(spark, f"{data_root}/sf0.01").collect())
    taken, largest = collections.Counter(), collections.Counter()
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
    for r in {r.source: r for r in rows}.values():
        assert abs(taken[r.source] - r.target) <= 2 * largest[r.source]


def test_mix_of_odd_rows(spark, docs):
    plan = mixing.plan_mix(docs, [5, 2, 1]).collect()
    assert sum(r.n_rows for r in plan) == docs.count()
    assert all(r["size"] == len(WORD.findall(ODD[r.doc_id % len(ODD)] or "")) for r in plan)
    mixed = mixing.mix(docs, [5, 2, 1])
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.n_rows * r.copies for r in plan)
    assert mixing.mix(docs.limit(0), [1]).count() == 0


def test_token_counts_equal_the_tokenizer(spark, docs, data_root):
    shared = token_counts.share_tokenizer(spark)
    tokenizer = token_counts.load(token_counts.tokenizer_source())
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    for r in docs.select("text", token_counts.count_tokens(docs.text, shared).alias("n")).collect():
        assert r.n == count(r.text), r.text[:40]
    texts = texts_of(spark, data_root)
    for r in token_counts.document_token_counts(spark, f"{data_root}/sf0.001").collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), count(texts[r.doc_id]))
        assert r.over_limit == (r.n_tokens > 2048)


def test_capitals_before_combining_marks_keep_their_tokens():
    source = token_counts.tokenizer_source()
    ids = token_counts.WordIds(source, token_counts.single_tokens(source))
    # Made-up words: only the small letters compose with these marks.
    for text in ("J\u030c", "An H\u0331at, T\u0308o W\u030a. Y\u030aES", "\u00c9T\u00c9 Now"):
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of(text.encode()), "<u4").tolist() == want


def check_pieces(rows, texts):
    """Every document is whole, sequences have no gap, and only powers of two are shorter than 4096."""
    tokenizer = token_counts.load(token_counts.tokenizer_source())
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc_id, pieces in by_doc.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_accented_words_need_the_vocabulary_only():
    """Made-up words of every small Latin letter get the tokenizer's ids, without its slower steps."""
    source = token_counts.tokenizer_source()
    ids = token_counts.WordIds(source, {})
    letters = [c for c in map(chr, range(0xAA, 0x250)) if c.isalpha() and c.islower()]
    words = letters + [f"r{a}s{b}e" for a, b in zip(letters, reversed(letters))]
    expected = [np.array(code.ids, "<u4").tobytes() for code in ids.tokenizer.encode_batch(words, add_special_tokens=False)]
    ids.tokenizer = types.SimpleNamespace(model=ids.tokenizer.model)
    assert [ids.merge(word.encode()) for word in words] == expected


def test_capitals_and_marks_beside_accents_are_merged_directly():
    """Made-up words of every accented Latin letter, capital or not, and with marks behind, get the tokenizer's ids."""
    source = token_counts.tokenizer_source()
    ids = token_counts.WordIds(source, {})
    marks = [mark for mark in string.punctuation if mark != "'"]
    for mark in marks:  # marks alone take all steps, once
        ids[mark.encode() * 2]
    letters = [c for c in map(chr, range(0x80, 0x250)) if c.lower().isalpha() and max(c.lower()) < "\u0250"]
    words = [word for k, c in enumerate(letters) for word in (c, f"Ab{c}e", f"x{c}{marks[k % len(marks)] * 2}")]
    expected = [np.array(code.ids, "<u4").tobytes() for code in ids.tokenizer.encode_batch(words, add_special_tokens=False)]
    odd = ["\u0130,", "a'", "it's.", "<|endoftext|>", "x<|endoftext|>!"]
    assert [ids.merge(word.encode()) for word in odd] == [
        np.array(ids.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in odd]
    ids.tokenizer = types.SimpleNamespace(model=ids.tokenizer.model)
    assert [ids.merge(word.encode()) for word in words] == expected


def test_packed_pieces_hold_every_token_once(spark, docs, data_root):
    check_pieces(packing.packed_documents(spark, f"{data_root}/sf0.001").collect(), texts_of(spark, data_root))
    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(once, token_counts.share_tokenizer(spark))
    rows = pieces.selectExpr("*", "crc32(ids) as ids_crc32").collect()
    check_pieces(rows, {r.doc_id: r.text for r in once.collect()})
    assert packing.pack(docs.limit(0), token_counts.share_tokenizer(spark)).count() == 0


def test_the_curve_visits_neighbours_in_turn():
    steps = np.stack(np.meshgrid(*[np.arange(8)] * packing.DIMENSIONS), -1).reshape(-1, packing.DIMENSIONS)
    path = steps[np.argsort(packing.curve_position(steps))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_measurements_equal_plain_python(spark, docs, data_root):
    real = read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text")
    for table in (docs, real):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        rows = quality.ledger(table).collect()
        assert len(rows) == table.count()
        for r in rows:
            text = texts[r.row.doc_id]
            words = WORD.findall(text)
            lines = [x for x in text.split("\n") if WORD.search(x)]
            runs = collections.Counter(zip(words, words[1:], words[2:]))
            covered = {i + k for i, x in enumerate(zip(words, words[1:], words[2:])) if runs[x] > 1 for k in range(3)}
            assert (r.n_words, r.word_chars, r.n_symbols) == (
                len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
            assert (r.n_lines, r.n_dup_lines, r.n_repeat_words) == (len(lines), len(lines) - len(set(lines)), len(covered))


def test_ablations_count_what_each_rule_drops(spark, docs):
    entries = quality.ledger(docs)
    rows = [r.failed for r in entries.collect()]
    names = list(quality.RULES)
    for r in quality.ablations(entries, "prose-1").collect():
        bit = 1 << names.index(r.rule)
        assert (r.fail, r.fail_only_this) == (sum(bool(x & bit) for x in rows), sum(x == bit for x in rows))


def test_url_rules(spark):
    # Made-up addresses.
    want = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "http://A.Example.COM": ("a.example.com", "", None, "allow"),
        "http://example.com/en/x?y#z": ("example.com", "/en/x", "example.com/en/", "block"),
        "x://www.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"), "http://a.net/es/1://b": ("a.net", "/es/1://b", "net/es/", "block"),
        "http://m.casino-win.example.org/a": ("m.casino-win.example.org", "/a", None, "block"),
        "http://a.org?q=/net/es/": ("a.org", "", None, "allow"), "http://a.org#/x": ("a.org", "", None, "allow"),
    }
    urls = spark.createDataFrame([(k, u, "clash") for k, u in enumerate([*want, *want])], "id long, url string, host string")
    rows = url_rules.judge_urls(urls, url_rules.SITE_RULES + url_rules.WORD_RULES).collect()
    got = {r.row.id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert [got[k] for k in range(len(want) * 2)] == [*want.values(), *want.values()]
