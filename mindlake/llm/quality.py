"""Quality rules as a ledger: judge every rule once, decide later.

``ledger`` measures each text and stores one bit for each rule that it fails.
A policy is a named, versioned set of rules; applying it, or asking what a rule
costs, reads the bits and never the texts.  All of it is built-in functions.

Words are separated by ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.sources.tables import read_table

#: Rules in bit order; each is true where a text fails.  New rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "stuttering": "100 * n_twice > 20 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Rules that drop a text, by version of the policy.
POLICIES = {
    "base-1": ["few_words", "repeated_phrases"],
    "prose-1": list(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once; lambdas would repeat an outer expression for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside runs of three that occur twice or more in the text."""
    size = F.size(words)
    run = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"),
                             i.alias("at"))
    starts = F.when(size > 2, F.sequence(F.lit(0), size - 3)).otherwise(F.array().cast("array<int>"))
    same = lambda s, x, k: F.coalesce(F.get(s, k)["run"] == x["run"], F.lit(False))
    repeated = lambda s: F.filter(s, lambda x, k: same(s, x, k + 1) | same(s, x, F.when(k > 0, k - 1)))
    found = _let(F.sort_array(F.transform(starts, run)), repeated)
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")))
    return covered["n"]


def measure(text: Column) -> Column:
    """A struct of counts over one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    by_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, k: F.coalesce(x == F.get(w, k + 1), F.lit(False)))).cast("long").alias("n_twice"))
    by_lines = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return F.struct(_let(words, by_words).alias("words"), _let(lines, by_lines).alias("lines"),
                    count(r"[#*$%&|<>]").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, its measurements, and ``failed``: bit k for rule k."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                        measure(F.col(text)).alias("m"))
    measured = whole.select("row", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals")
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: texts that fail it, and texts that fail no other rule of the policy.

    Texts are first counted by their bits, of which there are at most 2 to the number of rules.
    """
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long")).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                               for k, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    return (counts.select("bits", "count", each.alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("fail_only_this")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, and whether the base policy and the prose policy keep it."""
    entries = ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return entries.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"), "failed")
