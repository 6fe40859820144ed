"""Allow and block rules for URLs, indexed by their rarest word.

A rule is a regular expression with the literal words that any URL it matches
must contain.  Words are counted over all URLs, each rule is filed under the
rarest of its words, and a URL runs only the rules filed under its own words.
Lists of millions of rules so cost a few look-ups per URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.sources.tables import read_table

_WORD = re.compile(r"[^\W_]+")


class Rule(NamedTuple):
    """``pattern`` is matched from the start of host plus path; the highest ``rank`` that fits wins."""

    name: str | None
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as ``example.com/en/``: that host and its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    path = slash + path
    # The last word of the path may go on in the URL, unless something follows it in the rule.
    whole = _WORD.findall(host) + [m[0] for m in _WORD.finditer(path) if m.end() < len(path)]
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(whole), 1 + len(site))


def word_rule(word: str, verdict: str) -> Rule:
    """A general rule: any URL with this word in its host; every site rule goes before it."""
    return Rule(None, verdict, rf"(?:[^/]*[\W_])?{re.escape(word)}(?:[\W_]|$)", (word,), 0)


#: Sites that the page crawl takes or leaves.
SITE_RULES = [site_rule("com/", "allow"), site_rule("example.com/en/", "block"),
              site_rule("www.example.com/en/", "allow"), site_rule("net/es/", "block"), site_rule("net/fr/", "block")]

#: Words of host names that mark gambling, adult and pharmacy spam.
WORD_RULES = [word_rule(word, "block") for word in (
    "bet", "bingo", "casino", "cialis", "escort", "jackpot", "poker", "porn", "sex", "slots", "viagra", "xxx")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "://"), "#", 1))
    rest = F.substring_index(F.substring(rest, 4, 1 << 30), "?", 1)
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.substring(rest, F.length(host) + 1, F.lit(1 << 30)), F.lit(""))


def site_rules(table: DataFrame) -> list[Rule]:
    """Site rules from a table of ``site`` and ``verdict``, which fits on one machine; rows with a null are no rules."""
    rows = table.select("site", "verdict").dropna().distinct()
    return [site_rule(row.site, row.verdict) for row in rows.toLocalIterator()]


def word_counts(addresses: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many times each word of the rules occurs in ``address``; as many rows as the rules have words."""
    wanted = addresses.sparkSession.createDataFrame([(word,) for word in {w for r in rules for w in r.words}], "word string")
    words = addresses.select(F.explode(F.split("address", r"[\W_]+")).alias("word"))
    return dict(words.join(F.broadcast(wanted), "word").groupBy("word").count().toLocalIterator())


class Index:
    """Rules filed under their rarest word, ties by code point; rules without a word under the empty string.

    Patterns are compiled when a URL first needs them, and stay compiled in that worker.
    """

    def __init__(self, rules: list[Rule], counts: dict[str, int]) -> None:
        self.rules: dict[str, list[Rule]] = defaultdict(list)
        self.patterns: dict[str, re.Pattern] = {}
        for rule in rules:
            self.rules[min(rule.words, key=lambda word: (counts.get(word, 0), word), default="")].append(rule)

    def fits(self, rule: Rule, address: str) -> bool:
        if rule.pattern not in self.patterns:
            self.patterns[rule.pattern] = re.compile(rule.pattern)
        return self.patterns[rule.pattern].match(address) is not None

    def winner(self, address: str) -> Rule | None:
        """The highest rule that fits, by rank and then by verdict."""
        candidates = (rule for word in {"", *_WORD.findall(address)} for rule in self.rules.get(word, ()))
        return max((rule for rule in candidates if self.fits(rule, address)),
                   key=lambda rule: (rule.rank, rule.verdict), default=None)


def judge(address: Column, index: Broadcast[Index], default: str = "allow") -> Column:
    """The winning rule's name and verdict for each host plus path; ``default`` where none fits."""
    @F.arrow_udf("rule string, verdict string")
    def judged(column: pa.Array) -> pa.Array:
        best = [index.value.winner(text) for text in column.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([rule and rule.name for rule in best], pa.string()),
                                           pa.array([rule.verdict if rule else default for rule in best], pa.string())],
                                          ["rule", "verdict"])

    return judged(address)


def judge_urls(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Columns of ``urls`` besides ``url`` as the struct ``row``, with host, path, rule and verdict.

    A null URL, or one without ``://``, has an empty host and path and gets the default verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns if c != "url"]).alias("row"),
                        host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))
    index = urls.sparkSession.sparkContext.broadcast(Index(rules, word_counts(parts.select("address"), rules)))
    return parts.withColumn("judged", judge(F.col("address"), index)).select("row", "host", "path", "judged.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl takes each page, by the site rules and then by the words of its host."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + WORD_RULES).select("row.page_id", "host", "path", "rule", "verdict")
