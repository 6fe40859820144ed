"""Disorder lexicons and the expressions that match them.

A lexicon maps surface variants to canonical disorder names.  Presets live in
the ``term_map`` lookup table (``stream``, ``serving``, ``dataset``,
``article``).  A lexicon is a few dozen entries, so it is read once and compiled
into native Spark expressions: one ``contains`` or ``rlike`` per variant,
evaluated inside generated code with no join and no shuffle.  ``term_index``
matches vocabularies that are too large for that.

Four matching rules exist and are kept apart:

* first whole-word term in priority order (dataset titles)
* every substring term (article text)
* canonical names mentioned as substrings, once each (posts)
* exact, case-insensitive label lookup (serving)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A character that continues a word: letters, digits (any script) or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class Lexicon:
    """Ordered ``(canonical, variant, priority)`` entries of one preset."""

    entries: tuple[tuple[str, str, int], ...]

    @classmethod
    def from_pairs(cls, pairs) -> "Lexicon":
        """Build from ``(canonical, variant)`` or ``(canonical, variant, priority)``."""
        rows = []
        for i, pair in enumerate(pairs):
            canonical, variant = pair[0], pair[1]
            priority = pair[2] if len(pair) > 2 else i
            rows.append((canonical, variant, int(priority)))
        return cls(tuple(sorted(rows, key=lambda r: (r[2], r[0], r[1]))))

    def canonicals(self) -> list[str]:
        """Canonical names in priority order, each once."""
        seen: dict[str, None] = {}
        for canonical, _, _ in self.entries:
            seen.setdefault(canonical, None)
        return list(seen)

    def variants_of(self, canonical: str) -> list[str]:
        return [v for c, v, _ in self.entries if c == canonical]

    def variants(self) -> list[str]:
        """Variants in priority order, each once."""
        seen: dict[str, None] = {}
        for _, variant, _ in self.entries:
            seen.setdefault(variant, None)
        return list(seen)

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.entries),
                                     "canonical string, variant string, priority int")


def lexicon_from_table(term_map: DataFrame, preset: str) -> Lexicon:
    """Read one preset of a ``term_map`` table; its length is set by the vocabulary, not by the data."""
    rows = (term_map.where(F.col("preset") == preset)
            .select("canonical", "variant", "priority").collect())
    return Lexicon(tuple(sorted(((r.canonical, r.variant, int(r.priority)) for r in rows),
                                key=lambda r: (r[2], r[0], r[1]))))


def whole_word_pattern(term: str) -> str:
    """Java regex matching ``term`` not preceded or followed by a word character."""
    quoted = term.replace("\\E", "\\E\\\\E\\Q")
    return f"(?<!{_WORD_CHAR})\\Q{quoted}\\E(?!{_WORD_CHAR})"


def first_whole_word_term(text: Column, lexicon: Lexicon) -> Column:
    """Canonical name of the first variant, in priority order, found as a whole word."""
    return F.coalesce(*[F.when(text.rlike(whole_word_pattern(v)), F.lit(c))
                        for c, v, _ in lexicon.entries], F.lit(None).cast("string"))


# Placeholder for "no match" inside hit arrays; removed with array_remove,
# which (unlike a lambda filter) is compiled by whole-stage code generation.
_NO_HIT = ""


def _hits(pairs) -> Column:
    items = [F.when(test, F.lit(name)).otherwise(F.lit(_NO_HIT)) for test, name in pairs]
    if not items:
        return F.array().cast("array<string>")
    return F.array_remove(F.array(*items), _NO_HIT)


def substring_terms(text: Column, lexicon: Lexicon) -> Column:
    """Every variant that occurs in ``text`` as a substring, in priority order, each once."""
    return _hits([(text.contains(v), v) for v in lexicon.variants()])


def mentioned_canonicals(text: Column, lexicon: Lexicon) -> Column:
    """Canonical names with any variant occurring in ``text``, each once, in priority order.

    Pass ``text`` as a column computed once (not an expression), so every
    variant test reads the same lower-cased value.
    """
    pairs = []
    for canonical in lexicon.canonicals():
        found = None
        for variant in lexicon.variants_of(canonical):
            test = text.contains(variant)
            found = test if found is None else (found | test)
        pairs.append((found, canonical))
    return _hits(pairs)


def canonical_of_label(label: Column, lexicon: Lexicon) -> Column:
    """Canonical name whose variant equals ``label`` ignoring case; null if unknown."""
    mapping = {}
    for canonical, variant, _ in lexicon.entries:
        mapping.setdefault(variant.lower(), canonical)
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.lower(label))


def label_matches(label: Column, lexicon: Lexicon, canonical: str) -> Column:
    """True when ``label`` equals one of ``canonical``'s variants ignoring case."""
    variants = [v.lower() for v in lexicon.variants_of(canonical)]
    if not variants:
        return F.lit(False)
    return F.lower(label).isin(variants)


_preset_cache: dict[tuple, Lexicon] = {}


def _table_version(spark: SparkSession, path: str) -> tuple | None:
    """Modification time and size of a table path, to tell when it changed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    return (fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount())


def load_preset(spark: SparkSession, term_map_path: str, preset: str) -> Lexicon:
    """One preset of the term table at ``term_map_path``, read once per table version."""
    version = _table_version(spark, term_map_path)
    key = (term_map_path, preset, version)
    if version is None or key not in _preset_cache:
        lexicon = lexicon_from_table(spark.read.parquet(term_map_path), preset)
        if version is None:
            return lexicon
        _preset_cache[key] = lexicon
    return _preset_cache[key]
