"""Paper cleaning: full-text articles and search-result papers.

Both sources become the same trusted shape ``paperId, title, abstract, year,
disorders`` (search papers also carry ``authors``).  One row per paper id is
kept by a grouped ``min_by`` on an explicit total order, so the choice never
depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mindlake.functions.numbers import parse_decimal
from mindlake.functions.paths import ingest_timestamp, search_keyword
from mindlake.functions.text import join_values, normalize_text, strip_space, with_flattened, year_prefix
from mindlake.operators.relational import first_by

PAPER_COLUMNS = ("paperId", "title", "authors", "abstract", "year", "disorders")


def newest_key_first(object_key: Column) -> Column:
    """Sort key putting the object with the latest ``_yyyyMMdd_HHmmss`` first."""
    ts = F.regexp_replace(ingest_timestamp(object_key), "_", "").try_cast("long")
    return -F.coalesce(ts, F.lit(-1))


def clean_fulltext(article_docs: DataFrame) -> DataFrame:
    """One trusted row per full-text article id.

    Abstracts holding nested JSON are flattened to their text; title and
    abstract are normalised (null gives ``""``); the year is read through a
    number so ``2019.0`` is 2019 and ``No Date`` is null; tags are joined with
    ``", "``.  The newest landed object of an id wins.
    """
    rows = article_docs.select(
        "object_key",
        strip_space(F.col("PMC_ID")).alias("paperId"),
        "Title", "Abstract", "Year", "disorders_found",
    ).where(F.col("paperId").isNotNull() & F.col("Abstract").isNotNull())
    best = first_by(rows, ["paperId"], [newest_key_first(F.col("object_key")), F.col("object_key")])
    # Flatten in its own projection, so normalisation reads a computed column.
    best = with_flattened(best, "Abstract", "_flat")
    return best.select(
        "paperId",
        normalize_text("Title", null_as="").alias("title"),
        normalize_text("_flat", null_as="").alias("abstract"),
        parse_decimal(strip_space(F.col("Year"))).try_cast("int").alias("year"),
        join_values("disorders_found").alias("disorders"),
    )


def clean_search(search_docs: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One trusted row per search-result paper id, tagged with its search keyword.

    The newest result file wins; ties go to the smallest file name, then the
    smallest raw title, abstract and publication date (nulls first).  Papers of
    ``landed`` are newer than all of ``search_docs``; their ties go to the
    smallest keyword.
    """
    search_docs = search_docs.withColumn("_tie", F.struct(F.lit(1).alias("age"), F.lit("").alias("keyword")))
    if landed is not None:
        search_docs = search_docs.unionByName(landed.withColumn(
            "_tie", F.struct(F.lit(0).alias("age"), search_keyword("object_key").alias("keyword"))))
    rows = search_docs.select(
        "object_key", strip_space(F.col("paperId")).alias("paperId"),
        "title", "publicationDate", "authors", "abstract", "_tie",
    ).where(F.col("paperId").isNotNull() & F.col("abstract").isNotNull())
    best = first_by(rows, ["paperId"], [
        F.col("_tie.age"), newest_key_first(F.col("object_key")), F.col("_tie.keyword"), F.col("object_key"),
        F.col("title"), F.col("abstract"), F.col("publicationDate"),
    ])
    best = with_flattened(best, "abstract", "_flat")
    return best.select(
        "paperId",
        normalize_text("title", null_as="").alias("title"),
        "authors",
        normalize_text("_flat", null_as="").alias("abstract"),
        year_prefix("publicationDate").alias("year"),
        search_keyword("object_key").alias("disorders"),
    )


def dropped_records(docs: DataFrame, source: str) -> DataFrame:
    """Landed records (``object_key, paperId, abstract``) that cleaning leaves out, with the reason.

    The winner of an id is found on counts per id and object, so no text moves.
    """
    rows = docs.select("object_key", strip_space(F.col("paperId")).alias("paperId"),
                       F.when(F.col("paperId").isNull(), "no_id").when(F.col("abstract").isNull(), "no_abstract")
                       .alias("reason"))
    unusable = rows.where(F.col("reason").isNotNull())
    objects = rows.where(F.col("reason").isNull()).groupBy("paperId", "object_key").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(newest_key_first(F.col("object_key")), F.col("object_key"))
    winners = objects.groupBy("paperId").agg(F.min_by("object_key", order).alias("winner"))
    lost = F.col("n") - F.when(F.col("object_key") == F.col("winner"), 1).otherwise(0)
    superseded = (objects.join(winners, "paperId").withColumn("lost", lost).where(F.col("lost") > 0)
                  .select("object_key", "paperId", F.lit("superseded").alias("reason"),
                          F.explode(F.sequence(F.lit(1), F.col("lost")))).drop("col"))
    return unusable.unionByName(superseded).select(F.lit(source).alias("source"), "object_key", "paperId", "reason")


def union_papers(fulltext: DataFrame, search: DataFrame) -> DataFrame:
    """Both trusted paper tables in one shape; full-text papers have null authors."""
    full = fulltext.select("paperId", "title", F.lit(None).cast("string").alias("authors"),
                           "abstract", "year", "disorders")
    return full.unionByName(search.select(*PAPER_COLUMNS))


def explode_disorders(papers: DataFrame) -> DataFrame:
    """One row per disorder tag; an untagged paper gives one row with a null tag.

    Tags are split on a comma and optional white space, then trimmed and
    lower-cased; repeated tags give repeated rows.
    """
    tag = F.explode(F.split(F.col("disorders"), r",\s*")).alias("_tag")
    out = papers.select("*", tag)
    label = F.when(F.col("disorders") == "", F.lit(None).cast("string")).otherwise(F.lower(F.trim("_tag")))
    return out.select(*PAPER_COLUMNS, label.alias("disorder"))


def keyword_rows(search_docs: DataFrame) -> DataFrame:
    """``(paperId, keyword)`` per search-result row with an id."""
    return (search_docs.select(strip_space(F.col("paperId")).alias("paperId"),
                               search_keyword("object_key").alias("keyword"))
            .where(F.col("paperId").isNotNull()))


def title_matches(fulltext: DataFrame, search: DataFrame) -> DataFrame:
    """Pairs of full-text and search papers whose normalised titles are equal and not empty."""
    left = fulltext.where(F.col("title") != "").select(F.col("paperId").alias("fulltext_id"), "title")
    right = search.where(F.col("title") != "").select(F.col("paperId").alias("search_id"), "title")
    return left.join(right, "title").select("fulltext_id", "search_id", "title")
