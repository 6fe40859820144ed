"""Literature jobs: trusted papers, papers by disorder, keyword views.

``name(spark, root)`` functions return results as lazy DataFrames; the
``run_*`` functions persist them in their layer and report row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.functions.text import with_flattened
from mindlake.operators import papers as ops
from mindlake.sources.files import scan_json_lines
from mindlake.sources.sinks import write_json, write_partitioned
from mindlake.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

# Landed full-text article objects: Title and Abstract are read as raw text,
# so a nested list or object arrives as its JSON text for flattening.
ARTICLE_OBJECT_SCHEMA = ("PMC_ID string, Title string, Abstract string, Year string, "
                         "`Disorders Found` array<string>")
LANDED_ARTICLES = ("PMC_ID string, Title string, Abstract string, Year string, "
                   "disorders_found array<string>, object_name string")
# Landed search results: one JSON array of papers per keyword file.
SEARCH_OBJECT_SCHEMA = ("title string, publicationDate string, authors string, abstract string, "
                        "paperId string")


def read_landed_articles(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``pmc_<id>_<ts>.json`` objects in the ``article_docs`` shape."""
    from mindlake.sources.files import scan_json_documents

    docs = scan_json_documents(spark, path, ARTICLE_OBJECT_SCHEMA)
    return docs.select(F.regexp_extract("object_key", r"(data/json/pmc/[^/]*)$", 1).alias("object_key"),
                       "PMC_ID", "Title", "Abstract", "Year",
                       F.coalesce(F.col("`Disorders Found`"), F.array().cast("array<string>"))
                       .alias("disorders_found"))


def read_landed_search_papers(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``semantic_scholar_<keyword>_<ts>.json`` arrays in the ``search_docs`` shape."""
    from mindlake.sources.files import scan_json_documents

    docs = scan_json_documents(spark, path, SEARCH_OBJECT_SCHEMA)
    return docs.select(F.regexp_extract("object_key", r"(data/json/semantic_scholar/[^/]*)$", 1)
                       .alias("object_key"), "title", "publicationDate", "authors", "abstract", "paperId")


def landed_articles(spark: SparkSession, landing: str) -> DataFrame:
    """Articles that ingest runs landed under ``landing``, in the ``article_docs`` shape."""
    docs = scan_json_lines(spark, f"{landing}/data/json/pmc/*", LANDED_ARTICLES)
    return docs.select(F.concat(F.lit("data/json/pmc/"), "object_name").alias("object_key"), "PMC_ID", "Title",
                       "Abstract", "Year",
                       F.coalesce("disorders_found", F.array().cast("array<string>")).alias("disorders_found"))


def landed_search_papers(spark: SparkSession, landing: str) -> DataFrame:
    """Papers that search runs landed under ``landing``, in the ``search_docs`` shape."""
    docs = scan_json_lines(spark, f"{landing}/data/json/semantic_scholar", "object_name string, body string")
    papers = F.from_json("body", f"array<struct<{SEARCH_OBJECT_SCHEMA}>>")
    return docs.select(F.concat(F.lit("data/json/semantic_scholar/"), "object_name").alias("object_key"),
                       F.inline(papers))


def clean_fulltext_papers(spark: SparkSession, root: str) -> DataFrame:
    """One trusted row per full-text article id."""
    return ops.clean_fulltext(read_table(spark, root, "article_docs"))


def clean_search_papers(spark: SparkSession, root: str) -> DataFrame:
    """One trusted row per search-result paper id, tagged with its keyword."""
    return ops.clean_search(read_table(spark, root, "search_docs"))


def papers_by_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Both trusted paper tables fanned out to one row per disorder tag."""
    union = ops.union_papers(clean_fulltext_papers(spark, root), clean_search_papers(spark, root))
    return ops.explode_disorders(union)


def dropped_paper_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed paper records that never reach the trusted tables, with the reason."""
    articles = read_table(spark, root, "article_docs").select(
        "object_key", F.col("PMC_ID").alias("paperId"), F.col("Abstract").alias("abstract"))
    searches = read_table(spark, root, "search_docs").select("object_key", "paperId", "abstract")
    return ops.dropped_records(articles, "fulltext").unionByName(ops.dropped_records(searches, "search"))


def cross_source_paper_matches(spark: SparkSession, root: str) -> DataFrame:
    """Full-text and search papers sharing the same normalised, non-empty title."""
    return ops.title_matches(clean_fulltext_papers(spark, root), clean_search_papers(spark, root))


def flatten_nested_text(spark: SparkSession, root: str) -> DataFrame:
    """Article abstracts with nested JSON turned into plain text (no normalisation)."""
    docs = read_table(spark, root, "article_docs").select("object_key", "Abstract")
    return with_flattened(docs, "Abstract", "text").select("object_key", "text")


def paper_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Every search keyword that found each paper, and how many result rows it has.

    The keyword set of one paper is bounded by the number of search keywords,
    so collecting it per paper is safe.
    """
    rows = ops.keyword_rows(read_table(spark, root, "search_docs"))
    return rows.groupBy("paperId").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords"),
        F.count(F.lit(1)).alias("files"),
    )


def approx_distinct_papers_per_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct papers per search keyword (HyperLogLog++ sketch)."""
    rows = ops.keyword_rows(read_table(spark, root, "search_docs"))
    return rows.groupBy("keyword").agg(
        F.approx_count_distinct("paperId", rsd=DISTINCT_RSD).cast("double").alias("papers"))


def run_clean_papers(spark: SparkSession, root: str, landing: str, trusted: str) -> dict[str, int]:
    """Write both trusted paper tables as JSON Lines; report raw and cleaned counts.

    The documents are those of the tables under ``root`` and those that ingest
    runs landed under ``landing``.
    """
    articles = read_table(spark, root, "article_docs").unionByName(landed_articles(spark, landing))
    searches, found = read_table(spark, root, "search_docs"), landed_search_papers(spark, landing)
    return {
        "raw_fulltext": articles.count(),
        "raw_search": searches.count() + found.count(),
        "clean_fulltext_papers": write_json(ops.clean_fulltext(articles), f"{trusted}/papers/fulltext"),
        "clean_search_papers": write_json(ops.clean_search(searches, found), f"{trusted}/papers/search"),
    }


def trusted_papers_by_disorder(spark: SparkSession, trusted: str) -> DataFrame:
    """The written trusted paper tables fanned out to one row per disorder tag."""
    schema = "paperId string, title string, authors string, abstract string, year int, disorders string"
    full = spark.read.schema(schema).json(f"{trusted}/papers/fulltext")
    search = spark.read.schema(schema).json(f"{trusted}/papers/search")
    return ops.explode_disorders(ops.union_papers(full, search))


def run_papers_by_disorder(spark: SparkSession, trusted: str, exploitation: str) -> int:
    """Fan the trusted paper tables out by disorder, replacing the whole table.

    Reads the written trusted tables, so this stage's lineage starts there.
    """
    return write_partitioned(trusted_papers_by_disorder(spark, trusted), f"{exploitation}/papers_by_disorder", ["disorder"], "json")


# The same result stated in SQL (DuckDB): keywords that found each search-result paper.
PAPER_KEYWORDS_SQL = """
WITH rows AS (
    SELECT trim(paperId) AS paperId,
           url_decode(url_decode(regexp_extract(object_key, 'semantic_scholar_(.*?)_[0-9]{8}', 1))) AS keyword
    FROM search_docs WHERE paperId IS NOT NULL
)
SELECT paperId, list_sort(list_distinct(list(keyword))) AS keywords, count(*) AS files
FROM rows GROUP BY paperId
"""
