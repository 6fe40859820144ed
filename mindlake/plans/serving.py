"""Serving views: the per-disorder report and its parts.

A reader picks a canonical disorder name; every view resolves it to its
serving-lexicon variants and selects the published rows labelled with any of
them.  On published (partitioned) tables the variant filter is a partition
filter, so only matching partitions are read.  Each ``name(spark, root)``
function derives the published rows from the landed tables; the
``*_from`` functions take already-published DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mindlake.functions.lexicon import Lexicon, canonical_of_label, label_matches, load_preset
from mindlake.functions.text import join_values, percent_decode, title_case
from mindlake.operators.relational import union_all, union_distinct
from mindlake.plans import literature, neuro, statistics
from mindlake.plans.live import batch_mention_counts
from mindlake.session import scratch_dir
from mindlake.sources.sinks import write_partitioned
from mindlake.sources.tables import table_path

LATEST_ARTICLES = 5


def serving_lexicon(spark: SparkSession, root: str) -> Lexicon:
    return load_preset(spark, table_path(root, "term_map"), "serving")


# --- building blocks on published tables -------------------------------------

def partition_labels(tables: list[DataFrame], key: str = "disorder") -> DataFrame:
    """Distinct non-null partition labels over several published tables."""
    return union_distinct([t.select(F.col(key).alias("label")).where(F.col("label").isNotNull())
                           for t in tables])


def menu_from(labels: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Canonical names of labels: decoded once, matched ignoring case; unknown labels dropped."""
    canonical = canonical_of_label(percent_decode(F.col("label")), lexicon)
    return labels.select(canonical.alias("canonical")).where(F.col("canonical").isNotNull()).distinct()


def select_disorder(df: DataFrame, lexicon: Lexicon, canonical: str, key: str = "disorder") -> DataFrame:
    """Rows labelled with any variant of ``canonical``; an unknown name selects nothing."""
    return df.where(label_matches(F.col(key), lexicon, canonical))


def articles_per_year_from(papers: DataFrame) -> DataFrame:
    return (papers.where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("count")))


def latest_articles_from(papers: DataFrame, n: int = LATEST_ARTICLES) -> DataFrame:
    """The ``n`` newest papers (year descending, nulls last, then id and title) ranked 1..n."""
    order = [F.col("year").desc_nulls_last(), F.col("paperId").asc_nulls_last(), F.col("title").asc_nulls_last()]
    top = papers.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
    return ranked.select(
        "rank", "paperId",
        F.coalesce(title_case(F.col("title")), F.lit("No Title")).alias("title"),
        F.coalesce(F.col("year").cast("string"), F.lit("n.d.")).alias("year"),
    )


def dataset_listing_from(datasets: DataFrame) -> DataFrame:
    return datasets.select(
        "folder", "dataset_id", "name", "species",
        join_values("modalities").alias("modality"),
        "studyDesign", "studyDomain",
        F.coalesce(F.substring("date", 1, 10), F.lit("")).alias("date"),
    )


# --- views over the landed tables ------------------------------------------------

def disorder_menu(spark: SparkSession, root: str) -> DataFrame:
    """Canonical disorder names offered by the report."""
    labels = partition_labels([
        statistics.prevalence_by_disorder(spark, root),
        literature.papers_by_disorder(spark, root),
        neuro.datasets_by_disorder(spark, root),
    ])
    return menu_from(labels, serving_lexicon(spark, root))


def papers_for_disorder(spark: SparkSession, root: str, canonical: str = "anxiety") -> DataFrame:
    """Published paper rows labelled with any variant of ``canonical``."""
    papers = select_disorder(literature.papers_by_disorder(spark, root), serving_lexicon(spark, root), canonical)
    return papers.select("paperId", "title", "authors", "abstract", "year", "disorder")


def articles_per_year(spark: SparkSession, root: str, canonical: str = "anxiety") -> DataFrame:
    """Paper rows per year for one canonical disorder."""
    return articles_per_year_from(papers_for_disorder(spark, root, canonical))


def latest_articles(spark: SparkSession, root: str, canonical: str = "anxiety") -> DataFrame:
    """The five newest papers for one canonical disorder, with display titles."""
    return latest_articles_from(papers_for_disorder(spark, root, canonical))


def dataset_listing(spark: SparkSession, root: str, canonical: str = "adhd") -> DataFrame:
    """Imaging datasets tagged with one canonical disorder, as a browse table."""
    datasets = select_disorder(neuro.datasets_by_disorder(spark, root), serving_lexicon(spark, root), canonical)
    return dataset_listing_from(datasets)


def countries_for_disorder(spark: SparkSession, root: str, canonical: str = "depression") -> DataFrame:
    """Distinct places with prevalence rows for one canonical disorder."""
    rows = select_disorder(statistics.prevalence_by_disorder(spark, root), serving_lexicon(spark, root), canonical)
    return rows.select("Entity").where(F.col("Entity").isNotNull()).distinct()


def disorder_overview(spark: SparkSession, root: str, mention_counts: DataFrame | None = None) -> DataFrame:
    """One summary row per serving disorder: papers, datasets, mentions, mean prevalence.

    Mention totals default to the batch recount, which equals the live totals.
    """
    lexicon = serving_lexicon(spark, root)
    names = spark.createDataFrame([(c,) for c in lexicon.canonicals()], "canonical string")

    def by_canonical(df: DataFrame) -> DataFrame:
        return df.withColumn("canonical", canonical_of_label(F.col("disorder"), lexicon)) \
            .where(F.col("canonical").isNotNull())

    papers = by_canonical(literature.papers_by_disorder(spark, root)).groupBy("canonical").agg(
        F.countDistinct("paperId").alias("papers"))
    datasets = by_canonical(neuro.datasets_by_disorder(spark, root)).groupBy("canonical").agg(
        F.countDistinct("folder", "dataset_id").alias("datasets"))
    prevalence = by_canonical(statistics.prevalence_by_disorder(spark, root)).groupBy("canonical").agg(
        F.avg("percentage").alias("mean_percentage"))
    counts = mention_counts if mention_counts is not None else batch_mention_counts(spark, root)
    mentions = counts.select(F.col("disorder").alias("canonical"), F.col("count").alias("mentions"))
    out = (names.join(papers, "canonical", "left").join(datasets, "canonical", "left")
           .join(mentions, "canonical", "left").join(prevalence, "canonical", "left"))
    return out.select(
        "canonical",
        F.coalesce("papers", F.lit(0)).cast("long").alias("papers"),
        F.coalesce("datasets", F.lit(0)).cast("long").alias("datasets"),
        F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
        "mean_percentage",
    )


def disorder_report(spark: SparkSession, root: str, canonical: str = "anxiety",
                    entity: str = "world") -> DataFrame:
    """The per-disorder report as one table of ``section, item`` rows.

    Sections: ``menu``, ``series`` (prevalence over time in ``entity``),
    ``countries``, ``articles_per_year``, ``latest_articles`` and
    ``datasets``; each item is its row as JSON.
    """
    parts = report_sections(spark, root, canonical, entity)
    out = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("item"))
        out = rows if out is None else out.unionByName(rows)
    return out


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three published tables derived once and checkpointed, for views that share them.

    A reliable checkpoint under the session's checkpoint folder cuts lineage,
    so several sections read stored rows instead of re-deriving them.
    """
    from mindlake.session import checkpoint_root

    checkpoint_root(spark)
    return {
        "prevalence": statistics.prevalence_by_disorder(spark, root).checkpoint(eager=True),
        "papers": literature.papers_by_disorder(spark, root).checkpoint(eager=True),
        "datasets": neuro.datasets_by_disorder(spark, root).checkpoint(eager=True),
    }


def report_sections(spark: SparkSession, root: str, canonical: str, entity: str) -> dict[str, DataFrame]:
    """Each section of the per-disorder report as its own DataFrame."""
    from mindlake.functions.text import normalize_value

    lexicon = serving_lexicon(spark, root)
    tables = published_tables(spark, root)
    prevalence = select_disorder(tables["prevalence"], lexicon, canonical)
    papers = select_disorder(tables["papers"], lexicon, canonical).select(
        "paperId", "title", "authors", "abstract", "year", "disorder")
    datasets = select_disorder(tables["datasets"], lexicon, canonical)
    series = prevalence.where((F.col("Entity") == normalize_value(entity)) & F.col("Year").isNotNull())
    return {
        "menu": menu_from(partition_labels(list(tables.values())), lexicon),
        "series": series.select("source_file", "line_no", "Year", "percentage"),
        "countries": prevalence.select("Entity").where(F.col("Entity").isNotNull()).distinct(),
        "articles_per_year": articles_per_year_from(papers),
        "latest_articles": latest_articles_from(papers),
        "datasets": dataset_listing_from(datasets),
    }


def unmapped_disorder_labels(spark: SparkSession, root: str) -> DataFrame:
    """Published disorder labels that no serving-lexicon variant names, with their source.

    These labels are hidden from the report; listing them shows which lexicon
    entries are missing (for example, keywords of papers never served).
    """
    lexicon = serving_lexicon(spark, root)
    sources = {
        "prevalence": statistics.prevalence_by_disorder(spark, root),
        "papers": literature.papers_by_disorder(spark, root),
        "datasets": neuro.datasets_by_disorder(spark, root),
    }
    out = None
    for name, df in sources.items():
        labels = df.select(F.col("disorder").alias("label")).where(F.col("label").isNotNull()).distinct()
        rows = labels.select(F.lit(name).alias("source"), "label",
                             canonical_of_label(percent_decode(F.col("label")), lexicon).alias("_c"))
        rows = rows.where(F.col("_c").isNull()).drop("_c")
        out = rows if out is None else out.unionByName(rows)
    return out


# --- serving from the published lake ------------------------------------------

PUBLISHED_PAPERS = ("paperId string, title string, authors string, abstract string, year int, "
                    "disorders string, disorder string")
PUBLISHED_DATASETS = ("dataset_id string, name string, modalities array<string>, studyDesign string, "
                      "studyDomain string, species string, date string, folder string, disorder string")
PUBLISHED_PREVALENCE = ("source_file string, line_no int, Entity string, Code string, Year int, "
                        "percentage double, TotalPercentageOfPopulation double, Unemployment double, "
                        "SuicideDeathsRate double, disorder string")


def lake_menu(spark: SparkSession, exploitation: str, lexicon: Lexicon) -> DataFrame:
    """The report menu from the published tables' partition labels (directory listings only)."""
    from mindlake.sources.files import list_partition_values

    labels = [list_partition_values(spark, f"{exploitation}/{t}", "disorder")
              for t in ("prevalence_by_disorder", "papers_by_disorder")]
    for folder_dir in list_partition_values(spark, f"{exploitation}/datasets_by_disorder", "folder").collect():
        labels.append(list_partition_values(
            spark, f"{exploitation}/datasets_by_disorder/folder={folder_dir.folder}", "disorder"))
    return menu_from(partition_labels(labels), lexicon)


def lake_sections(spark: SparkSession, exploitation: str, lexicon: Lexicon, canonical: str,
                  entity: str) -> dict[str, DataFrame]:
    """The per-disorder report read from the published lake.

    Every table is read with a filter on its ``disorder`` partition column,
    so only the partitions of the chosen disorder's variants are scanned.
    """
    from mindlake.functions.text import normalize_value
    from mindlake.sources.files import scan_partitions

    variants = [v.lower() for v in lexicon.variants_of(canonical)]
    papers = scan_partitions(spark, f"{exploitation}/papers_by_disorder", "disorder", variants,
                             "json", PUBLISHED_PAPERS)
    datasets = scan_partitions(spark, f"{exploitation}/datasets_by_disorder", "disorder", variants,
                               "json", PUBLISHED_DATASETS)
    prevalence = scan_partitions(spark, f"{exploitation}/prevalence_by_disorder", "disorder", variants,
                                 "parquet", PUBLISHED_PREVALENCE)
    series = prevalence.where((F.col("Entity") == normalize_value(entity)) & F.col("Year").isNotNull())
    papers = papers.select("paperId", "title", "authors", "abstract", "year", "disorder")
    return {
        "menu": lake_menu(spark, exploitation, lexicon),
        "series": series.select("source_file", "line_no", "Year", "percentage"),
        "countries": prevalence.select("Entity").where(F.col("Entity").isNotNull()).distinct(),
        "articles": papers,
        "articles_per_year": articles_per_year_from(papers),
        "latest_articles": latest_articles_from(papers),
        "datasets": dataset_listing_from(datasets),
    }


def publish_tables(spark: SparkSession, root: str, exploitation: str) -> None:
    """Write the three tables that the report reads, partitioned by disorder."""
    write_partitioned(statistics.prevalence_by_disorder(spark, root), f"{exploitation}/prevalence_by_disorder",
                      ["disorder"], "parquet")
    write_partitioned(literature.papers_by_disorder(spark, root), f"{exploitation}/papers_by_disorder",
                      ["disorder"], "json")
    write_partitioned(neuro.datasets_by_disorder(spark, root), f"{exploitation}/datasets_by_disorder",
                      ["folder", "disorder"], "json")


def published_report(spark: SparkSession, exploitation: str, lexicon: Lexicon, canonical: str,
                     entity: str) -> DataFrame:
    """The report of one disorder and place as ``section, item, value`` rows, from the published tables only."""
    parts = lake_sections(spark, exploitation, lexicon, canonical, entity)
    papers = parts["articles"].agg(F.count(F.lit(1)).alias("n"))
    entries = [("menu", parts["menu"], "canonical", None), ("place", parts["countries"], "Entity", None),
               ("series", parts["series"], "Year", "percentage"), ("papers", papers, None, "n"),
               ("year", parts["articles_per_year"], "year", "count"),
               ("latest", parts["latest_articles"], "title", "rank"), ("dataset", parts["datasets"], "dataset_id", None)]

    def column(name, kind):
        return (F.col(name) if name else F.lit(None)).cast(kind)

    return union_all([df.select(F.lit(section).alias("section"), column(item, "string").alias("item"),
                                column(value, "double").alias("value")) for section, df, item, value in entries])


def serve_published_report(spark: SparkSession, root: str, canonical: str = "depression",
                           entity: str = "world") -> DataFrame:
    """Publish the tables under ``root`` to a new folder and serve one disorder's report from them."""
    exploitation = scratch_dir(spark, "published")
    publish_tables(spark, root, exploitation)
    return published_report(spark, exploitation, serving_lexicon(spark, root), canonical, entity)
