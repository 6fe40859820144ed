"""Statistics jobs: prevalence and therapy-survey tables.

Each ``name(spark, root)`` function reads the landed tables under ``root``
and returns the job's result as a lazy DataFrame; the ``write_*`` functions
persist a result in its layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mindlake.functions.lexicon import load_preset
from mindlake.functions.text import normalize_text, normalize_value
from mindlake.operators import statistics as ops
from mindlake.operators.relational import top_n_per_group
from mindlake.sources.tables import read_table, table_path

COUNTRY_KINDS = ("country", "region")
STATE_KINDS = ("state",)


def clean_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Trusted prevalence rows: repeats dropped, text normalised, cells typed."""
    return ops.clean_prevalence_rows(read_table(spark, root, "stat_rows"))


def clean_therapy_survey(spark: SparkSession, root: str) -> DataFrame:
    """Trusted therapy-survey rows with standard dates and clamped measures."""
    return ops.clean_survey_rows(read_table(spark, root, "survey_rows"))


def normalize_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every text cell of the raw prevalence rows normalised; no row removed."""
    raw = read_table(spark, root, "stat_rows")
    cells = [c for c in ops.PREVALENCE_CELLS if c in raw.columns]
    return raw.select("source_file", "line_no", *[normalize_text(c).alias(c) for c in cells])


def standardize_survey_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw survey Start and End as ``dd/MM/yyyy`` text or null."""
    return ops.standardize_dates(read_table(spark, root, "survey_rows"))


def invalid_numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of raw prevalence cells that should be numbers but are not."""
    return ops.invalid_cells(read_table(spark, root, "stat_rows"))


def unusable_sources(spark: SparkSession, root: str) -> DataFrame:
    """Prevalence source files the geographic job skips, with the reason."""
    raw = read_table(spark, root, "stat_rows")
    return ops.source_usability(ops.clean_prevalence_rows(raw), raw)


def prevalence_long(spark: SparkSession, root: str) -> DataFrame:
    return ops.unpivot_disorders(clean_prevalence(spark, root))


def prevalence_by_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned prevalence unpivoted to one row per disorder measure."""
    return prevalence_long(spark, root)


def _lookup(spark: SparkSession, root: str, kinds) -> DataFrame:
    return ops.continent_lookup(read_table(spark, root, "place_map"), kinds)


def assign_continent(spark: SparkSession, root: str) -> DataFrame:
    """Continent of each distinct cleaned prevalence entity (``Unknown`` if not found)."""
    entities = clean_prevalence(spark, root).select("Entity").where(F.col("Entity").isNotNull()).distinct()
    out = ops.assign_continent(entities, "Entity", _lookup(spark, root, COUNTRY_KINDS), "continent")
    return out.select("Entity", "continent")


def statistics_by_geography(spark: SparkSession, root: str) -> DataFrame:
    """Prevalence aggregated by entity, continent and year."""
    clean = ops.assign_continent(clean_prevalence(spark, root), "Entity", _lookup(spark, root, COUNTRY_KINDS))
    return ops.aggregate_entity_year(clean)


def survey_by_geography(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned survey rows with continent (by state) and year (from the period)."""
    return ops.survey_geography(clean_therapy_survey(spark, root), _lookup(spark, root, STATE_KINDS))


def prevalence_context_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely each disorder's prevalence goes with unemployment and with suicide rates."""
    return ops.context_correlations(clean_prevalence(spark, root))


def continent_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean prevalence per continent, year and disorder across entities."""
    long = ops.assign_continent(prevalence_long(spark, root), "Entity", _lookup(spark, root, COUNTRY_KINDS))
    rows = long.where(F.col("Year").isNotNull() & F.col("Entity").isNotNull())
    return rows.groupBy("Continent", "Year", "disorder").agg(
        F.avg("percentage").alias("mean_percentage"),
        F.countDistinct("Entity").alias("entities"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_countries_per_disorder(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` entities with the highest mean prevalence per disorder and year."""
    long = prevalence_long(spark, root).where(
        F.col("Year").isNotNull() & F.col("Entity").isNotNull() & F.col("percentage").isNotNull())
    means = long.groupBy("disorder", "Year", "Entity").agg(F.avg("percentage").alias("mean_percentage"))
    ranked = top_n_per_group(means, ["disorder", "Year"],
                             [F.col("mean_percentage").desc(), F.col("Entity").asc()], n, rank_col="rank")
    return ranked.select("disorder", "Year", F.col("rank").cast("int"), "Entity", "mean_percentage")


def country_prevalence_series(spark: SparkSession, root: str, entity: str = "world",
                              disorder: str = "depression") -> DataFrame:
    """Prevalence over time of one canonical disorder in one place."""
    serving = load_preset(spark, table_path(root, "term_map"), "serving")
    labels = {v.lower() for v in serving.variants_of(disorder)}
    measures = tuple(m for m in ops.DISORDER_MEASURES if m.lower() in labels)
    clean = clean_prevalence(spark, root)
    chosen = clean.where((F.col("Entity") == normalize_value(entity)) & F.col("Year").isNotNull())
    # Only the disorder's own measures are unpivoted; an unknown disorder has none.
    rows = ops.unpivot_disorders(chosen, measures) if measures else prevalence_long(spark, root).limit(0)
    return rows.select("source_file", "line_no", "Year", "percentage")


def approx_prevalence_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of prevalence per disorder label.

    ``percentile_approx`` keeps a bounded sketch per group whose rank error is
    at most ``1/accuracy`` of the group size, merged map-side.
    """
    long = prevalence_long(spark, root).where(F.col("percentage").isNotNull())
    q = F.percentile_approx("percentage", [0.5, 0.9], accuracy)
    return (long.groupBy("disorder").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("disorder", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# The same result stated in SQL (DuckDB): raw prevalence cells that should be numbers but are not.
INVALID_NUMERIC_CELLS_SQL = """
WITH cells AS (
    UNPIVOT (SELECT source_file, line_no, Year, AlcoholUseDisorders, DrugUseDisorders,
                    DepressiveDisorders, BipolarDisorder, AnxietyDisorders, EatingDisorders,
                    Schizophrenia, TotalPercentageOfPopulation, Unemployment, SuicideDeathsRate
             FROM stat_rows)
    ON Year, AlcoholUseDisorders, DrugUseDisorders, DepressiveDisorders, BipolarDisorder,
       AnxietyDisorders, EatingDisorders, Schizophrenia, TotalPercentageOfPopulation,
       Unemployment, SuicideDeathsRate
    INTO NAME "column" VALUE value
),
checked AS (
    SELECT *, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS v FROM cells
)
SELECT source_file, line_no, "column", value FROM checked
WHERE v NOT IN ('', 'na', 'n/a', 'null', 'nan')
  AND (NOT regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       OR ("column" = 'Year' AND TRY_CAST(v AS DOUBLE) <> floor(TRY_CAST(v AS DOUBLE))))
"""


def prevalence_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean prevalence per entity, disorder and year with the change since the previous year on record.

    Rows are first reduced to one per (Entity, disorder, Year), so the window
    over each entity's years is as long as its history, however many files
    repeat it.
    """
    long = prevalence_long(spark, root).where(
        F.col("Entity").isNotNull() & F.col("Year").isNotNull() & F.col("percentage").isNotNull())
    yearly = long.groupBy("Entity", "disorder", "Year").agg(F.avg("percentage").alias("mean_percentage"))
    w = Window.partitionBy("Entity", "disorder").orderBy("Year")
    prev_year = F.lag("Year").over(w)
    prev_value = F.lag("mean_percentage").over(w)
    return yearly.select("Entity", "disorder", "Year", "mean_percentage",
                         prev_year.alias("previous_year"),
                         (F.col("mean_percentage") - prev_value).alias("change"))


def survey_continent_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean therapy-survey measures per continent and year, with the number of rows behind them."""
    rows = survey_by_geography(spark, root)
    return rows.groupBy("Continent", "Year").agg(
        *[F.avg(c).alias(f"{c}_mean") for c in ops.SURVEY_MEASURES],
        F.count(F.lit(1)).alias("rows"),
    )
