"""Cleaning and shaping of the statistics tables.

Raw CSV cells arrive as text (``stat_rows`` for prevalence files,
``survey_rows`` for therapy-survey files).  Cleaning follows a fixed order:
drop exact repeats within a file first, then normalise text, then type the
cells.  Repeats are found before normalisation, so ``France`` and ``france``
both survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mindlake.functions.numbers import MISSING_TOKENS, DECIMAL_SHAPE, clip_range, parse_decimal, parse_whole
from mindlake.functions.text import normalize_text, parse_flexible_date, standardize_date, strip_space

# The seven disorder measures of a prevalence file, in file order.
DISORDER_MEASURES = (
    "AlcoholUseDisorders", "DrugUseDisorders", "DepressiveDisorders", "BipolarDisorder",
    "AnxietyDisorders", "EatingDisorders", "Schizophrenia",
)
# Context measures carried next to the disorders.
CONTEXT_MEASURES = ("TotalPercentageOfPopulation", "Unemployment", "SuicideDeathsRate")
PREVALENCE_MEASURES = DISORDER_MEASURES + CONTEXT_MEASURES
PREVALENCE_CELLS = ("Entity", "Code", "Year") + PREVALENCE_MEASURES

SURVEY_MEASURES = ("NoTherapy", "Therapy", "Medication")
SURVEY_CELLS = ("Indicator", "Group", "State", "Period", "Start", "End") + SURVEY_MEASURES

FILE_KEYS = ("source_file", "line_no")

def drop_repeated_lines(df: DataFrame, cells: list[str]) -> DataFrame:
    """Keep the smallest ``line_no`` of lines whose cells are all equal within a file.

    Null equals null.  A grouped aggregate combines repeats map-side, so a
    heavily repeated line never piles up in one task.
    """
    return (df.groupBy("source_file", *cells)
            .agg(F.min("line_no").alias("line_no"))
            .select("source_file", "line_no", *cells))


def normalize_cells(df: DataFrame, cells) -> DataFrame:
    """Normalise the given text cells (strip, lower-case, NFKC), nulls kept."""
    return df.select(*[normalize_text(c).alias(c) if c in cells else F.col(c) for c in df.columns])


def clean_prevalence_rows(stat_rows: DataFrame) -> DataFrame:
    """Typed, normalised prevalence rows; one per remaining line.

    Year becomes an int (whole values only), the ten measures doubles; text
    that is not a decimal number, and NaN, become null.  Only
    TotalPercentageOfPopulation is clamped to [0, 100].  A row whose Code and
    Year are both null is dropped.
    """
    cells = [c for c in PREVALENCE_CELLS if c in stat_rows.columns]
    deduped = drop_repeated_lines(stat_rows.select(*FILE_KEYS, *cells), cells)
    normal = normalize_cells(deduped, set(cells))
    typed = []
    for c in PREVALENCE_CELLS:
        if c == "Year":
            typed.append(parse_whole(F.col(c)).alias(c))
        elif c in PREVALENCE_MEASURES:
            v = parse_decimal(F.col(c))
            typed.append((clip_range(v) if c == "TotalPercentageOfPopulation" else v).alias(c))
        else:
            typed.append(F.col(c))
    out = normal.select(*FILE_KEYS, *typed)
    return out.where(F.col("Code").isNotNull() | F.col("Year").isNotNull())


def clean_survey_rows(survey_rows: DataFrame) -> DataFrame:
    """Cleaned therapy-survey rows with a valid date interval.

    Start and End become ``dd/MM/yyyy`` text (month/day/year tried first, then
    day/month/year, then ISO); the three measures become doubles clamped to
    [0, 100].  A row is kept only when both dates parse and End is not before
    Start.  Unknown extra columns pass through as normalised text.
    """
    cells = [c for c in survey_rows.columns if c not in FILE_KEYS]
    deduped = drop_repeated_lines(survey_rows.select(*FILE_KEYS, *cells), cells)
    normal = normalize_cells(deduped, set(cells))
    start = parse_flexible_date(F.col("Start"))
    end = parse_flexible_date(F.col("End"))
    shaped = normal.select(
        "*",
        start.alias("_start"),
        end.alias("_end"),
    ).where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_end") >= F.col("_start")))
    out = []
    for c in cells:
        if c == "Start":
            out.append(F.date_format("_start", "dd/MM/yyyy").alias(c))
        elif c == "End":
            out.append(F.date_format("_end", "dd/MM/yyyy").alias(c))
        elif c in SURVEY_MEASURES:
            out.append(clip_range(parse_decimal(F.col(c))).alias(c))
        else:
            out.append(F.col(c))
    return shaped.select(*FILE_KEYS, *out)


def standardize_dates(survey_rows: DataFrame, cols=("Start", "End")) -> DataFrame:
    """Every raw date value rewritten as ``dd/MM/yyyy`` or null; no row removed."""
    return survey_rows.select(*FILE_KEYS, *[standardize_date(strip_space(F.col(c))).alias(c) for c in cols])


def unpivot_disorders(clean: DataFrame, measures: tuple[str, ...] = DISORDER_MEASURES) -> DataFrame:
    """One row per cleaned row and measure: ``disorder`` (lower-cased measure name), ``percentage``.

    Nulls are kept, so all measures give exactly seven times the rows.
    """
    ids = list(FILE_KEYS) + ["Entity", "Code", "Year"] + list(CONTEXT_MEASURES)
    long = clean.unpivot(ids, list(measures), "measure", "percentage")
    return long.select(*FILE_KEYS, "Entity", "Code", "Year",
                       F.lower(F.col("measure")).alias("disorder"),
                       F.col("percentage").cast("double").alias("percentage"),
                       *CONTEXT_MEASURES)


def continent_lookup(place_map: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``name -> continent`` restricted to ``kinds``, unique per name.

    When a name appears under several kinds, the earliest kind in ``kinds``
    wins, so a lookup never multiplies rows.
    """
    rank = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for i, k in enumerate(kinds)])
    return (place_map.where(F.col("kind").isin(list(kinds)))
            .groupBy("name")
            .agg(F.min_by("continent", F.struct(rank, F.col("continent"))).alias("continent")))


def assign_continent(df: DataFrame, col: str, lookup: DataFrame, out_col: str = "Continent") -> DataFrame:
    """Left-join a continent onto ``col``; no match or null gives ``Unknown``."""
    right = lookup.select(F.col("name").alias("_place"), F.col("continent").alias("_continent"))
    joined = df.join(right, F.col(col) == F.col("_place"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_continent"), F.lit("Unknown"))).drop("_place", "_continent")


def survey_geography(clean_survey: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Cleaned survey rows with continent (by state, else ``Unknown``) and year.

    Year is the first run of four digits in Period; rows without one are not
    kept, so a source whose rows all lack a year drops out entirely.
    """
    rows = assign_continent(clean_survey, "State", state_lookup)
    year = F.nullif(F.regexp_extract(F.col("Period"), r"([0-9]{4})", 1), F.lit("")).cast("int")
    return (rows.withColumn("Year", year).where(F.col("Year").isNotNull())
            .select("source_file", "line_no", "State", "Continent", "Year", *SURVEY_MEASURES))


def aggregate_entity_year(prevalence: DataFrame) -> DataFrame:
    """Per (Entity, Continent, Year): summed suicide rate, measure means, row count.

    Null Entity or Year rows are dropped; an all-null suicide sum is 0.
    """
    rows = prevalence.where(F.col("Entity").isNotNull() & F.col("Year").isNotNull())
    means = [F.avg(c).alias(f"{c}_mean") for c in DISORDER_MEASURES + ("TotalPercentageOfPopulation", "Unemployment")]
    return rows.groupBy("Entity", "Continent", "Year").agg(
        F.coalesce(F.sum("SuicideDeathsRate"), F.lit(0.0)).alias("TotalSuicideDeathsRate"),
        *means,
        F.count(F.lit(1)).alias("RecordCount"),
    )


def context_correlations(clean: DataFrame, contexts=("Unemployment", "SuicideDeathsRate")) -> DataFrame:
    """Pearson correlation of each disorder measure with each context measure, over rows that hold both.

    All pairs are taken in one pass.  Fewer than two pairs, or equal values on
    one side, give null.
    """
    pairs = []
    for disorder in DISORDER_MEASURES:
        for context in contexts:
            x = F.when(F.col(context).isNotNull(), F.col(disorder))
            y = F.when(F.col(disorder).isNotNull(), F.col(context))
            r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            pairs.append(F.struct(F.lit(disorder.lower()).alias("disorder"), F.lit(context).alias("context"),
                                  F.count(x).alias("pairs"),
                                  F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation")))
    return clean.agg(F.array(*pairs).alias("p")).select(F.inline("p"))


def invalid_cells(stat_rows: DataFrame, cells=("Year",) + PREVALENCE_MEASURES) -> DataFrame:
    """Cells that should be numbers but are not: one row per (file, line, column).

    Missing markers (empty, ``na``, ``n/a``, ``null``, ``nan``) are not errors;
    a Year that is a number but not whole is.
    """
    long = stat_rows.select(*FILE_KEYS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cells])).alias("cell"))
    long = long.select(*FILE_KEYS, "cell.column", "cell.value")
    checked = F.lower(strip_space(F.col("value")))
    number = F.when(checked.rlike(DECIMAL_SHAPE), checked.try_cast("double"))
    bad = (F.col("value").isNotNull() & ~checked.isin(list(MISSING_TOKENS))
           & (number.isNull() | ((F.col("column") == "Year") & (number != F.floor(number)))))
    return long.where(bad)


def source_usability(clean: DataFrame, sources: DataFrame) -> DataFrame:
    """Prevalence sources to skip: ``empty`` after cleaning, or ``no_year`` at all."""
    stats = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"), F.count("Year").alias("_years"))
    joined = sources.select("source_file").distinct().join(stats, "source_file", "left")
    reason = (F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.col("_years") == 0, F.lit("no_year")))
    return joined.select("source_file", reason.alias("reason")).where(F.col("reason").isNotNull())
