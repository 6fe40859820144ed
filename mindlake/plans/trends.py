"""Jobs over periods and years of the cleaned statistics: overlaps, subtotals and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.operators import periods
from mindlake.operators.statistics import assign_continent, continent_lookup
from mindlake.plans import statistics
from mindlake.sources.tables import read_table


def survey_period_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Therapy-survey periods per indicator and state, how many overlap another, and the most on one day.

    Figures of overlapping periods count the same days twice.
    """
    rows = statistics.clean_therapy_survey(spark, root).select(
        "Indicator", "State", F.to_date("Start", "dd/MM/yyyy").alias("first_day"), F.to_date("End", "dd/MM/yyyy").alias("last_day"))
    return periods.period_overlaps(rows, ["Indicator", "State"], "first_day", "last_day")


def prevalence_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Mean prevalence per disorder and year of every place, with subtotals per continent and for the world."""
    lookup = continent_lookup(read_table(spark, root, "place_map"), statistics.COUNTRY_KINDS)
    return periods.subtotals(assign_continent(statistics.prevalence_by_disorder(spark, root), "Entity", lookup))


def prevalence_outliers(spark: SparkSession, root: str, years: int = 5, limit: float = 0.5) -> DataFrame:
    """Yearly prevalence values that differ from the place's mean of the ``years`` before by more than ``limit`` times it."""
    rows = statistics.prevalence_by_disorder(spark, root).where(
        F.col("Entity").isNotNull() & F.col("Year").isNotNull() & F.col("percentage").isNotNull())
    yearly = rows.groupBy("Entity", "disorder", "Year").agg(F.avg("percentage").alias("value"))
    return periods.far_from_baseline(yearly, ["Entity", "disorder"], years, limit)
