"""Steps over stretches of time and years: overlaps, moving baselines and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_overlaps(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per group of ``keys``: distinct ``periods``, ``overlapping_periods`` and ``most_at_once``.

    ``start`` and ``end`` are dates, both included.  A period overlaps another if one of
    them begins before the other is over.  Sorted by start, that is so for an earlier one
    if the latest end so far reaches this start, and for a later one if the next start
    is not after this end, so no pairs are built.  How many hold at once is a running
    sum over starts and ends, with one step for all that happens on a day.
    """
    distinct = periods.select(*keys, F.col(start).alias("_start"), F.col(end).alias("_end")).distinct()
    in_order = Window.partitionBy(*keys).orderBy("_start", "_end")
    latest = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shared = F.coalesce(latest >= F.col("_start"), F.lit(False)) | F.coalesce(
        F.lead("_start").over(in_order) <= F.col("_end"), F.lit(False))
    counted = distinct.withColumn("_shared", shared).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if("_shared").alias("overlapping_periods"))

    # A period holds from its first day until the day after its last.
    change = F.explode(F.array(F.struct(F.col("_start").alias("day"), F.lit(1).alias("n")),
                               F.struct(F.date_add("_end", 1).alias("day"), F.lit(-1).alias("n"))))
    days = distinct.select(*keys, change.alias("c")).groupBy(*keys, F.col("c.day").alias("_day")).agg(F.sum("c.n").alias("_n"))
    held = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_day"))
    most = days.withColumn("_held", held).groupBy(*keys).agg(F.max("_held").alias("most_at_once"))
    same = [F.col(f"a.`{k}`").eqNullSafe(F.col(f"b.`{k}`")) for k in keys]
    return counted.alias("a").join(most.alias("b"), same).select(
        *[F.col(f"a.`{k}`") for k in keys], "periods", "overlapping_periods", "most_at_once")


def far_from_baseline(values: DataFrame, keys: list[str], years: int, limit: float) -> DataFrame:
    """Rows (keys, Year, value) whose value is further from the mean of the ``years`` before than ``limit`` times that mean.

    The frame reaches over calendar years and not over rows, so missing years stay missing.
    A difference of exactly the limit, up to rounding error, is not further.
    """
    before = Window.partitionBy(*keys).orderBy("Year").rangeBetween(-years, -1)
    with_mean = values.select("*", F.avg("value").over(before).alias("baseline"), F.count("value").over(before).alias("baseline_years"))
    difference, allowed = F.abs(F.col("value") - F.col("baseline")), F.abs("baseline") * limit
    rounding = 1e-9 * F.greatest(F.abs("value"), F.abs("baseline"))
    return with_mean.where((F.col("baseline_years") > 0) & (difference > allowed + rounding))


def subtotals(rows: DataFrame) -> DataFrame:
    """Mean percentage and number of ``rows`` per disorder and Year: for each place, each continent and the world.

    All levels come from one pass over the rows, and ``level`` tells a subtotal from a place without a name.
    """
    sets = [["disorder", "Year", "Continent", "Entity"], ["disorder", "Year", "Continent"], ["disorder", "Year"]]
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets], "disorder", "Year", "Continent", "Entity")
    level = F.when(F.grouping("Continent") == 1, "world").when(F.grouping("Entity") == 1, "continent").otherwise("place")
    return grouped.agg(level.alias("level"), F.avg("percentage").alias("mean_percentage"), F.count(F.lit(1)).alias("rows")).select(
        "level", "Continent", "Entity", "Year", "disorder", "mean_percentage", "rows")
