"""Publishing statistics for new source files only.

Besides the published statistics the lake holds partial sums of every source file,
partitioned alike, and a ledger of the files that are in them.  A new file adds
its own sums, and only the continents and years that it touches are put together
again.  Earlier files are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.operators import statistics as ops
from mindlake.plans import statistics
from mindlake.plans.intake import fetched_csv_rows
from mindlake.session import scratch_dir
from mindlake.sources.sinks import write_partitioned
from mindlake.sources.tables import path_exists, read_table

KEYS = ["Continent", "Year"]
MEANS = (*ops.DISORDER_MEASURES, "TotalPercentageOfPopulation", "Unemployment")
_MEASURES = (*MEANS, "SuicideDeathsRate")
PARTIALS = ", ".join(["source_file string, Entity string, records long", *[f"{m} double, {m}_n long" for m in _MEASURES],
                      "Continent string, Year int"])


def partial_sums(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sums and counts of every measure per source file, place and year; lines without place or year count nowhere."""
    rows = ops.assign_continent(clean, "Entity", lookup).where(F.col("Entity").isNotNull() & F.col("Year").isNotNull())
    sums = [column for m in _MEASURES for column in (F.sum(m).alias(m), F.count(m).alias(f"{m}_n"))]
    return rows.groupBy("source_file", "Entity", *KEYS).agg(F.count(F.lit(1)).alias("records"), *sums)


def statistics_of(partials: DataFrame) -> DataFrame:
    """The published statistics by place and year, from partial sums."""
    means = [F.try_divide(F.sum(m), F.sum(f"{m}_n")).alias(f"{m}_mean") for m in MEANS]
    return partials.groupBy("Entity", *KEYS).agg(
        F.coalesce(F.sum("SuicideDeathsRate"), F.lit(0.0)).alias("TotalSuicideDeathsRate"), *means,
        F.sum("records").alias("RecordCount"))


def publish_new_sources(spark: SparkSession, lines: DataFrame, lookup: DataFrame, lake: str) -> DataFrame:
    """Add the source files of ``lines`` that the lake does not hold yet; one row for each changed continent and year.

    The ledger is extended last.  A run that was cut off is repeated with the same files,
    whose sums replace those that it may have written.
    """
    partials, ledger = f"{lake}/partials", f"{lake}/sources"
    if path_exists(spark, ledger):
        lines = lines.join(spark.read.schema("source_file string").parquet(ledger), "source_file", "left_anti")
    stage = scratch_dir(spark, "new-sources")
    partial_sums(ops.clean_prevalence_rows(lines), lookup).write.parquet(f"{stage}/new")
    new = spark.read.parquet(f"{stage}/new")
    touched = new.groupBy(*KEYS).agg(F.sum("records").alias("new_records"))
    together = new
    if path_exists(spark, partials):
        # The join on partition columns prunes the stored table to what the new files touch.
        old = spark.read.schema(PARTIALS).parquet(partials).join(F.broadcast(touched.select(*KEYS)), KEYS, "left_semi")
        together = new.unionByName(old.join(new.select("source_file").distinct(), "source_file", "left_anti"))
    together.write.parquet(f"{stage}/together")   # read from there, since the next step replaces what it came from
    together = spark.read.schema(PARTIALS).parquet(f"{stage}/together")
    write_partitioned(together, partials, KEYS, "parquet", replace="partitions")
    write_partitioned(statistics_of(together), f"{lake}/exploitation/geography/prevalence", KEYS, "parquet", replace="partitions")
    lines.select("source_file").distinct().write.mode("append").parquet(ledger)
    counts = together.groupBy(*KEYS).agg(F.sum("records").alias("records"), F.countDistinct("Entity").alias("entities"))
    return touched.join(counts, KEYS).select(*KEYS, "new_records", "records", "entities")


def refresh_changed_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored prevalence files, then bring the statistics up to date with the fetched ones.

    Returns the continents and years that the fetched files changed, with their cleaned lines and places.
    """
    lake = scratch_dir(spark, "lake")
    lookup = ops.continent_lookup(read_table(spark, root, "place_map"), statistics.COUNTRY_KINDS)
    publish_new_sources(spark, read_table(spark, root, "stat_rows"), lookup, lake)
    return publish_new_sources(spark, fetched_csv_rows(spark, root, "prevalence"), lookup, lake)
