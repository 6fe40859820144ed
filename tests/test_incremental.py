"""Publishing new source files only: the result of a full refresh, without touching other partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_rows_close
from mindlake.operators.statistics import continent_lookup
from mindlake.plans import incremental, statistics
from mindlake.sources.tables import read_table

PUBLISHED = "exploitation/geography/prevalence"


def files_under(path):
    """When each data file of a table was written, by name."""
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_a_run_that_was_cut_off_can_be_repeated(spark, data_root, tmp_dir):
    root = f"{data_root}/odd"
    lookup = continent_lookup(read_table(spark, root, "place_map"), statistics.COUNTRY_KINDS)
    lines = read_table(spark, root, "stat_rows")
    first, second = lines.where("source_file < 'm'"), lines.where("source_file >= 'm'")
    incremental.publish_new_sources(spark, second, lookup, tmp_dir)
    want = spark.read.parquet(f"{tmp_dir}/{PUBLISHED}").collect()
    os.rename(f"{tmp_dir}/sources", f"{tmp_dir}/lost")   # as if the run had ended before the ledger was written
    incremental.publish_new_sources(spark, second, lookup, tmp_dir)
    assert_rows_close(spark.read.parquet(f"{tmp_dir}/{PUBLISHED}").collect(), want)
    incremental.publish_new_sources(spark, first, lookup, tmp_dir)
    assert spark.read.parquet(f"{tmp_dir}/{PUBLISHED}").agg(F.sum("RecordCount")).first()[0] == \
        statistics.statistics_by_geography(spark, root).agg(F.sum("RecordCount")).first()[0]
