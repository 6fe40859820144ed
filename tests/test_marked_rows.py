"""Rows picked by a table of bits, and plans that leave file contents where they were read."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mindlake.operators.relational import marked
from mindlake.plans import intake, neuro


def test_marked_rows_hold_all_keys_and_few_others(spark):
    rows = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("name"),
                                     (F.col("id") % 7).alias("part"), F.lit(b"x").alias("content"))
    keys = rows.where("name is null or name % 10 = 3").select("part", "name")
    got = {r.name for r in marked(rows, keys).select("name").collect()}
    want = {r.name for r in keys.collect()}
    assert want <= got and len(got) < len(want) + 20
    assert marked(rows, keys.limit(0)).count() == 0
    assert marked(rows, keys).columns == rows.columns


@pytest.mark.parametrize("job", [neuro.build_mri_catalog, intake.ingest_articles])
def test_contents_cross_no_shuffle(spark, data_root, job, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, f"{data_root}/sf0.001").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"^\(\d+\) Exchange\n((?:.+\n)+)", capsys.readouterr().out, re.M)
    assert len(shuffles) > 2
    assert not [s for s in shuffles if "content#" in s]
