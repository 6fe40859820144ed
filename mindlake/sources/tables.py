"""Reading the lake's landed tables.

Each landed input is one Parquet table named ``<name>.parquet`` under a root
folder.  Readers return lazy DataFrames so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed inputs of the lake.
INPUT_TABLES = (
    "post_stream", "stat_rows", "survey_rows", "article_docs", "search_docs", "study_meta",
    "scan_objects", "file_listing", "json_objects", "fetched_payloads", "place_map", "term_map",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written ``version=<n>`` folders under ``path``, ascending."""
    pattern, fs = _file_system(spark, f"{path}/version=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def read_newest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a table (older than ``before``, if given); empty if there is none."""
    versions = [v for v in complete_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}")


def delete_version(spark: SparkSession, path: str, version: int) -> None:
    """Remove one version folder."""
    hpath, fs = _file_system(spark, f"{path}/version={version}")
    fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
