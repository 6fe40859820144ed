"""Neuroimaging jobs: header validation, file catalogs, dataset tagging.

``name(spark, root)`` functions return results lazily; ``run_*`` functions
write the trusted and exploitation tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.functions.lexicon import first_whole_word_term, load_preset
from mindlake.functions.paths import dataset_folder, dataset_key, zone_folder
from mindlake.functions.text import normalize_text
from mindlake.operators import imaging as ops
from mindlake.operators.relational import first_by, marked
from mindlake.sources.sinks import write_parquet, write_partitioned
from mindlake.sources.tables import read_table, table_path

DATASET_COLUMNS = ("id", "date", "name", "modalities", "studyDesign", "studyDomain", "species")


def _mri_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scan_objects").where(ops.is_mri_path("path"))


def _eeg_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scan_objects").where(ops.is_eeg_path("path"))


def validate_mri_files(spark: SparkSession, root: str) -> DataFrame:
    """Validity, shape and affine of every landed MRI file."""
    return ops.validate_mri(_mri_files(spark, root))


def validate_eeg_files(spark: SparkSession, root: str) -> DataFrame:
    """Validity, sampling rate, channels and duration of every landed EEG file."""
    return ops.validate_eeg(_eeg_files(spark, root))


def extract_path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Folder, dataset, file name, subject, ingest timestamp and dataset key per file."""
    fields = ops.path_fields(read_table(spark, root, "scan_objects").select("path"))
    return fields.select("*", dataset_key(F.col("dataset")).alias("dataset_key"))


def mri_catalog(files: DataFrame, study_meta: DataFrame) -> DataFrame:
    """The newest of the MRI ``files`` (path, content) of each subject, kept only if valid, with dataset metadata.

    Ranking runs on paths; only the winning files are opened and decoded, where they were read.
    """
    winners = ops.newest_per_subject(ops.path_fields(files.select("path")))
    opened = ops.validate_mri(marked(files, winners))
    fields = ops.path_fields(winners).select("path", "file_name", "dataset", "subject_id", "timestamp")
    catalog = fields.join(opened.where(F.col("is_valid")), "path")
    return ops.enrich_with_metadata(catalog, ops.dataset_metadata(study_meta, "nii")).select(
        "path", "file_name", "dataset", "subject_id", "timestamp", "is_valid", "shape", "affine",
        "error_msg", *ops.METADATA_COLUMNS)


def build_mri_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed MRI file of each subject, kept only if valid, with dataset metadata."""
    return mri_catalog(_mri_files(spark, root), read_table(spark, root, "study_meta"))


def eeg_catalog(files: DataFrame, study_meta: DataFrame) -> DataFrame:
    """All of the EEG ``files`` (path, content), valid or not, with header facts and dataset metadata."""
    catalog = ops.path_fields(ops.validate_eeg(files),
                              ("is_valid", "sampling_rate", "channel_count", "duration_sec", "error_msg"))
    return ops.enrich_with_metadata(catalog, ops.dataset_metadata(study_meta, "eeg")).select(
        "path", "file_name", "dataset", "subject_id", "is_valid", "sampling_rate", "channel_count",
        "duration_sec", "error_msg", *ops.METADATA_COLUMNS)


def build_eeg_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every landed EEG file, valid or not, with header facts and dataset metadata."""
    return eeg_catalog(_eeg_files(spark, root), read_table(spark, root, "study_meta"))


def _all_validations(spark: SparkSession, root: str) -> DataFrame:
    mri = validate_mri_files(spark, root).select("path", "is_valid", F.lit("mri").alias("modality"))
    eeg = validate_eeg_files(spark, root).select("path", "is_valid", F.lit("eeg").alias("modality"))
    both = mri.unionByName(eeg)
    return ops.path_fields(both, ("is_valid", "modality"))


def imaging_validity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid file counts per (folder, dataset)."""
    rows = _all_validations(spark, root)
    return rows.groupBy("folder", "dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_files"),
        F.count(F.when(~F.col("is_valid") | F.col("is_valid").isNull(), 1)).alias("invalid_files"),
    )


def subject_modality_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each subject has a valid MRI file and a valid EEG file."""
    rows = _all_validations(spark, root).where(F.col("subject_id") != "")
    def has(modality):
        return F.coalesce(F.max(F.col("is_valid") & (F.col("modality") == modality)), F.lit(False))
    return rows.groupBy("dataset", "subject_id").agg(
        has("mri").alias("has_valid_mri"), has("eeg").alias("has_valid_eeg"))


def unfinished_imaging_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets landed only in part: metadata without files, or files without metadata."""
    def landed(table: str, path: str) -> DataFrame:
        rows = read_table(spark, root, table).select(
            zone_folder(path).alias("folder"), dataset_folder(path).alias("dataset_id"))
        return rows.where((F.col("folder") != "") & (F.col("dataset_id") != ""))

    files = landed("scan_objects", "path").groupBy("folder", "dataset_id").agg(F.count(F.lit(1)).alias("files"))
    described = landed("study_meta", "object_key").distinct().withColumn("described", F.lit(True))
    both = files.join(described, ["folder", "dataset_id"], "full")
    return both.where(F.col("files").isNull() | F.col("described").isNull()).select(
        "folder", "dataset_id", F.when(F.col("files").isNull(), "files").otherwise("metadata").alias("missing"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"))


def tag_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Dataset metadata tagged with the first disorder named (as a whole word) in its title."""
    lexicon = load_preset(spark, table_path(root, "term_map"), "dataset")
    # The normalised name is its own column, computed once for all terms.
    meta = read_table(spark, root, "study_meta").withColumn("_name", normalize_text("name"))
    tagged = meta.select(
        zone_folder("object_key").alias("folder"),
        dataset_key("object_key").alias("dataset_id"),
        "object_key", *DATASET_COLUMNS,
        first_whole_word_term(F.col("_name"), lexicon).alias("disorder"),
    ).where(F.col("dataset_id").isNotNull() & F.col("disorder").isNotNull())
    best = first_by(tagged, ["folder", "dataset_id"], [F.col("object_key")])
    return best.select("folder", "dataset_id", *DATASET_COLUMNS, "disorder")


def datasets_by_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Tagged datasets with a trimmed, lower-cased disorder label, for serving."""
    tagged = tag_datasets(spark, root)
    return tagged.select(
        "folder", F.trim("dataset_id").alias("dataset_id"), "name", "modalities", "studyDesign",
        "studyDomain", "species", "date", F.lower(F.trim("disorder")).alias("disorder"))


def run_imaging_catalogs(spark: SparkSession, root: str, trusted: str) -> dict[str, int]:
    """Overwrite both trusted catalogs as Parquet; report catalogued files."""
    return {
        "mri_catalog": write_parquet(build_mri_catalog(spark, root), f"{trusted}/catalog/mri"),
        "eeg_catalog": write_parquet(build_eeg_catalog(spark, root), f"{trusted}/catalog/eeg"),
    }


def run_tag_datasets(spark: SparkSession, root: str, trusted: str) -> int:
    """Store tagged metadata per dataset, replacing only the datasets in this run."""
    return write_partitioned(tag_datasets(spark, root), f"{trusted}/datasets",
                             ["folder", "dataset_id"], "json", replace="partitions")


def run_datasets_by_disorder(spark: SparkSession, trusted: str, exploitation: str) -> int:
    """Publish tagged datasets per modality, partitioned by disorder (whole table replaced)."""
    tagged = spark.read.json(f"{trusted}/datasets")
    out = tagged.select(
        "folder", F.trim("dataset_id").alias("dataset_id"), "name", "modalities", "studyDesign",
        "studyDomain", "species", "date", F.lower(F.trim("disorder")).alias("disorder"))
    return write_partitioned(out, f"{exploitation}/datasets_by_disorder", ["folder", "disorder"], "json")


# The same result stated in SQL (DuckDB): fields encoded in each landed file path.
PATH_FIELDS_SQL = """
WITH f AS (
    SELECT path,
           regexp_extract(path, '(?:^|/)data/([^/]*)', 1) AS folder,
           regexp_extract(path, '(?:^|/)data/[^/]*/([^/]*)', 1) AS dataset,
           regexp_extract(path, '([^/]*)$', 1) AS file_name
    FROM scan_objects
)
SELECT path, folder, dataset, file_name,
       regexp_extract(file_name, '^.*?sub-([0-9]*)', 1) AS subject_id,
       regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})', 1) AS timestamp,
       nullif(regexp_extract(dataset, '(ds[0-9]{6})', 1), '') AS dataset_key
FROM f
"""


def datasets_per_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Number of tagged imaging datasets per disorder label and modality folder."""
    return (datasets_by_disorder(spark, root).groupBy("disorder", "folder")
            .agg(F.countDistinct("dataset_id").alias("datasets")))
