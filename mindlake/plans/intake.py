"""Landing jobs: what to fetch, how to classify and where to land it.

These jobs work on tables of already-fetched payloads, JSON API responses
and remote file listings.  ``name(spark, root)`` functions return lazy
DataFrames; ``run_*`` functions write the landing zone and the ingest ledger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mindlake.functions.lexicon import load_preset, substring_terms
from mindlake.functions.numbers import parse_whole
from mindlake.functions.text import normalize_text, parse_flexible_date
from mindlake.operators import landing as ops
from mindlake.operators.relational import exclude_seen, first_by, marked, top_n_per_group
from mindlake.operators.statistics import PREVALENCE_CELLS, SURVEY_CELLS
from mindlake.sources.sinks import append_new, write_json
from mindlake.sources.tables import path_exists, read_table, table_path

MRI_ANAT_SUFFIXES = ("T1w.nii.gz", "T2w.nii.gz")
EEG_LISTING_SUFFIXES = (".edf", ".bdf", ".set", ".vhdr", ".vmrk", ".eeg", ".mat")
MODALITY_FOLDER = {"MRI": "nii", "EEG": "eeg"}
NEWEST_DATASETS_PER_RESPONSE = 20
PAPERS_PER_RESPONSE = 10
SEARCH_WINDOW_DAYS = 7
LANDED_OBJECTS = "landing_key string, mime string, length long, content binary, kind string, dataset_id string"
LANDED_SEARCHES = "object_name string, body string"


def _utc_timestamp(name: str) -> F.Column:
    """A landed UTC wall-clock time as an instant, whatever the session time zone.

    Casting reads the wall clock in the session zone; shifting back by that
    zone's offset makes the instant's UTC rendering equal the landed value.
    """
    return F.from_utc_timestamp(F.col(name).cast("timestamp"), F.current_timezone()).alias(name)


def _responses(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "json_objects").where(F.col("kind") == kind)


# --- payloads -------------------------------------------------------------

def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every fetched payload; unknown kinds dropped."""
    return ops.classify(read_table(spark, root, "fetched_payloads")).select(
        "url", _utc_timestamp("fetched_at"), "kind")


def land_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landing key, MIME type and size of every classified payload."""
    keyed = ops.landing_keys(ops.classify(read_table(spark, root, "fetched_payloads")))
    return keyed.select("landing_key", "kind", "mime", "dataset_id", "length")


def run_land_payloads(spark: SparkSession, root: str, landing: str) -> int:
    """Append payloads not landed before, with key and MIME type, partitioned by kind and dataset."""
    keyed = ops.landing_keys(ops.classify(read_table(spark, root, "fetched_payloads")))
    out = keyed.select("landing_key", "mime", "length", "content", "kind", "dataset_id")
    return append_new(out, f"{landing}/objects", "landing_key", LANDED_OBJECTS, ("kind", "dataset_id"))


def landed_csv_rows(spark: SparkSession, landing: str, family: str) -> DataFrame:
    """Data lines of the landed CSV objects of one family; each object is its own source file."""
    objects = spark.read.schema(LANDED_OBJECTS).parquet(f"{landing}/objects").where(F.col("kind") == "CSV")
    header = ops.csv_header(F.col("content").cast("string"))
    files = objects.where(ops.csv_family(header) == family).withColumn(
        "filename", F.substring_index("landing_key", "/", -1))
    return ops.csv_cells(files, _cells_of(family))


def _csv_payloads(spark: SparkSession, root: str) -> DataFrame:
    classified = ops.classify(read_table(spark, root, "fetched_payloads")).where(F.col("kind") == "CSV")
    header = ops.csv_header(F.col("content").cast("string"))
    return classified.select("*", header.alias("header"), ops.csv_family(header).alias("family"))


def route_csv_sources(spark: SparkSession, root: str) -> DataFrame:
    """Family (prevalence, survey or rejected) of every CSV payload by its header."""
    return _csv_payloads(spark, root).select(
        "url", _utc_timestamp("fetched_at"), "family", F.size("header").cast("int").alias("columns"))


def _cells_of(family: str) -> list[str]:
    return list(PREVALENCE_CELLS if family == "prevalence" else SURVEY_CELLS)


def routed_csv_rows(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Data lines of one CSV family, read by each file's own header.

    Prevalence files give ``stat_rows``-shaped rows and survey files
    ``survey_rows``-shaped rows, so the cleaning jobs apply unchanged.
    """
    return ops.csv_cells(_csv_payloads(spark, root).where(F.col("family") == family), _cells_of(family))


def _with_own_source(payloads: DataFrame) -> DataFrame:
    """Payloads with ``own_source``: the URL and a digest of the whole row, so that only equal rows share it."""
    facts = [F.coalesce(F.col(c).cast("string"), F.lit("\0"))
             for c in ("url", "content_type", "source", "filename", "dataset_id", "fetched_at")]
    digest = F.sha2(F.concat(F.concat_ws("\n", *facts).cast("binary"), F.col("content")), 256)
    return payloads.withColumn("own_source", F.concat("url", F.lit("#"), digest))


def url_of_source(source_file: str = "source_file") -> F.Column:
    """The URL in a source name made for a fetched payload; other names stay as they are."""
    return F.regexp_replace(source_file, "#[0-9a-f]{64}$", "")


def fetched_csv_rows(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Data lines of one CSV family where each fetched payload is its own source file.

    Payload rows that are equal in every column share a source, so the
    cleaning jobs, which drop repeated lines of a source, count them once.
    """
    files = _with_own_source(_csv_payloads(spark, root).where(F.col("family") == family))
    return ops.csv_cells(files, _cells_of(family), "own_source")


YEAR_COLUMNS = ("Year", "Period", "Start", "End")


def source_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Data lines per fetched CSV file and year, by the first date column that its header holds.

    Lines without a readable year count under a null year.
    """
    named = F.coalesce(*[F.when(F.array_contains("header", c), F.lit(c)) for c in YEAR_COLUMNS])
    files = _with_own_source(_csv_payloads(spark, root)).select(
        "own_source", "url", _utc_timestamp("fetched_at"), named.alias("year_column"), "content")
    lines = ops.csv_cells(files, list(YEAR_COLUMNS), "own_source", keep=("url", "fetched_at", "year_column"))
    cell = F.coalesce(*[F.when(F.col("year_column") == c, F.col(c)) for c in YEAR_COLUMNS])
    texts = lines.withColumn("cell", normalize_text(cell))
    digits = F.nullif(F.regexp_extract("cell", "([0-9]{4})", 1), F.lit("")).cast("int")
    year = (F.when(F.col("year_column") == "Year", parse_whole("cell"))
            .when(F.col("year_column") == "Period", digits)
            .otherwise(F.year(parse_flexible_date("cell"))))
    # Equal payload rows share a source, so distinct line numbers count them once.
    return (texts.withColumn("Year", year).groupBy("source_file", "url", "fetched_at", "year_column", "Year")
            .agg(F.countDistinct("line_no").alias("lines")).drop("source_file"))


def routed_prevalence_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of fetched prevalence CSV files, as raw text cells ready for cleaning."""
    return routed_csv_rows(spark, root, "prevalence")


def rejected_csv_sources(spark: SparkSession, root: str) -> DataFrame:
    """CSV payloads whose header matches no known family, kept as a reject list."""
    return route_csv_sources(spark, root).where(F.col("family") == "rejected")


# --- imaging catalogs and listings ------------------------------------------

def flatten_dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per dataset listed by catalog responses."""
    return ops.flatten_catalog(_responses(spark, root, "catalog"))


def _first_candidate(listing: DataFrame, candidate) -> DataFrame:
    rows = listing.where(candidate).select(
        "dataset_id", F.substring_index("path", "/", 1).alias("folder"), "position", "path")
    return first_by(rows, ["dataset_id", "folder"], [F.col("position"), F.col("path")])


def _outside_derivatives(path) -> F.Column:
    return ~path.startswith("derivatives/") & ~path.contains("/derivatives/")


def mri_candidates(listing: DataFrame) -> DataFrame:
    path = F.col("path")
    anat = path.contains("/anat/") & (path.endswith(MRI_ANAT_SUFFIXES[0]) | path.endswith(MRI_ANAT_SUFFIXES[1]))
    return _first_candidate(listing, anat & _outside_derivatives(path))


def eeg_candidates(listing: DataFrame) -> DataFrame:
    path = F.col("path")
    low = F.lower(path)
    test = None
    for s in EEG_LISTING_SUFFIXES:
        t = low.endswith(s)
        test = t if test is None else (test | t)
    return _first_candidate(listing, test & _outside_derivatives(path))


def select_mri_files(spark: SparkSession, root: str) -> DataFrame:
    """First anatomical MRI file of each subject folder of each dataset listing."""
    return mri_candidates(read_table(spark, root, "file_listing"))


def select_eeg_files(spark: SparkSession, root: str) -> DataFrame:
    """First EEG recording of each subject folder of each dataset listing."""
    return eeg_candidates(read_table(spark, root, "file_listing"))


def _landed_pairs(study_meta: DataFrame) -> DataFrame:
    m = F.regexp_extract("object_key", r"^data/([^/]+)/([^/]+)/", 0)
    return study_meta.where(m != "").select(
        F.regexp_extract("object_key", r"^data/([^/]+)/", 1).alias("modality_folder"),
        F.regexp_extract("object_key", r"^data/[^/]+/([^/]+)/", 1).alias("dataset_id"),
    ).distinct()


def _folder_of(modality) -> F.Column:
    out = None
    for k, v in MODALITY_FOLDER.items():
        out = F.when(modality == k, F.lit(v)) if out is None else out.when(modality == k, F.lit(v))
    return out


def exclude_landed_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog datasets not yet landed under the same modality folder."""
    catalog = flatten_dataset_catalog(spark, root).where(F.col("id").isNotNull())
    pairs = catalog.select(_folder_of(F.col("modality")).alias("modality_folder"),
                           F.col("id").alias("dataset_id")).where(F.col("modality_folder").isNotNull())
    landed = _landed_pairs(read_table(spark, root, "study_meta"))
    return pairs.join(landed, ["modality_folder", "dataset_id"], "left_anti").distinct()


def plan_imaging_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of imaging files to fetch for the newest datasets not yet landed."""
    catalog = flatten_dataset_catalog(spark, root)
    newest = top_n_per_group(catalog, ["object_key"],
                             [F.col("date").desc_nulls_last(), F.col("id").asc_nulls_last()],
                             NEWEST_DATASETS_PER_RESPONSE)
    pairs = newest.select(F.col("id").alias("dataset_id"),
                          _folder_of(F.col("modality")).alias("modality_folder")) \
        .where(F.col("modality_folder").isNotNull() & F.col("dataset_id").isNotNull())
    landed = _landed_pairs(read_table(spark, root, "study_meta"))
    todo = pairs.join(landed, ["modality_folder", "dataset_id"], "left_anti").distinct()
    listing = read_table(spark, root, "file_listing")
    files = (mri_candidates(listing).withColumn("modality_folder", F.lit("nii"))
             .unionByName(eeg_candidates(listing).withColumn("modality_folder", F.lit("eeg"))))
    return todo.join(files, ["dataset_id", "modality_folder"]).select(
        "dataset_id", "modality_folder", F.col("folder").alias("subject_folder"), "path")


# --- paper search ------------------------------------------------------------

def flatten_paper_search(spark: SparkSession, root: str) -> DataFrame:
    """One row per paper returned by search responses, with placeholders for absent keys."""
    return ops.flatten_search(_responses(spark, root, "search"))


def _recent_papers(spark: SparkSession, root: str) -> DataFrame:
    rows = ops.flatten_search(_responses(spark, root, "search"), extra=("fetched_at",))
    published = F.when(F.col("publicationDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_date("publicationDate", "yyyy-MM-dd"))
    day = F.to_date("fetched_at")
    recent = rows.where(published.between(F.date_sub(day, SEARCH_WINDOW_DAYS), day))
    return top_n_per_group(recent, ["object_key"], [F.col("position")], PAPERS_PER_RESPONSE)


def ingest_search_papers(spark: SparkSession, root: str) -> DataFrame:
    """Recent papers of each search response, at most ten per response."""
    return _recent_papers(spark, root).drop("fetched_at")


def run_ingest_search_papers(spark: SparkSession, root: str, landing: str) -> int:
    """Land one JSON array per keyword and run as ``semantic_scholar_<keyword>_<ts>.json``.

    A run is one response; its document holds at most ten papers.  Documents of
    earlier runs stay, and a response that is landed already is not landed again.
    """
    papers = _recent_papers(spark, root)
    doc = F.struct("paperId", "title", "publicationDate", "authors", "abstract")
    once = F.replace(F.url_encode("keyword"), F.lit("+"), F.lit("%20"))
    key = F.concat(F.lit("semantic_scholar_"), F.coalesce(F.url_encode(once), F.lit("")),
                   F.lit("_"), F.date_format("fetched_at", "yyyyMMdd_HHmmss"), F.lit(".json"))
    docs = papers.groupBy("object_key", "keyword", "fetched_at").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("position", doc.alias("p")))),
                              lambda x: x["p"])).alias("body"))
    out = docs.select(key.alias("object_name"), "body")
    return append_new(out, f"{landing}/data/json/semantic_scholar", "object_name", LANDED_SEARCHES, fmt="json")


# --- full-text articles -----------------------------------------------------

def resolve_archive_links(spark: SparkSession, root: str) -> DataFrame:
    """Archive link of every article id returned by the id searches."""
    ids = ops.returned_ids(_responses(spark, root, "idlist"))
    links = ops.archive_links(_responses(spark, root, "links"))
    return ids.join(links, "PMC_ID").select("PMC_ID", "url")


def _latest_article(fields: DataFrame) -> DataFrame:
    return first_by(fields, ["PMC_ID"], [-F.col("fetched_us"), F.col("url")])


def extract_article_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, abstract, body and year of every fetched article archive."""
    archives = read_table(spark, root, "fetched_payloads").where(F.col("source") == "pmc").select(
        F.regexp_extract("filename", r"PMC([0-9]+)", 1).alias("PMC_ID"), "url", "fetched_at", "content")
    fields = _latest_article(ops.extract_articles(archives))
    return fields.select("PMC_ID", "title", "abstract", "body", "year")


def _tagged(fields: DataFrame, lexicon) -> DataFrame:
    texts = fields.withColumn("_text", F.lower(F.concat_ws(" ", "title", "abstract", "body", "year")))
    return texts.withColumn("disorders_found", substring_terms(F.col("_text"), lexicon)).drop("_text")


def tag_article_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every article-preset term found as a substring of each extracted article."""
    lexicon = load_preset(spark, table_path(root, "term_map"), "article")
    return _tagged(extract_article_fields(spark, root), lexicon).select("PMC_ID", "disorders_found")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ops.ledger_ids(_responses(spark, root, "ledger"))


def ingest_articles(spark: SparkSession, root: str, ledger: DataFrame | None = None) -> DataFrame:
    """New articles to land: found by the searches, not in the ledger, with a readable archive."""
    lexicon = load_preset(spark, table_path(root, "term_map"), "article")
    seen = _ledger(spark, root) if ledger is None else ledger
    wanted = exclude_seen(resolve_archive_links(spark, root), seen, ["PMC_ID"])
    # The newest download of each link is chosen on keys alone and read where it was scanned; only texts move.
    downloads = read_table(spark, root, "fetched_payloads").select("url", "fetched_at", "content")
    newest = (downloads.join(wanted.select("url"), "url", "left_semi").groupBy("url")
              .agg(F.max("fetched_at").alias("fetched_at")))
    read = ops.extract_articles(marked(downloads, newest).withColumn("PMC_ID", F.lit(None).cast("string")))
    latest = newest.select(F.col("url").alias("_url"), F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("_us"))
    read = read.join(latest, (F.col("url") == F.col("_url")) & F.col("fetched_us").eqNullSafe(F.col("_us")), "left_semi")
    # Two downloads at the same moment: the smallest texts win.
    texts = ["title", "abstract", "body", "year"]
    once = first_by(read.select("url", *texts), ["url"], [F.col(c) for c in texts])
    fields = _tagged(wanted.join(once, "url"), lexicon)
    return fields.select("PMC_ID", F.col("title").alias("Title"), F.col("abstract").alias("Abstract"),
                         F.col("year").alias("Year"), "disorders_found")


def advance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after one ingest run: old ids plus the ids landed now."""
    old = _ledger(spark, root)
    landed = ingest_articles(spark, root, ledger=old).select("PMC_ID")
    return old.unionByName(landed).distinct()


def run_ingest_articles(spark: SparkSession, root: str, landing: str, ledger_root: str,
                        run_ts: datetime) -> dict[str, int]:
    """Land new articles as ``pmc_<id>_<ts>.json`` records, then advance the ledger.

    The ledger is an append-only table: ids in ``json_objects`` ledger bodies
    plus every id appended by earlier runs under ``ledger_root``.  It is
    appended only after the articles are written, and only with ids that were
    landed, so a failed article is retried by the next run and a second run on
    the same input finds nothing new.
    """
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    old = _ledger(spark, root)
    if path_exists(spark, ledger_root):
        old = old.unionByName(spark.read.schema("PMC_ID string").json(ledger_root)).distinct()
    articles = ingest_articles(spark, root, ledger=old).withColumn(
        "object_name", F.concat(F.lit("pmc_"), F.col("PMC_ID"), F.lit(f"_{stamp}.json")))
    staged = f"{landing}/data/json/pmc/run_{stamp}"
    landed = write_json(articles, staged)
    done = spark.read.schema("PMC_ID string").json(staged).join(old, "PMC_ID", "left_anti").distinct()
    done.write.mode("append").json(ledger_root)
    return {"landed": landed}



# The same result stated in SQL (DuckDB, tables registered as views by name).

# First anatomical T1w/T2w file per dataset and top-level folder, outside derivatives.
FIRST_MRI_FILES_SQL = """
SELECT dataset_id, folder, position, path FROM (
    SELECT dataset_id, split_part(path, '/', 1) AS folder, position, path,
           row_number() OVER (PARTITION BY dataset_id, split_part(path, '/', 1) ORDER BY position, path) AS rn
    FROM file_listing
    WHERE contains(path, '/anat/') AND (suffix(path, 'T1w.nii.gz') OR suffix(path, 'T2w.nii.gz'))
      AND NOT starts_with(path, 'derivatives/') AND NOT contains(path, '/derivatives/')
) WHERE rn = 1
"""

# First EEG recording per dataset and top-level folder, suffix ignoring case.
FIRST_EEG_FILES_SQL = """
SELECT dataset_id, folder, position, path FROM (
    SELECT dataset_id, split_part(path, '/', 1) AS folder, position, path,
           row_number() OVER (PARTITION BY dataset_id, split_part(path, '/', 1) ORDER BY position, path) AS rn
    FROM file_listing
    WHERE regexp_matches(lower(path), '\\.(edf|bdf|set|vhdr|vmrk|eeg|mat)$')
      AND NOT starts_with(path, 'derivatives/') AND NOT contains(path, '/derivatives/')
) WHERE rn = 1
"""

# Archive link of each id returned by the id searches (latest link response).
ARCHIVE_LINKS_SQL = """
WITH ids AS (
    SELECT DISTINCT unnest(json_extract_string(body, '$.esearchresult.idlist[*]')) AS PMC_ID
    FROM json_objects WHERE kind = 'idlist'
),
links AS (
    SELECT request_key AS PMC_ID, body,
           row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, object_key) AS rn
    FROM json_objects WHERE kind = 'links'
)
SELECT PMC_ID, url FROM (
    SELECT i.PMC_ID, regexp_extract(l.body, '(?s)(ftp://.*?\\.tar\\.gz)', 1) AS url
    FROM ids i JOIN links l ON l.PMC_ID = i.PMC_ID AND l.rn = 1
    WHERE i.PMC_ID IS NOT NULL
) WHERE url <> ''
"""

# Catalog datasets not yet landed under their modality folder.
UNLANDED_DATASETS_SQL = """
WITH pairs AS (
    SELECT CASE request_key WHEN 'MRI' THEN 'nii' WHEN 'EEG' THEN 'eeg' END AS modality_folder,
           unnest(json_extract_string(body, '$.data.datasets.edges[*].node.id')) AS dataset_id
    FROM json_objects WHERE kind = 'catalog'
),
landed AS (
    SELECT DISTINCT regexp_extract(object_key, '^data/([^/]+)/', 1) AS modality_folder,
           regexp_extract(object_key, '^data/[^/]+/([^/]+)/', 1) AS dataset_id
    FROM study_meta WHERE regexp_matches(object_key, '^data/[^/]+/[^/]+/')
)
SELECT DISTINCT p.modality_folder, p.dataset_id FROM pairs p
WHERE p.modality_folder IS NOT NULL AND p.dataset_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landed l
                  WHERE l.modality_folder = p.modality_folder AND l.dataset_id = p.dataset_id)
"""
