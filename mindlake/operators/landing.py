"""Landing-zone transforms over already-fetched payloads and API responses.

Downloads happen elsewhere; these operators take tables of fetched bytes,
JSON response bodies and remote file listings and decide what to land, where,
and under which key.  JSON bodies are parsed with ``from_json`` against
declared schemas; only archive unpacking and XML parsing run in Python
(``mapInPandas``), one archive at a time.
"""

from __future__ import annotations

import io
import tarfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from mindlake.functions.text import strip_space
from mindlake.operators.relational import first_by

# Classification kinds and their landing extension and MIME type.
KIND_EXTENSION = {"JSON": ".json", "CSV": ".csv", "NII": ".nii.gz", "Plain Text": ".txt",
                  "Unknown Binary": ".bin"}
KIND_MIME = {"NII": "application/gzip", "EEG": "application/octet-stream", "CSV": "text/csv",
             "JSON": "application/json", "Plain Text": "text/plain"}
EEG_URL_SUFFIXES = (".edf", ".bdf", ".set", ".vhdr", ".vmrk", ".eeg", ".mat")

CATALOG_SCHEMA = (
    "data struct<datasets: struct<edges: array<struct<node: struct<id: string, created: string, "
    "metadata: struct<modalities: array<string>, studyDesign: string, studyDomain: string, "
    "species: string, datasetName: string>>>>>>"
)
SEARCH_ITEM_SCHEMA = ("paperId string, title string, publicationDate string, abstract string, "
                      "authors array<struct<name: string>>")
IDLIST_SCHEMA = "esearchresult struct<idlist: array<string>>"

# Values given to search-result fields whose key is absent from the response.
SEARCH_PLACEHOLDERS = {
    "title": "No title available",
    "publicationDate": "No publicationDate available",
    "abstract": "No abstract available",
    "paperId": "No ID available",
}


def _any_suffix(c: Column, suffixes) -> Column:
    test = None
    for s in suffixes:
        t = c.endswith(s)
        test = t if test is None else (test | t)
    return test


def _field_count(line: Column) -> Column:
    """Fields in one CSV line, splitting on commas outside double quotes."""
    return F.size(F.split(F.regexp_replace(line, r'"[^"]*"', ""), ","))


def looks_like_csv(text: Column) -> Column:
    """Not blank, and no line has more fields than the first line."""
    lines = F.split(text, r"\r?\n")
    first = _field_count(F.get(lines, 0))
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))
    ok = F.forall(rest, lambda ln: _field_count(ln) <= first)
    return (F.length(strip_space(text)) > 0) & F.coalesce(ok, F.lit(True))


def payload_kind(url: Column, content_type: Column, content: Column) -> Column:
    """Kind of a fetched payload; the first matching rule wins, null for unknown."""
    head = F.substring(content, 1, 100).cast("string")
    text = content.cast("string")
    ct = F.coalesce(content_type, F.lit(""))
    octet = (F.when(head.contains("EDF"), F.lit("EEG"))
             .when(head.contains("NRRD") | head.contains("NiFTI"), F.lit("NII"))
             .otherwise(F.lit("Unknown Binary")))
    return (F.when(url.endswith(".nii.gz"), F.lit("NII"))
            .when(_any_suffix(url, EEG_URL_SUFFIXES), F.lit("EEG"))
            .when(ct.contains("application/json") | ct.contains("text/json"), F.lit("JSON"))
            .when(ct.contains("application/csv") | ct.contains("text/csv"), F.lit("CSV"))
            .when(ct.contains("application/octet-stream"), octet)
            .when(ct.contains("text/plain"),
                  F.when(looks_like_csv(text), F.lit("CSV")).otherwise(F.lit("Plain Text"))))


def classify(payloads: DataFrame) -> DataFrame:
    """Payloads with a ``kind``; unknown kinds are dropped."""
    kind = payload_kind(F.col("url"), F.col("content_type"), F.col("content"))
    return payloads.withColumn("kind", kind).where(F.col("kind").isNotNull())


def _map_literal(mapping: dict) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def landing_keys(classified: DataFrame) -> DataFrame:
    """Add ``landing_key``, ``mime`` and ``length`` to classified payloads.

    Keys look like ``data/<kind>/[<dataset>/]<source>_<filename>_<yyyyMMdd_HHmmss><ext>``;
    EEG keeps its own last extension.
    """
    kind = F.col("kind")
    own_ext = F.regexp_extract(F.coalesce(F.col("filename"), F.lit("")), r"(\.[^.]*)$", 1)
    ext = F.when(kind == "EEG", own_ext).otherwise(
        F.coalesce(F.try_element_at(_map_literal(KIND_EXTENSION), kind), F.lit("")))
    folder = F.concat(F.lit("data/"), F.lower(kind), F.lit("/"),
                      F.when(F.col("dataset_id").isNotNull(), F.concat(F.col("dataset_id"), F.lit("/")))
                      .otherwise(F.lit("")))
    name = F.concat_ws("_", F.coalesce(F.col("source"), F.lit("")), F.coalesce(F.col("filename"), F.lit("")),
                       F.date_format("fetched_at", "yyyyMMdd_HHmmss"))
    mime = F.coalesce(F.try_element_at(_map_literal(KIND_MIME), kind), F.lit("application/octet-stream"))
    return classified.select(
        "*",
        F.concat(folder, name, ext).alias("landing_key"),
        mime.alias("mime"),
        F.octet_length("content").cast("long").alias("length"),
    )


def csv_header(text: Column) -> Column:
    """Header names of a CSV text: first line, split on commas, trimmed, quotes removed."""
    first = F.get(F.split(text, r"\r?\n"), 0)
    return F.transform(F.split(first, ","), lambda n: F.trim(F.regexp_replace(n, '"', "")))


def csv_family(header: Column) -> Column:
    """``prevalence``, ``survey`` or ``rejected`` by the names a header holds."""
    def has_all(names):
        test = None
        for n in names:
            t = F.array_contains(header, n)
            test = t if test is None else (test & t)
        return test
    return (F.when(has_all(("Entity", "Code", "Year")), F.lit("prevalence"))
            .when(has_all(("Period", "Start", "End")), F.lit("survey"))
            .otherwise(F.lit("rejected")))


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def csv_records(content: pd.Series) -> pd.Series:
    """Records of each CSV file, header first; blank lines are none, and empty cells are null.

    Quoted cells may hold commas, line breaks and doubled quotes.
    """
    import csv
    import io
    import sys

    csv.field_size_limit(sys.maxsize)

    def records(data):
        lines = csv.reader(io.StringIO(bytes(data).decode("utf-8", "replace"), newline=""))
        return [[cell or None for cell in line] for line in lines if len(line) > 1 or "".join(line).strip()]

    return content.map(records, na_action="ignore")


def csv_cells(payloads: DataFrame, names: list[str], source: str = "filename", keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of CSV payloads as ``source_file, line_no`` plus one text cell per name.

    Each payload is read by its own header, so column order and extra columns
    do not matter; a name absent from a header gives null cells.  ``keep`` names
    payload columns that every line carries.
    """
    files = payloads.select(F.col(source).alias("source_file"), *keep, csv_records("content").alias("_records"))
    rows = files.select("source_file", *keep, F.transform(F.get("_records", F.lit(0)), F.trim).alias("_header"),
                        F.posexplode("_records").alias("_pos", "_cells")).where(F.col("_pos") > 0)

    def cell(name):
        at = F.array_position("_header", name)
        return F.when(at > 0, F.get("_cells", (at - 1).cast("int"))).alias(name)

    return rows.select("source_file", *keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
                       *[cell(n) for n in names])


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """One metadata row per dataset node of catalog responses."""
    body = F.from_json("body", CATALOG_SCHEMA)
    rows = responses.select("object_key", F.col("request_key").alias("modality"),
                            F.posexplode(body["data"]["datasets"]["edges"]).alias("position", "edge"))
    node = F.col("edge.node")
    meta = node["metadata"]
    return rows.select(
        "object_key", F.col("position").cast("int"), "modality",
        node["id"].alias("id"), node["created"].alias("date"), meta["datasetName"].alias("name"),
        meta["modalities"].alias("modalities"), meta["studyDesign"].alias("studyDesign"),
        meta["studyDomain"].alias("studyDomain"), meta["species"].alias("species"),
    )


def flatten_search(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per paper of search responses; absent keys take placeholders, nulls stay.

    ``extra`` response columns (such as ``fetched_at``) are carried along.
    """
    items = F.from_json("body", "data array<string>")["data"]
    rows = responses.select("object_key", F.col("request_key").alias("keyword"), *extra,
                            F.posexplode(items).alias("position", "_item"))
    keys = F.json_object_keys("_item")
    item = F.from_json("_item", SEARCH_ITEM_SCHEMA)

    def field(name):
        present = F.coalesce(F.array_contains(keys, name), F.lit(False))
        return F.when(present, item[name]).otherwise(F.lit(SEARCH_PLACEHOLDERS[name])).alias(name)

    return rows.select(
        "object_key", F.col("position").cast("int"), "keyword",
        field("paperId"), field("title"), field("publicationDate"),
        F.coalesce(F.concat_ws(", ", item["authors"]["name"]), F.lit("")).alias("authors"),
        field("abstract"),
        *extra,
    )


def returned_ids(responses: DataFrame) -> DataFrame:
    """Distinct article ids listed by id-search responses."""
    ids = F.from_json("body", IDLIST_SCHEMA)["esearchresult"]["idlist"]
    return responses.select(F.explode(ids).alias("PMC_ID")).where(F.col("PMC_ID").isNotNull()).distinct()


def archive_links(link_responses: DataFrame) -> DataFrame:
    """``PMC_ID, url``: first ``ftp://…tar.gz`` in each id's latest link response."""
    latest = _latest_by(link_responses)
    url = F.regexp_extract(F.col("body"), r"(?s)(ftp://.*?\.tar\.gz)", 1)
    return latest.select("PMC_ID", url.alias("url")).where(F.col("url") != "")


def _latest_by(link_responses: DataFrame) -> DataFrame:
    rows = link_responses.select(F.col("request_key").alias("PMC_ID"), "fetched_at", "body", "object_key")
    order = [-F.unix_micros(F.col("fetched_at").cast("timestamp")), F.col("object_key")]
    return first_by(rows, ["PMC_ID"], order)


def ledger_ids(ledger_objects: DataFrame) -> DataFrame:
    """Distinct ids held by ledger bodies (JSON arrays of ids)."""
    ids = F.from_json("body", "array<string>")
    return ledger_objects.select(F.explode(ids).alias("PMC_ID")).where(F.col("PMC_ID").isNotNull()).distinct()


# --- article archives -----------------------------------------------------

ARTICLE_RESULT = ("PMC_ID string, url string, fetched_us long, title string, abstract string, "
                  "body string, year string")


def _text_of(elements) -> str:
    parts = []
    for el in elements:
        parts.extend(el.itertext())
    return " ".join(parts).strip()


def _outermost(element, tag: str) -> Iterator:
    """Elements named ``tag`` under ``element`` that lie in no other one, in document order."""
    waiting = list(element)[::-1]
    while waiting:
        found = waiting.pop()
        if found.tag == tag:
            yield found
        else:
            waiting.extend(list(found)[::-1])


def read_article(archive: bytes | None):
    """``(title, abstract, body, year)`` of the first ``.nxml`` article in a tar.gz.

    Returns None for an unreadable archive, an archive without an article, XML
    that does not parse, or an article whose title is present but empty.
    """
    if archive is None:
        return None
    try:
        with tarfile.open(fileobj=io.BytesIO(bytes(archive)), mode="r:gz") as tar:
            member = next((m for m in tar.getmembers() if m.name.endswith(".nxml")), None)
            if member is None:
                return None
            handle = tar.extractfile(member)
            if handle is None:
                return None
            xml_text = handle.read().decode("utf-8")
        root = ET.fromstring(xml_text)
    except (tarfile.TarError, OSError, EOFError, UnicodeDecodeError, ET.ParseError, ValueError):
        return None
    article = root if root.tag == "article" else root.find("article")
    if article is None:
        return None
    meta = article.find("front/article-meta")
    title_el = meta.find("title-group/article-title") if meta is not None else None
    if title_el is None:
        title = "No Title"
    else:
        title = _text_of([title_el])
        if title == "":
            return None
    abstract_el = meta.find("abstract") if meta is not None else None
    paragraphs = [] if abstract_el is None else list(_outermost(abstract_el, "p"))
    abstract = _text_of(paragraphs) if paragraphs else "No Abstract"
    pub = meta.find("pub-date") if meta is not None else None
    year_el = pub.find("year") if pub is not None else None
    year = "No Date" if year_el is None else _text_of([year_el])
    body_el = article.find("body")
    body = "" if body_el is None else _text_of([body_el])
    return title, abstract, body, year


def _article_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        keep, titles, abstracts, bodies, years = [], [], [], [], []
        for i, content in enumerate(pdf["content"]):
            fields = read_article(content)
            if fields is None:
                continue
            keep.append(i)
            titles.append(fields[0])
            abstracts.append(fields[1])
            bodies.append(fields[2])
            years.append(fields[3])
        picked = pdf.iloc[keep]
        yield pd.DataFrame({
            "PMC_ID": picked["PMC_ID"].to_numpy(dtype=object),
            "url": picked["url"].to_numpy(dtype=object),
            "fetched_us": pd.array(picked["fetched_us"].to_numpy(), dtype="Int64"),
            "title": pd.Series(titles, dtype=object), "abstract": pd.Series(abstracts, dtype=object),
            "body": pd.Series(bodies, dtype=object), "year": pd.Series(years, dtype=object),
        })


def extract_articles(archives: DataFrame) -> DataFrame:
    """Article fields of ``(PMC_ID, url, fetched_at, content)`` archives.

    Unreadable archives give no row.  ``fetched_us`` is the fetch time in
    microseconds, carried for choosing among repeated downloads.
    """
    rows = archives.select("PMC_ID", "url", F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("fetched_us"), "content")
    return rows.mapInPandas(_article_batches, ARTICLE_RESULT)
