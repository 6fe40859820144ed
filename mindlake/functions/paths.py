"""Fields encoded in landed object paths.

Landed imaging files are named
``data/<folder>/<dataset>/<source>_sub-<n>_<file>_<yyyyMMdd_HHmmss>.<ext>``;
search results are named ``semantic_scholar_<keyword>_<yyyyMMdd_HHmmss>.json``
with the keyword percent-encoded twice.  All extraction is regex-based and
native.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mindlake.functions.text import percent_decode


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def zone_folder(path: Column | str) -> Column:
    """The segment after ``data/`` (``nii`` or ``eeg``), ``""`` if none."""
    return F.regexp_extract(_col(path), r"(?:^|/)data/([^/]*)", 1)


def dataset_folder(path: Column | str) -> Column:
    """The segment after ``data/<folder>/``, ``""`` if none."""
    return F.regexp_extract(_col(path), r"(?:^|/)data/[^/]*/([^/]*)", 1)


def subject_digits(name: Column | str) -> Column:
    """Digits right after the first ``sub-``; ``""`` if there are none."""
    return F.regexp_extract(_col(name), r"^.*?sub-([0-9]*)", 1)


def ingest_timestamp(name: Column | str) -> Column:
    """The first ``_yyyyMMdd_HHmmss`` in a name, as text without the underscore."""
    return F.regexp_extract(_col(name), r"_([0-9]{8}_[0-9]{6})", 1)


def dataset_key(text: Column | str) -> Column:
    """The first ``ds`` followed by six digits, null if none."""
    return F.nullif(F.regexp_extract(_col(text), r"(ds[0-9]{6})", 1), F.lit(""))


def search_keyword(object_key: Column | str) -> Column:
    """The search keyword encoded in a search-result file name, decoded twice."""
    raw = F.regexp_extract(_col(object_key), r"semantic_scholar_(.*?)_[0-9]{8}", 1)
    return percent_decode(raw, times=2)
