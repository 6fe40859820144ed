"""Jobs that look into downloaded article archives: which link they came from, and what they hold."""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from mindlake.operators.asof import latest_before
from mindlake.plans.intake import _utc_timestamp, _with_own_source
from mindlake.sources.tables import read_table


def download_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each article download used the archive link in force at that moment.

    ``status`` is ``no_response`` if no link response had come by then, ``no_link`` if the
    latest one held no archive, and else ``current`` or ``outdated``.
    """
    number = F.nullif(F.regexp_extract("filename", "PMC([0-9]+)", 1), F.lit("")).alias("PMC_ID")
    downloads = read_table(spark, root, "fetched_payloads").where(F.col("source") == "pmc").select(
        number, "url", _utc_timestamp("fetched_at")).distinct()
    link = F.nullif(F.regexp_extract("body", r"(?s)(ftp://.*?\.tar\.gz)", 1), F.lit("")).alias("link_url")
    responses = read_table(spark, root, "json_objects").where(F.col("kind") == "links").select(
        F.col("request_key").alias("PMC_ID"), _utc_timestamp("fetched_at"), "object_key", link)
    met = latest_before(downloads, responses, "PMC_ID", "fetched_at", "object_key")
    link_url = F.col("fact.link_url")
    status = (F.when(F.col("fact").isNull(), "no_response").when(link_url.isNull(), "no_link")
              .when(link_url == F.col("url"), "current").otherwise("outdated"))
    return met.select("PMC_ID", "url", "fetched_at", F.col("fact.fetched_at").alias("link_fetched_at"),
                      link_url.alias("link_url"), status.alias("status"))


def members(archive: bytes) -> list[tuple[int, str, int]] | None:
    """Place, name and size of each member of a gzip-compressed tar archive; None if it can't be read to its end."""
    import gzip
    import tarfile
    import zlib

    try:
        with gzip.GzipFile(fileobj=io.BytesIO(archive)) as data, tarfile.open(fileobj=data, mode="r:") as tar:
            found = [(k, member.name, member.size if member.isreg() else 0) for k, member in enumerate(tar)]
            # A broken header ends the list like the real end does, but only zeros may follow that.
            data.seek(tar.offset)
            while rest := data.read(1 << 20):
                if rest.count(0) < len(rest):
                    return None
            return found
    except (tarfile.TarError, OSError, EOFError, ValueError, zlib.error):
        return None


@udtf(returnType="position int, name string, size long, is_readable boolean")
class ArchiveMembers:
    """The members of one archive, or a single row that says it can't be read."""

    def eval(self, archive: bytes) -> Iterator[tuple]:
        found = members(bytes(archive))
        if found is None:
            yield None, None, None, False
        for member in found or ():
            yield *member, True


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file inside the fetched article archives, with one row for each archive that is corrupt.

    Equal payload rows count once; they are told apart by a digest after reading, so no archive is shuffled.
    """
    payloads = _with_own_source(read_table(spark, root, "fetched_payloads").where(F.col("source") == "pmc"))
    archives = payloads.select("own_source", "url", _utc_timestamp("fetched_at"), "content")
    listed = archives.lateralJoin(ArchiveMembers(F.col("content").outer()))
    return listed.select("own_source", "url", "fetched_at", "position", "name", "size", "is_readable").distinct().drop("own_source")
