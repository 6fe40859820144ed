"""Links in force at a download, and the members of archives, against plain Python."""

from __future__ import annotations

import datetime
import gzip
import io
import random
import re
import tarfile

import pytest

from mindlake.operators.asof import latest_before
from mindlake.operators.landing import read_article
from mindlake.plans import downloads
from mindlake.sources.tables import read_table

START = datetime.datetime(2024, 1, 1)


@pytest.mark.parametrize("stretch", [3600, 10**8])
def test_the_fact_in_force(spark, stretch):
    pick = random.Random(7)
    at = lambda: START + datetime.timedelta(minutes=10 * pick.randrange(100))
    facts = [(pick.choice(["hot", "hot", "b", None]), at(), f"t{k:03}") for k in range(60)]
    events = [(pick.choice(["hot", "hot", "b", "c", None]), at(), k) for k in range(120)]
    got = latest_before(spark.createDataFrame(events, "k string, at timestamp, id int"),
                        spark.createDataFrame(facts, "k string, at timestamp, tie string"), "k", "at", "tie", stretch).collect()
    want = {}
    for key, when, number in events:
        held = [(at, tie) for k, at, tie in facts if k is not None and k == key and at <= when]
        latest = max((at for at, _ in held), default=None)
        want[number] = min((tie for at, tie in held if at == latest), default=None)
    assert {r.id: r.fact and r.fact.tie for r in got} == want and len(got) == len(events)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_link_audit(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    links = [r for r in read_table(spark, root, "json_objects").collect() if r.kind == "links"]
    want = {}
    for r in read_table(spark, root, "fetched_payloads").where("source = 'pmc'").collect():
        number = re.search("PMC([0-9]+)", r.filename or "")
        number = number and number[1]
        held = [x for x in links if x.request_key == number and number and x.fetched_at <= r.fetched_at]
        latest = max((x.fetched_at for x in held), default=None)
        body = min(((x.object_key, x.body) for x in held if x.fetched_at == latest), default=(None, None))[1]
        link = body and re.search(r"ftp://.*?\.tar\.gz", body, re.DOTALL)
        status = "no_response" if latest is None else "no_link" if not link else "current" if link[0] == r.url else "outdated"
        want[number, r.url, r.fetched_at.replace(tzinfo=None)] = (latest and latest.replace(tzinfo=None), link[0] if link else None, status)
    found = downloads.download_link_audit(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)


def archive(names, tail=b""):
    """A made-up archive; names that end with a slash are folders."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name in names:
            member = tarfile.TarInfo(name.rstrip("/"))
            member.type = tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            member.size = 0 if name.endswith("/") else 700
            tar.addfile(member, io.BytesIO(b"x" * member.size))
    return out.getvalue() + tail


def test_members():
    whole = archive(["a/", "a/b.nxml", "a/b.nxml"])
    assert downloads.members(gzip.compress(whole)) == [(0, "a", 0), (1, "a/b.nxml", 700), (2, "a/b.nxml", 700)]
    assert downloads.members(gzip.compress(archive([]))) == []
    broken = bytearray(whole)
    broken[512 + 20] ^= 255   # in the header of the second member
    for data in (b"", b"text", whole, gzip.compress(whole)[:-20], gzip.compress(whole[:1500]), gzip.compress(bytes(broken)), gzip.compress(b"text")):
        assert downloads.members(data) is None


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_inventory_of_the_tables(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = {tuple(r) for r in read_table(spark, root, "fetched_payloads").where("source = 'pmc'").collect()}
    found = downloads.archive_inventory(spark, root).collect()
    archives = [downloads.members(bytes(row[2])) for row in rows]
    assert len(found) == sum(1 if members is None else len(members) for members in archives)
    assert all(members and any(name.endswith(".nxml") for _, name, _ in members)
               for row, members in zip(rows, archives) if read_article(row[2]))
