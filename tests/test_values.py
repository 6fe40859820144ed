"""Values of summaries, archives and flattened responses against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from mindlake.plans import intake, live, statistics
from mindlake.sources.tables import read_table


def mean(values):
    known = [value for value in values if value is not None]
    return pytest.approx(sum(known) / len(known)) if known else None


def test_catalog_responses_give_one_row_for_each_dataset(spark, data_root):
    root = f"{data_root}/odd"
    want = []
    for r in read_table(spark, root, "json_objects").where("kind = 'catalog'").collect():
        edges = (((json.loads(r.body).get("data") or {}).get("datasets") or {}).get("edges")) or []
        for position, edge in enumerate(edges):
            node = edge.get("node") or {}
            meta = node.get("metadata") or {}
            want.append((r.object_key, position, r.request_key, node.get("id"), node.get("created"), meta.get("datasetName"),
                         meta.get("modalities"), meta.get("studyDesign"), meta.get("studyDomain"), meta.get("species")))
    found = [tuple(r) for r in intake.flatten_dataset_catalog(spark, root).collect()]
    assert want and sorted(found, key=repr) == sorted(want, key=repr)


def test_the_archive_holds_every_delivery_unchanged(spark, data_root):
    root = f"{data_root}/odd"
    fields = ["msg_offset", "post_id", "title", "selftext", "created_utc", "author", "url"]
    stored = live.archive_posts(spark, root)
    found = sorted(map(tuple, stored.select(fields).collect()))
    assert found == sorted(map(tuple, read_table(spark, root, "post_stream").select(fields).collect()))
    assert stored.select("object_name").distinct().count() == len(found)


def test_trend_compares_with_the_previous_year_on_record(spark, data_root):
    root = f"{data_root}/odd"
    values = defaultdict(lambda: defaultdict(list))
    for r in statistics.prevalence_by_disorder(spark, root).collect():
        if None not in (r.Entity, r.Year, r.percentage):
            values[r.Entity, r.disorder][r.Year].append(r.percentage)
    want = {}
    for key, years in values.items():
        before = None
        for year in sorted(years):
            own = sum(years[year]) / len(years[year])
            change = None if before is None else pytest.approx(own - before[1], abs=1e-9)
            want[*key, year] = (pytest.approx(own), before and before[0], change)
            before = (year, own)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in statistics.prevalence_trend(spark, root).collect()} == want


def test_survey_summary_is_the_mean_of_its_rows(spark, data_root):
    root = f"{data_root}/odd"
    rows = defaultdict(list)
    for r in statistics.survey_by_geography(spark, root).collect():
        rows[r.Continent, r.Year].append(r)
    want = {key: (*[mean([r[m] for r in own]) for m in ("NoTherapy", "Therapy", "Medication")], len(own)) for key, own in rows.items()}
    assert want and {tuple(r)[:2]: tuple(r)[2:] for r in statistics.survey_continent_summary(spark, root).collect()} == want
