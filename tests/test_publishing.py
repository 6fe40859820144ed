"""Refreshes from fetched files, monitoring of papers, datasets and arrivals, topic decoding."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from helpers import normalized_rows

from mindlake.operators.statistics import DISORDER_MEASURES, context_correlations
from mindlake.plans import intake, live, literature, neuro, serving, statistics
from mindlake.streaming import posts

FETCHED = datetime.datetime(2024, 5, 1, 12)
PAYLOADS = ("url string, content_type string, content binary, source string, filename string, dataset_id string, "
            "fetched_at timestamp_ntz")


def payload(url, text):
    return (url, "text/csv", text.encode(), "stats", url.rsplit("/", 1)[-1], None, FETCHED)


@pytest.fixture(scope="module")
def lake_input(spark, data_root, tmp_path_factory):
    """The smallest statistics tables with made-up CSV payloads beside them."""
    root = str(tmp_path_factory.mktemp("input"))
    for table in ("stat_rows", "survey_rows", "place_map"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    twice = payload("http://a/1.csv", 'Year,Code,Entity,Unemployment\n2019.0,KOR,"Korea, ""South""\nRep",4\n\n'
                                      '2019,KOR,"Korea, ""South""\nRep",6\n')
    rows = [twice, twice, payload("http://a/2.csv", 'Entity,Code,Year\n'),
            payload("http://a/3.csv", 'Period,Start,End,State,Therapy\n"Aug 19 - Aug 31, 2020",8/19/2020,8/31/2020,Nowhere,140\n'
                                      'June,8/19/2020,8/31/2020,Nowhere,1\n'),
            payload("http://a/4.csv", 'End,x\n2021-02-03,1\n31/12/2022,1\n31/02/2022,1\n')]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{root}/fetched_payloads.parquet")
    return root


def test_years_covered_by_fetched_files(spark, lake_input):
    rows = intake.source_year_coverage(spark, lake_input).select("url", "year_column", "Year", "lines").collect()
    assert {tuple(r) for r in rows} == {
        ("http://a/1.csv", "Year", 2019, 2), ("http://a/3.csv", "Period", 2020, 1), ("http://a/3.csv", "Period", None, 1),
        ("http://a/4.csv", "End", 2021, 1), ("http://a/4.csv", "End", 2022, 1), ("http://a/4.csv", "End", None, 1)}


def test_this_runs_search_papers_are_newer_than_all_earlier_ones(spark):
    from mindlake.operators.papers import clean_search

    # made-up papers: the earlier object carries the later time stamp
    schema = "object_key string, title string, publicationDate string, authors string, abstract string, paperId string"
    old = [("semantic_scholar_old_20300101_000000.json", "old", None, None, "x", "p")]
    new = [(f"semantic_scholar_{k}_20200101_000000.json", k, None, None, "x", "p") for k in ("a%2520b", "a")]
    got = clean_search(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert [(r.title, r.disorders) for r in got] == [("a", "a")]


def test_dropped_and_cleaned_papers_are_all_papers(spark, data_root):
    root = f"{data_root}/odd"
    dropped = literature.dropped_paper_records(spark, root).collect()
    docs = pd.read_parquet(f"{root}/search_docs.parquet")
    usable = docs[docs.paperId.notna() & docs.abstract.notna()]
    want = {"no_id": docs.paperId.isna().sum(), "no_abstract": (docs.paperId.notna() & docs.abstract.isna()).sum(),
            "superseded": len(usable) - usable.paperId.str.strip().nunique()}
    assert Counter(r.reason for r in dropped if r.source == "search") == Counter({k: int(v) for k, v in want.items()})
    articles = len(pd.read_parquet(f"{root}/article_docs.parquet"))
    assert sum(r.source == "fulltext" for r in dropped) + literature.clean_fulltext_papers(spark, root).count() == articles


def test_datasets_landed_in_part(spark, data_root):
    root = f"{data_root}/odd"
    def pairs(table, column):
        paths = pd.read_parquet(f"{root}/{table}.parquet", columns=[column])[column]
        return Counter(tuple(("/" + p).split("/data/", 1)[1].split("/")[:2]) for p in paths)
    files, meta = pairs("scan_objects", "path"), pairs("study_meta", "object_key")
    want = {(*k, "metadata", n) for k, n in files.items() if k not in meta} | {
        (*k, "files", 0) for k in meta if k not in files}
    assert want and {tuple(r) for r in neuro.unfinished_imaging_datasets(spark, root).collect()} == want


def test_correlations_match_numpy(spark, data_root):
    root = f"{data_root}/sf0.001"
    clean = statistics.clean_prevalence(spark, root)
    rows = clean.toPandas()
    got = {(r.disorder, r.context): r for r in statistics.prevalence_context_correlation(spark, root).collect()}
    assert len(got) == 14
    for measure in DISORDER_MEASURES:
        for context in ("Unemployment", "SuicideDeathsRate"):
            both = rows[[measure, context]].dropna()
            r = got[measure.lower(), context]
            assert r.pairs == len(both)
            assert r.correlation == pytest.approx(np.corrcoef(both[measure], both[context])[0, 1])
    assert {(r.pairs, r.correlation) for r in context_correlations(clean.limit(0)).collect()} == {(0, None)}


def test_arrivals_per_day(spark, data_root):
    root = f"{data_root}/sf0.001"
    table = pd.read_parquet(f"{root}/post_stream.parquet")
    day = table.received_at.dt.date
    waited = (table.received_at - pd.Timestamp(0)).dt.total_seconds() - table.created_utc
    want = {d: (len(g), int((g > 7200).sum())) for d, g in waited.groupby(day)}
    shares = live.late_post_share(spark, root).collect()
    assert {r.day: (r.posts, r.late_posts) for r in shares} == want
    assert all(r.late_share == r.late_posts / r.posts for r in shares)
    daily = live.daily_arrival_mention_counts(spark, root)
    arrived = dict(zip(table.msg_offset, day))
    tags = Counter((arrived[r.msg_offset], r.disorder) for r in live.tag_canonical_mentions(spark, root).collect())
    assert {(r.day, r.disorder): r["count"] for r in daily.collect()} == tags


def test_malformed_messages_are_set_aside_whole(spark, tmp_dir):
    # made-up messages: a whole one, one cut short, text that is no JSON, and one without an id
    whole = json.dumps({"id": "a", "title": " Ünï 😀", "selftext": None, "created_utc": 1.5, "author": "None", "url": "u"})
    values = [whole, whole[:-1], "text", "{}", None]
    raw = spark.createDataFrame([(0, k, None, v and v.encode()) for k, v in enumerate(values)],
                                "partition int, offset long, timestamp timestamp, value binary")
    raw.write.parquet(f"{tmp_dir}/topic")
    stream = spark.readStream.schema(raw.schema).parquet(f"{tmp_dir}/topic")
    for _ in range(2):  # the second start finds nothing new
        for query in live.store_topic_messages(stream, f"{tmp_dir}/out", f"{tmp_dir}/state", live.ONCE):
            query.awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/out/posts").select("msg_partition", "msg_offset", *posts.POST_FIELDS)
    assert [tuple(r) for r in got.collect()] == [(0, 0, "a", " Ünï 😀", None, 1.5, "None", "u")]
    aside = spark.read.parquet(f"{tmp_dir}/out/malformed").collect()
    assert {(r.offset, r.value and bytes(r.value).decode()) for r in aside} == set(enumerate(values)) - {(0, whole)}


def test_published_report_equals_the_views_on_raw_tables(spark, data_root):
    root, name = f"{data_root}/sf0.001", "depression"
    got = serving.serve_published_report(spark, root).collect()
    want = [("menu", r.canonical, None) for r in serving.disorder_menu(spark, root).collect()]
    want += [("place", r.Entity, None) for r in serving.countries_for_disorder(spark, root, name).collect()]
    want += [("series", str(r.Year), r.percentage) for r in statistics.country_prevalence_series(spark, root).collect()]
    want += [("papers", None, float(serving.papers_for_disorder(spark, root, name).count()))]
    want += [("year", str(r.year), float(r["count"])) for r in serving.articles_per_year(spark, root, name).collect()]
    want += [("latest", r.title, float(r.rank)) for r in serving.latest_articles(spark, root, name).collect()]
    want += [("dataset", r.dataset_id, None) for r in serving.dataset_listing(spark, root, name).collect()]
    assert normalized_rows(got) == normalized_rows(want)


def test_prevalence_series_is_the_files_values(spark, data_root):
    root = f"{data_root}/sf0.001"
    clean = statistics.clean_prevalence(spark, root).toPandas()
    world = clean[(clean.Entity == "world") & clean.Year.notna()]
    want = [(r.source_file, r.line_no, int(r.Year), None if pd.isna(r.DepressiveDisorders) else r.DepressiveDisorders)
            for r in world.itertuples()]
    got = statistics.country_prevalence_series(spark, root).collect()
    assert want and normalized_rows(got) == normalized_rows(want)
