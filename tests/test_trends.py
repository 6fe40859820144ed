"""Overlapping periods, moving baselines and subtotals against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from mindlake.operators import periods
from mindlake.plans import statistics, trends


def day(n):
    return datetime.date(2020, 1, 1) + datetime.timedelta(n)


def test_period_overlaps(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["x", None]), pick.choice("ab"), (k := pick.randrange(60)), k + pick.randrange(5)) for _ in range(60)]
    rows += [("x", "c", 0, 9), ("x", "c", 9, 19), ("x", "c", 31, 35), ("x", "c", 31, 35), (None, "d", 3, 3)]
    table = spark.createDataFrame([(i, s, day(a), day(b)) for i, s, a, b in rows], "i string, s string, a date, b date")
    groups = defaultdict(set)
    for i, s, a, b in rows:
        groups[i, s].add((a, b))
    want = {key: (len(own), sum(any(o != p and o[0] <= p[1] and p[0] <= o[1] for o in own) for p in own),
                  max(sum(a <= d <= b for a, b in own) for d in range(70))) for key, own in groups.items()}
    got = {(r.i, r.s): (r.periods, r.overlapping_periods, r.most_at_once)
           for r in periods.period_overlaps(table, ["i", "s"], "a", "b").collect()}
    assert got == want and got["x", "c"] == (3, 2, 2)


def test_outliers_look_back_over_years_and_not_rows(spark):
    rows = [("a", 2001, 4.0), ("a", 2003, 4.0), ("a", 2006, 7.0), ("b", 2000, 1.0), ("b", 2006, 9.0), ("c", 2000, 2.0), ("c", 2001, 3.0),
            ("d", 2000, 0.1), ("d", 2001, 0.15), ("e", 2000, 0.0), ("e", 2001, 0.1)]
    table = spark.createDataFrame(rows, "Entity string, Year int, value double")
    got = sorted(tuple(r) for r in periods.far_from_baseline(table, ["Entity"], 5, 0.5).collect())
    assert got == [("a", 2006, 7.0, 4.0, 2), ("e", 2001, 0.1, 0.0, 1)]


def test_outliers_of_the_tables(spark, data_root):
    root = f"{data_root}/odd"
    values = defaultdict(list)
    for r in statistics.prevalence_by_disorder(spark, root).collect():
        if None not in (r.Entity, r.Year, r.percentage):
            values[r.Entity, r.disorder, r.Year].append(r.percentage)
    means = {key: sum(own) / len(own) for key, own in values.items()}
    want = {}
    for (entity, disorder, year), value in means.items():
        before = [means[entity, disorder, y] for y in range(year - 5, year) if (entity, disorder, y) in means]
        if before and abs(value - sum(before) / len(before)) > 0.5 * abs(sum(before) / len(before)) + 1e-9:
            want[entity, disorder, year] = len(before)
    assert {(r.Entity, r.disorder, r.Year): r.baseline_years for r in trends.prevalence_outliers(spark, root).collect()} == want


def test_subtotals_tell_a_place_without_a_name_from_a_total(spark, data_root):
    rows = [("d", 2000, "Asia", "x", 1.0), ("d", 2000, "Asia", "y", None), ("d", 2000, "Unknown", None, 4.0), ("d", None, "Asia", "x", 3.0)]
    table = spark.createDataFrame(rows, "disorder string, Year int, Continent string, Entity string, percentage double")
    got = {tuple(r)[:4]: tuple(r)[5:] for r in periods.subtotals(table).collect()}
    assert got == {
        ("place", "Asia", "x", 2000): (1.0, 1), ("place", "Asia", "y", 2000): (None, 1), ("place", "Unknown", None, 2000): (4.0, 1),
        ("continent", "Asia", None, 2000): (1.0, 2), ("continent", "Unknown", None, 2000): (4.0, 1), ("world", None, None, 2000): (2.5, 3),
        ("place", "Asia", "x", None): (3.0, 1), ("continent", "Asia", None, None): (3.0, 1), ("world", None, None, None): (3.0, 1)}
    found = trends.prevalence_subtotals(spark, f"{data_root}/odd").groupBy("level").sum("rows").collect()
    assert {r[1] for r in found} == {statistics.prevalence_by_disorder(spark, f"{data_root}/odd").count()}
    assert len(found) == 3


def test_period_overlap_of_the_tables(spark, data_root):
    found = trends.survey_period_overlap(spark, f"{data_root}/odd").collect()
    clean = statistics.clean_therapy_survey(spark, f"{data_root}/odd").collect()
    assert sum(r.periods for r in found) == len({(r.Indicator, r.State, r.Start, r.End) for r in clean})
    assert all(r.overlapping_periods != 1 and 1 <= r.most_at_once <= r.periods for r in found)
    assert len(found) == len({(r.Indicator, r.State) for r in clean})
