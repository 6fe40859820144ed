"""Queries checked against plain-Python brute-force versions of the same rules.

The tables are read with pyarrow, the rules re-applied row by row in Python,
and the results compared with the Spark jobs on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from datetime import date

import pyarrow.parquet as pq
import pytest

from mindlake.plans import intake, literature, neuro, statistics
from tests.helpers import assert_rows_close, normalized_rows

SCALES = ["sf0.01", "odd"]
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MEASURES = ["AlcoholUseDisorders", "DrugUseDisorders", "DepressiveDisorders", "BipolarDisorder",
            "AnxietyDisorders", "EatingDisorders", "Schizophrenia", "TotalPercentageOfPopulation",
            "Unemployment", "SuicideDeathsRate"]
CELLS = ["Entity", "Code", "Year"] + MEASURES


def rows_of(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def norm(v):
    return None if v is None else unicodedata.normalize("NFKC", v.strip().lower())


def number(v):
    if v is None or not DECIMAL.fullmatch(v):
        return None
    f = float(v)
    return None if math.isnan(f) else f


def whole(v):
    f = number(v)
    if f is None or not math.isfinite(f) or f != math.floor(f) or abs(f) > 2**31 - 1:
        return None
    return int(f)


def clip(f):
    return None if f is None else min(max(f, 0.0), 100.0)


def drop_repeats(rows, cells):
    first = {}
    for r in rows:
        key = (r["source_file"],) + tuple(r[c] for c in cells)
        if key not in first or r["line_no"] < first[key]["line_no"]:
            first[key] = r
    return list(first.values())


def py_clean_prevalence(root):
    out = []
    for r in drop_repeats(rows_of(root, "stat_rows"), CELLS):
        n = {c: norm(r[c]) for c in CELLS}
        year = whole(n["Year"])
        vals = {c: number(n[c]) for c in MEASURES}
        vals["TotalPercentageOfPopulation"] = clip(vals["TotalPercentageOfPopulation"])
        if n["Code"] is None and year is None:
            continue
        out.append((r["source_file"], r["line_no"], n["Entity"], n["Code"], year, *[vals[c] for c in MEASURES]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clean_prevalence(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = normalized_rows(statistics.clean_prevalence(spark, root).collect())
    assert got == normalized_rows(py_clean_prevalence(root))


@pytest.mark.parametrize("scale", SCALES)
def test_prevalence_unpivot_is_seven_fold(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    clean = statistics.clean_prevalence(spark, root).count()
    assert statistics.prevalence_by_disorder(spark, root).count() == 7 * clean


def py_date(v):
    if v is None:
        return None
    v = v.strip()
    layouts = []
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if m:
        a, b, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
        layouts += [(y, a, b), (y, b, a)]
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", v)
    if m:
        layouts.append((int(m.group(1)), int(m.group(2)), int(m.group(3))))
    for y, mo, d in layouts:
        try:
            return date(y, mo, d)
        except ValueError:
            continue
    return None


SURVEY_CELLS = ["Indicator", "Group", "State", "Period", "Start", "End", "NoTherapy", "Therapy", "Medication"]


def py_clean_survey(root):
    out = []
    for r in drop_repeats(rows_of(root, "survey_rows"), SURVEY_CELLS):
        n = {c: norm(r[c]) for c in SURVEY_CELLS}
        start, end = py_date(n["Start"]), py_date(n["End"])
        if start is None or end is None or end < start:
            continue
        out.append((r["source_file"], r["line_no"], n["Indicator"], n["Group"], n["State"], n["Period"],
                    start.strftime("%d/%m/%Y"), end.strftime("%d/%m/%Y"),
                    clip(number(n["NoTherapy"])), clip(number(n["Therapy"])), clip(number(n["Medication"]))))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clean_therapy_survey(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = normalized_rows(statistics.clean_therapy_survey(spark, root).collect())
    assert got == normalized_rows(py_clean_survey(root))


@pytest.mark.parametrize("scale", SCALES)
def test_standardize_survey_dates(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = []
    for r in rows_of(root, "survey_rows"):
        s, e = py_date(r["Start"]), py_date(r["End"])
        want.append((r["source_file"], r["line_no"], s and s.strftime("%d/%m/%Y"), e and e.strftime("%d/%m/%Y")))
    got = normalized_rows(statistics.standardize_survey_dates(spark, root).collect())
    assert got == normalized_rows(want)


def leaves(node, out):
    if isinstance(node, str):
        out.append(node)
    elif isinstance(node, list):
        for x in node:
            leaves(x, out)
    elif isinstance(node, dict):
        for x in node.values():
            leaves(x, out)


def flat(v):
    if v is None:
        return None
    try:
        parsed = json.loads(v)
    except ValueError:
        return v
    if not isinstance(parsed, (list, dict)):
        return v
    out = []
    leaves(parsed, out)
    return " ".join(out)


def ts_of(key):
    m = re.search(r"_(\d{8})_(\d{6})", key)
    return int(m.group(1) + m.group(2)) if m else -1


def py_fulltext(root):
    best = {}
    for r in rows_of(root, "article_docs"):
        pid = None if r["PMC_ID"] is None else r["PMC_ID"].strip()
        if pid is None or r["Abstract"] is None:
            continue
        rank = (-ts_of(r["object_key"]), r["object_key"])
        if pid not in best or rank < best[pid][0]:
            best[pid] = (rank, r)
    out = []
    for pid, (_, r) in best.items():
        y = number(None if r["Year"] is None else r["Year"].strip())
        out.append((pid, norm(r["Title"]) or "", norm(flat(r["Abstract"])) or "",
                    None if y is None else int(y), ", ".join(r["disorders_found"] or [])))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clean_fulltext_papers(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = normalized_rows(literature.clean_fulltext_papers(spark, root).collect())
    assert got == normalized_rows(py_fulltext(root))


def keyword(key):
    from urllib.parse import unquote

    m = re.search(r"semantic_scholar_(.*?)_[0-9]{8}", key)
    raw = m.group(1) if m else ""
    return unquote(unquote(raw))


def py_search(root):
    best = {}
    for r in rows_of(root, "search_docs"):
        pid = None if r["paperId"] is None else r["paperId"].strip()
        if pid is None or r["abstract"] is None:
            continue

        def nf(x):
            return (0, "") if x is None else (1, x)
        rank = (-ts_of(r["object_key"]), r["object_key"], nf(r["title"]), nf(r["abstract"]),
                nf(r["publicationDate"]))
        if pid not in best or rank < best[pid][0]:
            best[pid] = (rank, r)
    out = []
    for pid, (_, r) in best.items():
        head = (r["publicationDate"] or "")[:4]
        year = int(head) if re.fullmatch(r"[0-9]{4}", head) else None
        out.append((pid, norm(r["title"]) or "", r["authors"], norm(flat(r["abstract"])) or "", year,
                    keyword(r["object_key"])))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clean_search_papers(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = normalized_rows(literature.clean_search_papers(spark, root).collect())
    assert got == normalized_rows(py_search(root))


@pytest.mark.parametrize("scale", SCALES)
def test_papers_by_disorder(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = []
    for pid, title, abstract, year, disorders in py_fulltext(root):
        want.append((pid, title, None, abstract, year, disorders))
    want += py_search(root)
    rows = []
    for p in want:
        if p[5] == "":
            rows.append(p + (None,))
        else:
            rows += [p + (piece.strip().lower(),) for piece in re.split(r",\s*", p[5])]
    got = normalized_rows(literature.papers_by_disorder(spark, root).collect())
    assert got == normalized_rows(rows)


def py_tag_datasets(root):
    terms = sorted((r for r in rows_of(root, "term_map") if r["preset"] == "dataset"),
                   key=lambda r: (r["priority"], r["canonical"], r["variant"]))
    best = {}
    for r in rows_of(root, "study_meta"):
        m = re.search(r"(?:^|/)data/([^/]*)", r["object_key"])
        folder = m.group(1) if m else ""
        m = re.search(r"ds[0-9]{6}", r["object_key"])
        if not m:
            continue
        name = norm(r["name"])
        disorder = None
        if name is not None:
            for t in terms:
                if re.search(r"(?<![^\W])" + re.escape(t["variant"]) + r"(?![^\W])", name):
                    disorder = t["canonical"]
                    break
        if disorder is None:
            continue
        key = (folder, m.group(0))
        if key not in best or r["object_key"] < best[key][0]:
            best[key] = (r["object_key"], (folder, m.group(0), r["id"], r["date"], r["name"],
                                           r["modalities"], r["studyDesign"], r["studyDomain"], r["species"],
                                           disorder))
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("scale", SCALES)
def test_tag_datasets(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = normalized_rows(neuro.tag_datasets(spark, root).collect())
    assert got == normalized_rows(py_tag_datasets(root))


PLACEHOLDER = {"title": "No title available", "publicationDate": "No publicationDate available",
               "abstract": "No abstract available", "paperId": "No ID available"}


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_paper_search(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = []
    for r in rows_of(root, "json_objects"):
        if r["kind"] != "search":
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        if not isinstance(data, list):
            continue
        for i, p in enumerate(data):
            p = p if isinstance(p, dict) else {}
            authors = p.get("authors") or []
            want.append((r["object_key"], i, r["request_key"],
                         *[p[k] if k in p else PLACEHOLDER[k] for k in ("paperId", "title", "publicationDate")],
                         ", ".join(a.get("name") for a in authors if a.get("name") is not None),
                         p["abstract"] if "abstract" in p else PLACEHOLDER["abstract"]))
    got = normalized_rows(intake.flatten_paper_search(spark, root).collect())
    assert got == normalized_rows(want)


def py_kind(url, ct, content):
    if url.endswith(".nii.gz"):
        return "NII"
    if url.endswith((".edf", ".bdf", ".set", ".vhdr", ".vmrk", ".eeg", ".mat")):
        return "EEG"
    ct = ct or ""
    if "application/json" in ct or "text/json" in ct:
        return "JSON"
    if "application/csv" in ct or "text/csv" in ct:
        return "CSV"
    if "application/octet-stream" in ct:
        head = content[:100]
        if b"EDF" in head:
            return "EEG"
        if b"NRRD" in head or b"NiFTI" in head:
            return "NII"
        return "Unknown Binary"
    if "text/plain" in ct:
        text = content.decode("utf-8", errors="replace")
        lines = re.split(r"\r?\n", text)

        def fields(line):
            return len(re.sub(r'"[^"]*"', "", line).split(","))
        if text.strip() and all(fields(ln) <= fields(lines[0]) for ln in lines[1:]):
            return "CSV"
        return "Plain Text"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_classify_payloads(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = []
    for r in rows_of(root, "fetched_payloads"):
        kind = py_kind(r["url"], r["content_type"], r["content"])
        if kind:
            want.append((r["url"], r["fetched_at"], kind))
    got = normalized_rows(intake.classify_payloads(spark, root).collect())
    assert got == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_land_payloads(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    ext = {"JSON": ".json", "CSV": ".csv", "NII": ".nii.gz", "Plain Text": ".txt", "Unknown Binary": ".bin"}
    mime = {"NII": "application/gzip", "EEG": "application/octet-stream", "CSV": "text/csv",
            "JSON": "application/json", "Plain Text": "text/plain"}
    want = []
    for r in rows_of(root, "fetched_payloads"):
        kind = py_kind(r["url"], r["content_type"], r["content"])
        if not kind:
            continue
        name = r["filename"] or ""
        if kind == "EEG":
            e = name[name.rfind("."):] if "." in name else ""
        else:
            e = ext[kind]
        key = f"data/{kind.lower()}/" + (f"{r['dataset_id']}/" if r["dataset_id"] is not None else "")
        key += f"{r['source']}_{name}_{r['fetched_at'].strftime('%Y%m%d_%H%M%S')}{e}"
        want.append((key, kind, mime.get(kind, "application/octet-stream"), r["dataset_id"], len(r["content"])))
    got = normalized_rows(intake.land_payloads(spark, root).collect())
    assert got == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_text_columns(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = [(r["source_file"], r["line_no"], *[norm(r[c]) for c in CELLS]) for r in rows_of(root, "stat_rows")]
    got = normalized_rows(statistics.normalize_text_columns(spark, root).collect())
    assert got == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_nested_text(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = [(r["object_key"], flat(r["Abstract"])) for r in rows_of(root, "article_docs")]
    got = normalized_rows(literature.flatten_nested_text(spark, root).collect())
    assert got == normalized_rows(want)


def py_article(content):
    import io
    import tarfile
    import xml.etree.ElementTree as ET

    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
            members = [m for m in tar.getmembers() if m.name.endswith(".nxml")]
            if not members:
                return None
            text = tar.extractfile(members[0]).read().decode("utf-8")
        root = ET.fromstring(text)
    except Exception:
        return None

    def txt(els):
        return " ".join(t for el in els for t in el.itertext()).strip()
    meta = root.find("front/article-meta")
    t = meta.find("title-group/article-title") if meta is not None else None
    if t is not None and txt([t]) == "":
        return None
    a = meta.find("abstract") if meta is not None else None
    pub = meta.find("pub-date") if meta is not None else None
    y = pub.find("year") if pub is not None else None
    body = root.find("body")
    return ("No Title" if t is None else txt([t]), "No Abstract" if a is None else txt(a.findall("p")),
            "" if body is None else txt([body]), "No Date" if y is None else txt([y]))


@pytest.mark.parametrize("scale", SCALES)
def test_extract_article_fields(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    best = {}
    for r in rows_of(root, "fetched_payloads"):
        if r["source"] != "pmc":
            continue
        fields = py_article(r["content"])
        if fields is None:
            continue
        m = re.search(r"PMC([0-9]+)", r["filename"] or "")
        pid = m.group(1) if m else ""
        rank = (-r["fetched_at"].timestamp(), r["url"])
        if pid not in best or rank < best[pid][0]:
            best[pid] = (rank, (pid, *fields))
    got = normalized_rows(intake.extract_article_fields(spark, root).collect())
    assert got == normalized_rows([v[1] for v in best.values()])


@pytest.mark.parametrize("scale", SCALES)
def test_plan_imaging_ingest(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    landed = set()
    for r in rows_of(root, "study_meta"):
        m = re.match(r"data/([^/]+)/([^/]+)/", r["object_key"])
        if m:
            landed.add((m.group(1), m.group(2)))
    todo = set()
    for r in rows_of(root, "json_objects"):
        if r["kind"] != "catalog":
            continue
        try:
            edges = json.loads(r["body"])["data"]["datasets"]["edges"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(edges, list):
            continue
        nodes = [((e or {}).get("node") or {}) for e in edges]
        # latest date first (nulls last), ties by id ascending (nulls last)
        ranked = sorted(nodes, key=lambda n: (n.get("id") is None, n.get("id") or ""))
        ranked = sorted(ranked, key=lambda n: n.get("created") or "", reverse=True)
        ranked = sorted(ranked, key=lambda n: n.get("created") is None)
        folder = {"MRI": "nii", "EEG": "eeg"}.get(r["request_key"])
        for n in ranked[:20]:
            if folder and n.get("id") is not None and (folder, n["id"]) not in landed:
                todo.add((n["id"], folder))
    listing = rows_of(root, "file_listing")

    def firsts(pred):
        best = {}
        for f in listing:
            if not pred(f["path"]):
                continue
            key = (f["dataset_id"], f["path"].split("/")[0])
            if key not in best or (f["position"], f["path"]) < best[key][:2]:
                best[key] = (f["position"], f["path"])
        return best

    def outside(p):
        return not p.startswith("derivatives/") and "/derivatives/" not in p
    mri = firsts(lambda p: "/anat/" in p and p.endswith(("T1w.nii.gz", "T2w.nii.gz")) and outside(p))
    eeg = firsts(lambda p: p.lower().endswith((".edf", ".bdf", ".set", ".vhdr", ".vmrk", ".eeg", ".mat"))
                 and outside(p))
    want = []
    for (ds, folder) in todo:
        for (d, sub), (_, path) in (mri if folder == "nii" else eeg).items():
            if d == ds:
                want.append((ds, folder, sub, path))
    got = normalized_rows(intake.plan_imaging_ingest(spark, root).collect())
    assert got == normalized_rows(want)


DISORDERS = MEASURES[:7]


def py_lookup(root, kinds):
    best = {}
    for r in rows_of(root, "place_map"):
        if r["kind"] in kinds:
            rank = (kinds.index(r["kind"]), r["continent"])
            if r["name"] not in best or rank < best[r["name"]][0]:
                best[r["name"]] = (rank, r["continent"])
    return {k: v[1] for k, v in best.items()}


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


@pytest.mark.parametrize("scale", SCALES)
def test_statistics_by_geography(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    lookup = py_lookup(root, ["country", "region"])
    groups = {}
    for r in py_clean_prevalence(root):
        entity, year = r[2], r[4]
        if entity is None or year is None:
            continue
        vals = dict(zip(MEASURES, r[5:]))
        groups.setdefault((entity, lookup.get(entity, "Unknown"), year), []).append(vals)
    want = []
    for (entity, continent, year), rows in groups.items():
        sdr = [v["SuicideDeathsRate"] for v in rows if v["SuicideDeathsRate"] is not None]
        want.append((entity, continent, year, sum(sdr) if sdr else 0.0,
                     *[mean([v[c] for v in rows]) for c in DISORDERS + ["TotalPercentageOfPopulation", "Unemployment"]],
                     len(rows)))
    assert_rows_close(statistics.statistics_by_geography(spark, root).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_assign_continent(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    lookup = py_lookup(root, ["country", "region"])
    entities = {r[2] for r in py_clean_prevalence(root) if r[2] is not None}
    want = [(e, lookup.get(e, "Unknown")) for e in entities]
    assert normalized_rows(statistics.assign_continent(spark, root).collect()) == normalized_rows(want)


def py_long(root):
    out = []
    for r in py_clean_prevalence(root):
        vals = dict(zip(MEASURES, r[5:]))
        for d in DISORDERS:
            out.append({"Entity": r[2], "Year": r[4], "disorder": d.lower(), "percentage": vals[d]})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_continent_year_summary_and_top_countries(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    lookup = py_lookup(root, ["country", "region"])
    groups = {}
    per_entity = {}
    for r in py_long(root):
        if r["Year"] is None or r["Entity"] is None:
            continue
        groups.setdefault((lookup.get(r["Entity"], "Unknown"), r["Year"], r["disorder"]), []).append(r)
        if r["percentage"] is not None:
            per_entity.setdefault((r["disorder"], r["Year"], r["Entity"]), []).append(r["percentage"])
    want = [(c, y, d, mean([x["percentage"] for x in rows]), len({x["Entity"] for x in rows}), len(rows))
            for (c, y, d), rows in groups.items()]
    assert_rows_close(statistics.continent_year_summary(spark, root).collect(), want)

    by_group = {}
    for (d, y, e), vals in per_entity.items():
        by_group.setdefault((d, y), []).append((e, sum(vals) / len(vals)))
    top = []
    for (d, y), items in by_group.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        top += [(d, y, i + 1, e, m) for i, (e, m) in enumerate(items[:10])]
    got = normalized_rows(statistics.top_countries_per_disorder(spark, root).collect())
    assert len(got) == len(top)
    # ranks are compared by (disorder, year, entity); near-equal means may order differently
    assert {(g[0], g[1], g[3]) for g in got} == {(t[0], t[1], t[3]) for t in top}


@pytest.mark.parametrize("scale", SCALES)
def test_survey_by_geography(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    lookup = py_lookup(root, ["state"])
    want = []
    for r in py_clean_survey(root):
        m = re.search(r"[0-9]{4}", r[5] or "")
        if not m:
            continue
        want.append((r[0], r[1], r[4], lookup.get(r[4], "Unknown"), int(m.group(0)), r[8], r[9], r[10]))
    assert normalized_rows(statistics.survey_by_geography(spark, root).collect()) == normalized_rows(want)


def py_path_fields(path):
    m = re.search(r"(?:^|/)data/([^/]*)", path)
    folder = m.group(1) if m else ""
    m = re.search(r"(?:^|/)data/[^/]*/([^/]*)", path)
    dataset = m.group(1) if m else ""
    name = path.rsplit("/", 1)[-1]
    m = re.match(r"^.*?sub-([0-9]*)", name)
    subject = m.group(1) if m else ""
    m = re.search(r"_([0-9]{8}_[0-9]{6})", name)
    ts = m.group(1) if m else ""
    return folder, dataset, name, subject, ts


def py_meta(root, folder):
    best = {}
    for r in rows_of(root, "study_meta"):
        if not re.search(rf"(^|/)data/{folder}/", r["object_key"]):
            continue
        if r["id"] not in best or r["object_key"] < best[r["id"]]["object_key"]:
            best[r["id"]] = r
    return {k: (v["date"], v["name"], (v["modalities"] or [None])[0] if v["modalities"] else None,
                v["studyDesign"], v["studyDomain"], v["species"]) for k, v in best.items()}


def serving_variants(root, canonical):
    return {r["variant"].lower() for r in rows_of(root, "term_map")
            if r["preset"] == "serving" and r["canonical"] == canonical}


def py_papers_by_disorder(root):
    papers = [(pid, t, None, a, y, d) for pid, t, a, y, d in py_fulltext(root)] + py_search(root)
    rows = []
    for p in papers:
        if p[5] == "":
            rows.append(p + (None,))
        else:
            rows += [p + (piece.strip().lower(),) for piece in re.split(r",\s*", p[5])]
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_paper_serving_views(spark, data_root, scale):
    from mindlake.plans import serving

    root = f"{data_root}/{scale}"
    variants = serving_variants(root, "anxiety")
    papers = [p[:5] + (p[6],) for p in py_papers_by_disorder(root) if p[6] is not None and p[6] in variants]
    assert normalized_rows(serving.papers_for_disorder(spark, root).collect()) == normalized_rows(papers)
    per_year = {}
    for p in papers:
        if p[4] is not None:
            per_year[p[4]] = per_year.get(p[4], 0) + 1
    assert normalized_rows(serving.articles_per_year(spark, root).collect()) == normalized_rows(per_year.items())
    ordered = sorted(papers, key=lambda p: (p[4] is None, -(p[4] or 0), p[0] is None, p[0] or "",
                                            p[1] is None, p[1] or ""))[:5]

    def cap(t):
        return " ".join(w[:1].upper() + w[1:].lower() for w in t.split(" "))
    want = [(i + 1, p[0], "No Title" if p[1] is None else cap(p[1]), "n.d." if p[4] is None else str(p[4]))
            for i, p in enumerate(ordered)]
    assert [tuple(r) for r in serving.latest_articles(spark, root).orderBy("rank").collect()] == want


@pytest.mark.parametrize("scale", SCALES)
def test_dataset_and_country_views(spark, data_root, scale):
    from mindlake.plans import serving

    root = f"{data_root}/{scale}"
    variants = serving_variants(root, "adhd")
    want = []
    for t in py_tag_datasets(root):
        folder, dataset_id, _, date_, name, modalities, design, domain, species, disorder = t
        if disorder.strip().lower() in variants:
            want.append((folder, dataset_id.strip(), name, species, ", ".join(x for x in (modalities or []) if x is not None),
                         design, domain, (date_ or "")[:10]))
    assert normalized_rows(serving.dataset_listing(spark, root).collect()) == normalized_rows(want)
    variants = serving_variants(root, "depression")
    countries = {(r["Entity"],) for r in py_long(root) if r["disorder"] in variants and r["Entity"] is not None}
    assert normalized_rows(serving.countries_for_disorder(spark, root).collect()) == normalized_rows(countries)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_answers_within_bounds(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    values = {}
    for r in py_long(root):
        if r["percentage"] is not None:
            values.setdefault(r["disorder"], []).append(r["percentage"])
    for row in statistics.approx_prevalence_quantiles(spark, root).collect():
        vals = sorted(values[row.disorder])
        n = len(vals)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    exact = {}
    for r in rows_of(root, "search_docs"):
        if r["paperId"] is not None:
            exact.setdefault(keyword(r["object_key"]), set()).add(r["paperId"].strip())
    got = {r.keyword: r.papers for r in literature.approx_distinct_papers_per_keyword(spark, root).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def stream_terms(root):
    return [(r["canonical"], r["variant"]) for r in rows_of(root, "term_map") if r["preset"] == "stream"]


def py_mentions(root):
    terms = stream_terms(root)
    out = []
    for p in rows_of(root, "post_stream"):
        text = ((p["title"] or "") + " " + (p["selftext"] or "")).lower()
        out.append((p, {c for c, v in terms if v in text}))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_authors_within_bounds(spark, data_root, scale):
    from mindlake.plans import live

    root = f"{data_root}/{scale}"
    exact = {}
    for p, names in py_mentions(root):
        if p["author"] is None or p["author"] == "None":
            continue
        for n in names:
            exact.setdefault(n, set()).add(p["author"])
    got = {r.disorder: r.authors for r in live.approx_distinct_authors_per_disorder(spark, root).collect()}
    assert set(got) == set(exact)
    for n, authors in exact.items():
        assert abs(got[n] - len(authors)) <= 0.05 * len(authors)


@pytest.mark.parametrize("scale", SCALES)
def test_menu_and_overview(spark, data_root, scale):
    from urllib.parse import unquote

    from mindlake.plans import serving

    root = f"{data_root}/{scale}"
    serving_terms = [r for r in rows_of(root, "term_map") if r["preset"] == "serving"]
    by_variant = {}
    for r in sorted(serving_terms, key=lambda r: (r["priority"], r["canonical"], r["variant"])):
        by_variant.setdefault(r["variant"].lower(), r["canonical"])
    prevalence = py_long(root)
    papers = py_papers_by_disorder(root)
    datasets = [(t[0], t[1].strip(), t[9].strip().lower()) for t in py_tag_datasets(root)]
    labels = {r["disorder"] for r in prevalence} | {p[6] for p in papers if p[6] is not None} | {d[2] for d in datasets}
    menu = {by_variant.get(unquote(label).lower()) for label in labels} - {None}
    assert {r.canonical for r in serving.disorder_menu(spark, root).collect()} == menu

    counts = {}
    for _, names in py_mentions(root):
        for n in names:
            counts[n] = counts.get(n, 0) + 1
    want = []
    for canonical in {r["canonical"] for r in serving_terms}:
        def hit(label):
            return label is not None and by_variant.get(label.lower()) == canonical
        n_papers = len({p[0] for p in papers if hit(p[6])})
        n_sets = len({(d[0], d[1]) for d in datasets if hit(d[2])})
        pct = [r["percentage"] for r in prevalence if hit(r["disorder"]) and r["percentage"] is not None]
        want.append((canonical, n_papers, n_sets, counts.get(canonical, 0), sum(pct) / len(pct) if pct else None))
    assert_rows_close(serving.disorder_overview(spark, root).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_route_csv_sources(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = []
    for r in rows_of(root, "fetched_payloads"):
        if py_kind(r["url"], r["content_type"], r["content"]) != "CSV":
            continue
        first = re.split(r"\r?\n", r["content"].decode("utf-8", errors="replace"))[0]
        names = [n.replace('"', "").strip() for n in first.split(",")]
        family = ("prevalence" if {"Entity", "Code", "Year"} <= set(names)
                  else "survey" if {"Period", "Start", "End"} <= set(names) else "rejected")
        want.append((r["url"], r["fetched_at"], family, len(names)))
    assert normalized_rows(intake.route_csv_sources(spark, root).collect()) == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_cross_source_matches_and_unusable_sources(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    full, search = py_fulltext(root), py_search(root)
    want = [(f[0], s[0], f[1]) for f in full for s in search if f[1] == s[1] and f[1] != ""]
    got = literature.cross_source_paper_matches(spark, root).collect()
    assert normalized_rows(got) == normalized_rows(want)

    clean = py_clean_prevalence(root)
    sources = {r["source_file"] for r in rows_of(root, "stat_rows")}
    want = []
    for s in sources:
        rows = [r for r in clean if r[0] == s]
        if not rows:
            want.append((s, "empty"))
        elif all(r[4] is None for r in rows):
            want.append((s, "no_year"))
    assert normalized_rows(statistics.unusable_sources(spark, root).collect()) == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_search_papers_selects_recent(spark, data_root, scale):
    from datetime import timedelta

    root = f"{data_root}/{scale}"
    flat = {(r.object_key, r.position): r for r in intake.flatten_paper_search(spark, root).collect()}
    fetched = {r["object_key"]: r["fetched_at"] for r in rows_of(root, "json_objects") if r["kind"] == "search"}
    kept = {}
    for (key, pos), r in sorted(flat.items()):
        day = fetched[key].date()
        try:
            published = date.fromisoformat(r.publicationDate) if re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r.publicationDate or "") else None
        except ValueError:
            published = None
        if published and day - timedelta(days=7) <= published <= day and len(kept.setdefault(key, [])) < 10:
            kept[key].append(tuple(r))
    want = [row for rows in kept.values() for row in rows]
    assert normalized_rows(intake.ingest_search_papers(spark, root).collect()) == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_tag_article_terms(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    terms = [r["variant"] for r in sorted((r for r in rows_of(root, "term_map") if r["preset"] == "article"),
                                          key=lambda r: (r["priority"], r["canonical"], r["variant"]))]
    want = []
    for r in intake.extract_article_fields(spark, root).collect():
        text = " ".join(x for x in (r.title, r.abstract, r.body, r.year) if x is not None).lower()
        want.append((r.PMC_ID, [t for t in dict.fromkeys(terms) if t in text]))
    assert normalized_rows(intake.tag_article_terms(spark, root).collect()) == normalized_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_community_and_dataset_counts(spark, data_root, scale):
    from mindlake.plans import live

    root = f"{data_root}/{scale}"
    want = {}
    for p, names in py_mentions(root):
        m = re.search(r"/r/([^/]+)", p["url"])
        community = m.group(1) if m else ""
        for n in names:
            want[(community, n)] = want.get((community, n), 0) + 1
    got = live.community_mention_counts(spark, root).collect()
    assert normalized_rows(got) == normalized_rows((c, n, k) for (c, n), k in want.items())

    sets = {}
    for t in py_tag_datasets(root):
        sets.setdefault((t[9].strip().lower(), t[0]), set()).add(t[1].strip())
    got = neuro.datasets_per_disorder(spark, root).collect()
    assert normalized_rows(got) == normalized_rows((d, f, len(ids)) for (d, f), ids in sets.items())
