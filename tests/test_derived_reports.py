"""Reports derived from tags, cells and users, checked against plain pandas/Python."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from adlens.plans import geo, reports, tags
from conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return data_folder(folder)


def _keyed_events(d):
    stops = brute.stop_words(d)
    for e in brute.events(d):
        ids = brute.device_ids(e)
        yield e, (ids[0] if ids else None), brute.keyword_tags(e["keywords"], stops)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_keyword_tags(spark, folder):
    d = _dir(folder)
    rows = list(_keyed_events(d))
    counts = Counter(t for _, _, kw in rows for t in kw)
    got = {r["tag"]: r["events_est"] for r in tags.approx_top_keywords(spark, d).collect()}
    n = len(rows)
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[t] >= 0.005 * n and abs(v - counts[t]) <= 0.05 * counts[t] for t, v in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_keywords_by_province(spark, folder):
    d = _dir(folder)
    per = defaultdict(Counter)
    for e, _, kw in _keyed_events(d):
        per[e["provincename"]].update(kw)
    want = {}
    for p, c in per.items():
        ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5]
        for i, (t, n) in enumerate(ranked, start=1):
            want[(p, i)] = (t, n)
    got = {(r["provincename"], r["rank"]): (r["tag"], r["events"]) for r in tags.top_keywords_by_province(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_geohash_cell_event_counts(spark, folder):
    d = _dir(folder)
    events, keys = Counter(), defaultdict(set)
    for e, key, _ in _keyed_events(d):
        c = brute.cell(e["lat"], e["longitude"])
        if c:
            events[c] += 1
            if key:
                keys[c].add(key)
    got = {r["geohash"]: (r["events"], r["users"]) for r in geo.geohash_cell_event_counts(spark, d).collect()}
    assert got == {c: (n, len(keys[c])) for c, n in events.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_area_coverage_and_business_kpis(spark, folder):
    d = _dir(folder)
    areas = dict(zip(brute.table(d, "area_cells")["geohash"], brute.table(d, "area_cells")["business"]))
    inbox, known, requests = Counter(), Counter(), Counter()
    for e in brute.events(d):
        c = brute.cell(e["lat"], e["longitude"])
        requests[areas.get(c) if c else None] += int(e["requestmode"] == 1 and e["processnode"] >= 1)
        if c:
            inbox[(e["provincename"], e["cityname"])] += 1
            known[(e["provincename"], e["cityname"])] += int(c in areas)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in geo.area_coverage_by_city(spark, d).collect()}
    assert got == {k: (n, known[k], known[k] / n) for k, n in inbox.items()}
    by_area = {r["business"]: r["ysqq"] for r in reports.kpis_by_business_area(spark, d).collect()}
    assert by_area == dict(requests)


@pytest.mark.parametrize("folder", FOLDERS)
def test_province_city_lists(spark, folder):
    d = _dir(folder)
    counts = Counter((e["provincename"], e["cityname"]) for e in brute.events(d))
    want = defaultdict(list)
    for (p, c), n in counts.items():
        want[p].append((c, n))
    for p in want:
        want[p].sort(key=lambda x: (-x[1], x[0] is not None, x[0] or ""))
    got = {r["provincename"]: [(c["cityname"], c["pccount"]) for c in r["cities"]]
           for r in reports.province_city_lists(spark, d).collect()}
    assert got == dict(want)
