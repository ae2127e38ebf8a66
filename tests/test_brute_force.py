"""Jobs without a plain-SQL statement, checked against row-by-row Python rules."""

from collections import Counter

import pytest

import brute
from adlens.plans import geo, tags
from conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return data_folder(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_geohash_cells(spark, folder):
    d = _dir(folder)
    got = Counter(tuple(r) for r in geo.event_geohash_cells(spark, d).collect())
    want = Counter((e["sessionid"], e["lat"], e["longitude"], brute.cell(e["lat"], e["longitude"]))
                   for e in brute.events(d) if brute.in_box(e["lat"], e["longitude"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocoder_reply_areas(spark, folder):
    d = _dir(folder)
    got = Counter(tuple(r) for r in geo.geocoder_reply_areas(spark, d).collect())
    replies = brute.table(d, "geo_replies")
    want = Counter((r.lat, r.longitude, brute.reply_business(r.body)) for r in replies.itertuples())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_business_dictionary(spark, folder):
    d = _dir(folder)
    coords = {(e["lat"], e["longitude"]) for e in brute.events(d) if brute.in_box(e["lat"], e["longitude"])}
    new = {}
    for r in brute.table(d, "geo_replies").itertuples():
        b = brute.reply_business(r.body)
        if (r.lat, r.longitude) in coords and b:
            c = brute.cell(r.lat, r.longitude)
            new[c] = max(new.get(c, b), b)
    want = dict(zip(brute.table(d, "area_cells")["geohash"], brute.table(d, "area_cells")["business"]))
    want.update(new)
    got = {r["geohash"]: r["business"] for r in geo.build_business_dictionary(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_events_with_business_area(spark, folder):
    d = _dir(folder)
    areas = dict(zip(brute.table(d, "area_cells")["geohash"], brute.table(d, "area_cells")["business"]))
    want = Counter()
    for e in brute.events(d):
        c = brute.cell(e["lat"], e["longitude"])
        want[(e["sessionid"], c, areas.get(c) if c else None)] += 1
    got = Counter(tuple(r) for r in geo.events_with_business_area(spark, d).collect())
    assert got == want


def _tag_counter(df):
    return Counter((r["sessionid"], tuple(r["tags"])) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_tags(spark, folder):
    d = _dir(folder)
    stops = brute.stop_words(d)
    want = Counter((e["sessionid"], tuple(brute.keyword_tags(e["keywords"], stops))) for e in brute.events(d))
    assert _tag_counter(tags.keyword_tags(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_channel_tags(spark, folder):
    d = _dir(folder)
    apps = brute.app_dictionary(d)
    want = Counter((e["sessionid"], tuple(brute.app_tags(e, apps))) for e in brute.events(d))
    assert _tag_counter(tags.app_channel_tags(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_area_tags(spark, folder):
    d = _dir(folder)
    areas = dict(zip(brute.table(d, "area_cells")["geohash"], brute.table(d, "area_cells")["business"]))
    want = Counter((e["sessionid"], tuple(brute.area_tags(e, areas))) for e in brute.events(d))
    assert _tag_counter(tags.business_area_tags(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_tags(spark, folder):
    d = _dir(folder)
    apps, stops = brute.app_dictionary(d), brute.stop_words(d)
    areas = dict(zip(brute.table(d, "area_cells")["geohash"], brute.table(d, "area_cells")["business"]))
    want = Counter((e["sessionid"], tuple(brute.all_tags(e, apps, stops, areas))) for e in brute.events(d))
    assert _tag_counter(tags.event_tags(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_device_ids(spark, folder):
    d = _dir(folder)
    want = Counter((e["sessionid"], tuple(brute.device_ids(e))) for e in brute.events(d) if brute.device_ids(e))
    got = Counter((r["sessionid"], tuple(r["device_ids"])) for r in tags.event_device_ids(spark, d).collect())
    assert got == want
