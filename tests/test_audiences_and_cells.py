"""Attribution, audiences and map cells against plain row-by-row versions."""

import bisect
import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from adlens.operators.attribution import attribute_clicks
from adlens.operators.map_cells import nearest_areas
from adlens.plans import geo, reports
from adlens.schema import LOG_SCHEMA
from conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


def text(value) -> str:
    return repr(value)


def user_of(event):
    return next(iter(brute.device_ids(event)), None)


def attributed(events):
    shown = defaultdict(list)
    for e in events:
        if e["requestmode"] == 2 and e["iseffective"] == 1 and e["requestdate"] is not None:
            shown[user_of(e), e["advertisersid"]].append((e["requestdate"], e["sessionid"]))
    for times in shown.values():
        times.sort()
    rows = []
    for e in events:
        if e["requestmode"] == 3 and e["iseffective"] == 1:
            user, date = user_of(e), e["requestdate"]
            times = shown[user, e["advertisersid"]] if user and date is not None else []
            at = bisect.bisect(times, (date, chr(0x10FFFF))) if times else 0
            rows.append((e["sessionid"], user, e["advertisersid"], date, *(times[at - 1][::-1] if at else (None, None))))
    return sorted(rows, key=text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clicks_get_their_latest_impression(spark, folder):
    data_dir = data_folder(folder)
    got = reports.click_attribution(spark, data_dir)
    assert sorted(map(tuple, got.collect()), key=text) == attributed(brute.events(data_dir))
    assert got.count() == reports.region_kpis(spark, data_dir).agg(F.sum("djs")).first()[0]


def test_a_user_with_most_events_is_attributed_too(spark):
    """Made-up events: one user has nearly all of them, and many happen in the same second."""
    base = {f.name: {"string": "", "double": 0.0}.get(f.dataType.typeName(), 0) for f in LOG_SCHEMA.fields}
    events = [{**base, "sessionid": f"s{i * 7919 % 3000:04d}", "imei": "hot" if i % 50 else f"u{i}", "iseffective": 1, "advertisersid": i % 2,
               "requestmode": 2 + (i * 31 % 7 == 0), "requestdate": f"2026-03-01 00:{i // 600:02d}:{i // 40 % 60:02d}"} for i in range(3000)]
    log = spark.createDataFrame([tuple(e.values()) for e in events], LOG_SCHEMA).repartition(6)
    assert sorted(map(tuple, attribute_clicks(log).collect()), key=text) == attributed(events)


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_cells_hold_enough_users(spark, folder):
    data_dir = data_folder(folder)
    moving = defaultdict(lambda: [0, set()])
    for e in brute.events(data_dir):
        cell = brute.cell(e["lat"], e["longitude"])
        if cell:
            moving[cell][0] += 1
            moving[cell][1] |= {user_of(e)} - {None}
    kept = []
    for _ in range(8):
        above = defaultdict(lambda: [0, set()])
        for cell, (events, members) in moving.items():
            if len(members) >= 20:
                kept.append((cell, events, len(members)))
            else:
                above[cell[:-1]][0] += events
                above[cell[:-1]][1] |= members
        moving = above
    kept += [(cell, events, len(members)) for cell, (events, members) in moving.items()]
    assert sorted(map(tuple, geo.adaptive_map_cells(spark, data_dir).collect())) == sorted(kept)


def centre(cell: str) -> tuple[float, float]:
    bits = "".join(f"{brute.ALPHABET.index(c):05b}" for c in cell)
    x, y = int(bits[::2], 2), int(bits[1::2], 2)
    return math.radians((y + 0.5) * 180 / 2**20 - 90), math.radians((x + 0.5) * 360 / 2**20 - 180)


def distance(a: str, b: str) -> int:
    (lat1, lon1), (lat2, lon2) = centre(a), centre(b)
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)))


def nearest(cells, known):
    rows = []
    for cell, events in cells.items():
        best = min(((distance(cell, k), k) for k in known), default=(None, None))
        rows.append((cell, events, best[1], known.get(best[1]), best[0]))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_areas(spark, folder):
    data_dir = data_folder(folder)
    areas = brute.table(data_dir, "area_cells")
    known = {g: b for g, b in zip(areas["geohash"], areas["business"]) if b}
    cells = defaultdict(int)
    for e in brute.events(data_dir):
        cell = brute.cell(e["lat"], e["longitude"])
        if cell and cell not in known:
            cells[cell] += 1
    assert sorted(map(tuple, geo.nearest_business_areas(spark, data_dir).collect())) == nearest(cells, known)


def test_nearest_areas_far_away_and_none(spark):
    # Cells around the globe, neighbours at equal distance, and names that are no cells.
    log = spark.createDataFrame([("31.2", "121.4"), ("31.2", "121.4"), ("53.9", "135.9"), ("3.1", "73.1"), ("0", "0")], "lat string, longitude string")
    log = log.select("*", *[F.lit("").alias(c) for c, _ in brute.IDS])
    known = {"00000000": "south", "zzzzzzzz": "north", "8zzzzzzz": "west", "wtw37q8b": "b", "wtw37q8c": "c", "xn76urx4": "east"}
    junk = {"wtw3": "short", "WTW37Q8B": "capitals", "wtw37q8a": "no letter a", "wtw37q80": ""}
    table = spark.createDataFrame(list({**known, **junk}.items()), "geohash string, business string")
    cells = {brute.cell("31.2", "121.4"): 2, brute.cell("53.9", "135.9"): 1, brute.cell("3.1", "73.1"): 1}
    assert sorted(map(tuple, nearest_areas(log, table).collect())) == nearest(cells, known)
    assert {r[2:] for r in map(tuple, nearest_areas(log, table.limit(0)).collect())} == {(None, None, None)}
