"""Row-by-row Python versions of the jobs' rules, used as test expectations.

They read the same Parquet tables with pandas and follow the written rules
directly (bisection geohash, `json.loads` for replies, explicit loops), so
they share no code with the Spark jobs.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
IDS = [("imei", "IM:"), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"), ("idfa", "ID:"), ("idfamd5", "IDM:"),
       ("idfasha1", "IDS:"), ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"), ("androidid", "AD:"),
       ("androididmd5", "ADM:"), ("androididsha1", "IMS:"), ("openudid", "OP:"), ("openudidmd5", "OPM:"),
       ("openudidsha1", "OPS:")]

_DEC = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?")
_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def java_double(text):
    """Double.parseDouble, or None where it throws."""
    if text is None:
        return None
    s = text.strip("".join(chr(c) for c in range(33)))
    if re.fullmatch(r"[+-]?NaN", s):
        return math.nan
    if re.fullmatch(r"[+-]?Infinity", s):
        return -math.inf if s.startswith("-") else math.inf
    if _DEC.fullmatch(s):
        return float(s.rstrip("fFdD"))
    if _HEX.fullmatch(s):
        return float.fromhex(s.rstrip("fFdD"))
    return None


def in_box(lat, lon) -> bool:
    a, b = java_double(lat), java_double(lon)
    if a is None or b is None or math.isnan(a) or math.isnan(b):
        return False
    return 3 < a < 54 and 73 < b < 136


def geohash(lat: float, lon: float, precision: int = 8) -> str:
    lat_r, lon_r = [-90.0, 90.0], [-180.0, 180.0]
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        r, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (r[0] + r[1]) / 2
        if v >= mid:
            ch = (ch << 1) | 1
            r[0] = mid
        else:
            ch <<= 1
            r[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


def cell(lat, lon):
    return geohash(java_double(lat), java_double(lon)) if in_box(lat, lon) else None


def reply_business(body: str):
    prefix = "renderReverse&&renderReverse("
    if not body.startswith(prefix):
        return None
    rest = body[len(prefix):]
    end = rest.rfind(")")
    if end < 0:
        return None
    try:
        obj = json.loads(rest[:end])
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("result"), dict):
        return None
    business = obj["result"].get("business")
    if isinstance(business, str) and business != "":
        return business
    pois = obj.get("pois")
    if isinstance(pois, list) and pois and isinstance(pois[0], dict) and isinstance(pois[0].get("tag"), str):
        return pois[0]["tag"]
    return None


def present(v) -> bool:
    return v is not None and v != ""


def device_ids(row) -> list[str]:
    return [p + row[c].upper() for c, p in IDS if present(row[c])]


def app_dictionary(data_dir: str) -> dict[str, str]:
    lines = table(data_dir, "app_dict_lines").sort_values("line_no")
    out = {}
    for line in lines["line"]:
        if ":" in line:
            parts = line.split(":")
            out[parts[0]] = parts[1]
    return out


def stop_words(data_dir: str) -> set[str]:
    return set(table(data_dir, "stop_word_lines")["line"])


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def keyword_tags(keywords, stops) -> list[str]:
    if keywords is None:
        return []
    words = {w for w in keywords.split("|") if 3 <= utf16_len(w) <= 8 and w not in stops}
    return sorted("K" + w for w in words)


def slot_tags(row) -> list[str]:
    t = row["adspacetype"]
    lc = f"LC0{t}" if t <= 9 else f"LC{t}"
    return [lc, "LN" + row["adspacetypename"]] if present(row["adspacetypename"]) else [lc]


def app_tags(row, apps) -> list[str]:
    if present(row["appname"]):
        name = row["appname"]
    elif row["appid"] in apps:
        name = apps[row["appid"]] or ""
    else:
        name = "未知"
    return ["APP" + name, f"CN{row['adplatformproviderid']}"]


def device_tags(row) -> list[str]:
    os_ = {1: "D00010001", 2: "D00010002", 3: "D00010003"}.get(row["client"], "D00010004")
    net = {"WIFI": "D00020001 ", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}.get(
        row["networkmannername"], "D00020005")
    isp = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}.get(row["ispname"], "D00030004")
    return [os_, net, isp]


def region_tags(row) -> list[str]:
    p, c = "ZP" + (row["provincename"] or ""), "ZP" + (row["cityname"] or "")
    return [p] if p == c else [p, c]


def area_tags(row, areas) -> list[str]:
    if not in_box(row["lat"], row["longitude"]):
        return []
    b = areas.get(cell(row["lat"], row["longitude"]))
    return ["SN" + (b if b is not None else "null")]


def all_tags(row, apps, stops, areas) -> list[str]:
    tags = (slot_tags(row) + app_tags(row, apps) + device_tags(row) + keyword_tags(row["keywords"], stops)
            + region_tags(row) + area_tags(row, areas))
    return sorted(set(tags))


def events(data_dir: str) -> list[dict]:
    df = table(data_dir, "ad_events").astype(object)
    return df.where(df.notna(), None).to_dict("records")


def user_profiles(data_dir: str) -> dict[tuple[str, str], int]:
    apps, stops = app_dictionary(data_dir), stop_words(data_dir)
    areas = dict(zip(table(data_dir, "area_cells")["geohash"], table(data_dir, "area_cells")["business"]))
    out: dict[tuple[str, str], int] = {}
    for row in events(data_dir):
        ids = device_ids(row)
        if not ids:
            continue
        for t in all_tags(row, apps, stops, areas):
            out[(ids[0], t)] = out.get((ids[0], t), 0) + 1
    return out


def components(data_dir: str) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in events(data_dir):
        ids = device_ids(row)
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}
