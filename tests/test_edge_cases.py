"""Edge cases of the parsing, measure, identity, tag and geo rules on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.geo import geohash, in_box
from adlens.functions.identity import user_key
from adlens.functions.parsing import parse_double, parse_int
from adlens.operators import dictionaries as D
from adlens.operators import geo as G
from adlens.operators import reports as R
from adlens.operators.keywords import keyword_token_counts
from adlens.schema import LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA, STRING
from adlens.sources import raw_log as L
from adlens.sources.tables import load_app_dictionary, load_stop_words


def events(spark, *rows):
    """Typed events: '' for text and 0 for numbers unless given."""
    full = []
    for r in rows:
        full.append(tuple(r.get(n, "" if k == STRING else (0.0 if k == "double" else 0)) for n, k in LOG_FIELDS))
    return spark.createDataFrame(full, LOG_SCHEMA)


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_int_fields_follow_jvm_rules(spark):
    values = ["12", "+12", "-7", "007", "", "abc", "1.5", "1e3", "2147483648", " 12", "12 ", "12\r", "－１"]
    got = [r[0] for r in one_column(spark, values).select(parse_int(F.col("s"))).collect()]
    assert got == [12, 12, -7, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_double_fields_follow_jvm_rules(spark):
    values = ["1e3", ".5", "1.5f", "0x1p3", " 12", "NaN", "Infinity", "-Infinity", "nan", "inf", "", "x"]
    got = [r[0] for r in one_column(spark, values).select(parse_double(F.col("s"))).collect()]
    assert got[:5] == [1000.0, 0.5, 1.5, 8.0, 12.0]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:] == [0.0, 0.0, 0.0, 0.0]


def _line(**fields):
    values = {n: ("" if k == STRING else "0") for n, k in LOG_FIELDS}
    values.update(fields)
    return ",".join(values[n] for n in LOG_COLUMNS)


def test_line_width_rules(spark):
    # Made-up log lines, deliberately cut, extended and broken by a quoted comma.
    ok = _line(sessionid="s85")
    lines = [ok, ok.rsplit(",", 1)[0], ok + ",extra", _line(sessionid='"a,b"')]
    df = spark.createDataFrame([(f"f{i}", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    kept = L.ingest_log_lines(df).collect()
    assert [r["sessionid"] for r in kept] == ["s85", "s85", '"a']
    assert kept[2]["advertisersid"] == 0  # 'b"' shifted into an INT column
    rejected = L.rejected_log_lines(df).collect()
    assert [(r["line_no"], r["n_fields"]) for r in rejected] == [(1, 84)]


def test_strict_loader_drops_trailing_empties_and_fails_on_bad_numbers(spark):
    # Made-up log lines with a bad number and an empty last field.
    good = _line(sessionid="a", mediatype="1", rate="6", cnywinprice="0", pw="abc")
    short = _line(sessionid="b", mediatype="")
    bad = _line(sessionid="c", mediatype="1", rate="6.5")
    df = spark.createDataFrame([(good,), (short,)], "line string")
    rows = L.parse_log_strict(df).collect()
    assert [r["sessionid"] for r in rows] == ["a"] and rows[0]["pw"] == "abc" and rows[0]["rate"] == 6.0
    with pytest.raises(Exception):
        L.parse_log_strict(spark.createDataFrame([(bad,)], "line string")).collect()


def test_app_dictionary_last_line_wins_and_cuts_at_second_colon(spark):
    lines = spark.createDataFrame([(1, "a:x"), (2, "b:x:y"), (3, "c:"), (4, "d"), (5, "a:y")], "line_no bigint, line string")
    got = {r["appid"]: r["appname"] for r in D.parse_app_dictionary(lines).collect()}
    assert got == {"a": "y", "b": "x", "c": ""}


def test_app_name_fill_hit_with_empty_name_and_miss(spark):
    log = events(spark, {"sessionid": "1", "appid": "known"}, {"sessionid": "2", "appid": "empty"},
                 {"sessionid": "3", "appid": "other"}, {"sessionid": "4", "appid": "other", "appname": "own"})
    apps = spark.createDataFrame([("known", "K"), ("empty", "")], "appid string, appname string")
    filled = {r["sessionid"]: r["appname"] for r in D.fill_app_name(log, apps).collect()}
    assert filled == {"1": "K", "2": "", "3": "不明确", "4": "own"}
    enriched = {r["sessionid"]: r["appname"] for r in D.enrich_log(log, apps).collect()}
    assert enriched == {"1": "K", "2": "", "3": None, "4": "own"}


def _kpis(spark, rules, **row):
    out = R.kpi_report(events(spark, row), by=[], rules=rules).collect()[0]
    return out.asDict()


def test_request_funnel_rules(spark):
    ind = _kpis(spark, "independent", requestmode=1, processnode=3)
    legacy = _kpis(spark, "first_match", requestmode=1, processnode=3)
    assert (ind["ysqq"], ind["yxqq"], ind["ggqq"]) == (1, 1, 1)
    assert (legacy["ysqq"], legacy["yxqq"], legacy["ggqq"]) == (1, 0, 0)
    four = _kpis(spark, "independent", requestmode=1, processnode=4)
    assert (four["ysqq"], four["yxqq"], four["ggqq"]) == (1, 1, 0)


def test_bid_and_win_rules(spark):
    row = dict(iseffective=1, isbilling=1, isbid=1, iswin=1, adplatformproviderid=100000, adorderid=1,
               winprice=2000.0, adpayment=1000.0)
    ind, legacy = _kpis(spark, "independent", **row), _kpis(spark, "first_match", **row)
    assert (ind["cyjjs"], ind["jjcgs"], ind["xiaofei"], ind["chengben"]) == (1, 1, 2.0, 1.0)
    assert (legacy["cyjjs"], legacy["jjcgs"]) == (1, 0)
    low = _kpis(spark, "independent", **{**row, "adplatformproviderid": 99999})
    assert (low["cyjjs"], low["jjcgs"], low["xiaofei"]) == (0, 0, 0.0)


def test_click_counts_as_impression_only_in_legacy_rules(spark):
    ind = _kpis(spark, "independent", requestmode=3, iseffective=1)
    legacy = _kpis(spark, "first_match", requestmode=3, iseffective=1)
    assert (ind["zss"], ind["djs"]) == (0, 1) and (legacy["zss"], legacy["djs"]) == (1, 1)


def test_nan_price_propagates_into_spend(spark):
    row = dict(iseffective=1, isbilling=1, iswin=1, adplatformproviderid=100001, winprice=float("nan"))
    assert math.isnan(_kpis(spark, "independent", **row)["xiaofei"])


def test_user_key_priority_and_shared_prefix(spark):
    # Made-up device identifiers.
    log = events(spark, {"idfa": "ab", "mac": "cd"}, {"androididsha1": "ab"}, {"imeisha1": "ab"}, {})
    got = [r[0] for r in log.select(user_key()).collect()]
    assert got == ["ID:AB", "IMS:AB", "IMS:AB", None]


def _tags(spark, expr, *rows):
    return [r[0] for r in events(spark, *rows).select(expr).collect()]


def test_slot_tags(spark):
    got = _tags(spark, T.ad_slot_tags(), {"adspacetype": 9}, {"adspacetype": 10, "adspacetypename": "插屏"},
                {"adspacetype": 123}, {"adspacetype": -1})
    assert got == [["LC09"], ["LC10", "LN插屏"], ["LC123"], ["LC0-1"]]


def test_device_tags_exact_matching(spark):
    got = _tags(spark, T.device_tags(), {"client": 1, "networkmannername": "WIFI", "ispname": "移动"},
                {"client": 7, "networkmannername": "Wifi", "ispname": "移动 "})
    assert got == [["D00010001", "D00020001 ", "D00030001"], ["D00010004", "D00020005", "D00030004"]]


def test_keyword_tags_length_in_utf16_units_and_stop_words(spark):
    # Made-up keyword list: short, repeated, long and astral-plane words.
    kw = "ab|abc|abc|abcdefgh|abcdefghi|a😀|stop"
    got = _tags(spark, T.keyword_tags(F.array(F.lit("Kstop"))), {"keywords": kw}, {"keywords": None})
    assert got == [["Kabc", "Kabcdefgh", "Ka😀"], []]


def test_region_tags_collapse_and_bare_prefix(spark):
    got = _tags(spark, T.region_tags(), {"provincename": "上海市", "cityname": "上海市"},
                {"provincename": None, "cityname": ""}, {"provincename": "江苏省", "cityname": "南京市"})
    assert got == [["ZP上海市"], ["ZP"], ["ZP江苏省", "ZP南京市"]]


def test_box_edges(spark):
    df = spark.createDataFrame([(lat, "100") for lat in ["3", "3.5", "53.9", "54", "", None, "NaN", " 40 "]],
                               "lat string, longitude string")
    assert [r[0] for r in df.select(in_box(F.col("lat"), F.col("longitude"))).collect()] == [
        False, True, True, False, False, False, False, True]


@pytest.mark.parametrize("lat, lon, cell", [
    (57.64911, 10.40744, "u4pruydq"), (39.92191, 116.443559, "wx4g1ex9"), (45.0, 90.0, "y0000000"),
    (39.985075, 116.31612, "wx4eqz4c")])
def test_geohash_vectors(spark, lat, lon, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, longitude double")
    assert df.select(geohash(F.col("lat"), F.col("longitude"))).first()[0] == cell
    text = spark.createDataFrame([(str(lat), str(lon))], "lat string, longitude string")
    staged = G.with_geohash(text).first()["geohash"]
    assert staged == (cell if 3 < lat < 54 and 73 < lon < 136 else None)


def test_geocoder_reply_rules(spark):
    # Made-up geocoder replies covering each branch.
    bodies = [
        'renderReverse&&renderReverse({"result":{"business":"a(x),b"}})',
        'renderReverse&&renderReverse({"result":{"business":""},"pois":[{"tag":"t"}]})',
        'renderReverse&&renderReverse({"result":{"business":""},"pois":[{"tag":""}]})',
        'renderReverse&&renderReverse({"result":{"business":""}})',
        'renderReverse&&renderReverse({"status":1})',
        '{"status":1}',
        'renderReverse&&renderReverse({"result":{"business":"cut',
    ]
    replies = spark.createDataFrame([("1", "2", b) for b in bodies], "lat string, longitude string, body string")
    got = [r["business"] for r in G.geocoder_reply_areas(replies).collect()]
    assert got == ["a(x),b", "t", "", None, None, None, None]


def test_token_counts_keep_empty_tokens_and_repeats(spark):
    log = spark.createDataFrame([("a|b|a|",), ("a",), (None,)], "keywords string")
    stops = spark.createDataFrame([("b",)], "word string")
    got = {r["token"]: (r["occurrences"], r["events"]) for r in keyword_token_counts(log, stops).collect()}
    assert got == {"a": (3, 2), "": (1, 1)}


def test_text_dictionary_loaders(spark, tmp_path):
    # Made-up dictionary and stop-word files.
    (tmp_path / "apps.txt").write_text("a:x\nb:x:y\nc:\nd\na:y\n", encoding="utf-8")
    (tmp_path / "stop.txt").write_text("the\n the\nthe\n\n", encoding="utf-8")
    apps = {r["appid"]: r["appname"] for r in load_app_dictionary(spark, str(tmp_path / "apps.txt")).collect()}
    assert apps == {"a": "y", "b": "x", "c": ""}
    assert sorted(r["word"] for r in load_stop_words(spark, str(tmp_path / "stop.txt")).collect()) == ["", " the", "the"]


def test_upsert_replaces_and_keeps(spark):
    current = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    updates = spark.createDataFrame([("b", "3"), ("c", "4")], "k string, v string")
    got = sorted(tuple(r) for r in D.upsert_dictionary(current, updates, "k").collect())
    assert got == [("a", "1"), ("b", "3"), ("c", "4")]
