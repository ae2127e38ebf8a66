"""Late files, table versions, strict geocoder replies and global ranks."""

import os
import tempfile
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.functions.identity import user_key
from adlens.operators.geo import geocoder_reply_areas
from adlens.operators import identity_graph
from adlens.operators.identity_graph import connected_components
from adlens.operators.ranking import with_row_number
from adlens.plans import dictionaries, reports
from adlens.sources import raw_log as L
from adlens.streaming import jobs as S


def split_table(spark, source: str, name: str, parts: int) -> str:
    """A data folder whose table `name` is stored in several files."""
    folder = tempfile.mkdtemp(prefix="adlens-parts-")
    for entry in os.listdir(source):
        if entry != f"{name}.parquet":
            os.symlink(f"{source}/{entry}", f"{folder}/{entry}")
    spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def data_files(folder: str, name: str) -> list[str]:
    return sorted(f"{folder}/{name}.parquet/{f}" for f in os.listdir(f"{folder}/{name}.parquet") if f.startswith("part-"))


def test_stream_reads_files_dated_long_before_the_newest(spark, small_dir):
    folder, out = split_table(spark, small_dir, "ad_events", 2), tempfile.mkdtemp(prefix="adlens-out-")
    late = data_files(folder, "ad_events")[1]
    aside = f"{folder}/late"
    os.rename(late, aside)
    S.streaming_region_kpis(spark, folder, out_dir=out).collect()
    old = time.time() - 10 * 86400
    os.utime(aside, (old, old))
    os.rename(aside, late)
    streamed = S.streaming_region_kpis(spark, folder, out_dir=out)
    batch = reports.region_kpis(spark, folder)
    total = [F.sum(c) for c, kind in batch.dtypes if kind == "bigint"]
    assert streamed.agg(*total).collect() == batch.agg(*total).collect()


def test_hourly_counts_do_not_depend_on_the_order_of_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="adlens-parts-")
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    day = F.split("line", ",").getItem(0)
    lines.repartitionByRange(4, "file_name", day).write.parquet(f"{folder}/log_lines.parquet")
    for age, path in enumerate(data_files(folder, "log_lines")):
        os.utime(path, (time.time() - 1000 * age,) * 2)  # the latest hours come first
    backwards = S.hourly_traffic_stream(spark, folder, max_files_per_trigger=1, compact_every=2)
    at_once = S.hourly_traffic_stream(spark, small_dir)
    assert sorted(backwards.collect()) == sorted(at_once.collect())


def test_loads_build_on_each_other(spark, small_dir):
    folder, root = tempfile.mkdtemp(prefix="adlens-data-"), tempfile.mkdtemp(prefix="adlens-versions-")
    os.symlink(f"{small_dir}/app_names.parquet", f"{folder}/app_names.parquet")
    schema = "line_no long, line string"
    spark.createDataFrame([(1, "first1:One")], schema).write.parquet(f"{folder}/app_dict_lines.parquet")
    first = dictionaries.app_dictionary_load(spark, folder, table_root=root)
    other = tempfile.mkdtemp(prefix="adlens-data-")
    os.symlink(f"{small_dir}/app_names.parquet", f"{other}/app_names.parquet")
    spark.createDataFrame([(1, "second2:Two")], schema).write.parquet(f"{other}/app_dict_lines.parquet")
    second = dictionaries.app_dictionary_load(spark, other, table_root=root)
    names = {r["appid"]: r["appname"] for r in second.collect()}
    assert names["first1"] == "One" and names["second2"] == "Two"
    assert first.where("appid = 'second2'").isEmpty() and first.count() == second.count() - 1


@pytest.mark.parametrize("reply,area", [
    ('{"result":{"business":"a,b"}}', "a,b"), ('{"result":{"business":5},"pois":[{"tag":"t"}]}', "t"),
    ('{"result":{"business":{"a":1}}}', None), ('{"result":{"business":"x"}} tail', None),
    ("{'result':{'business':'x'}}", None), ('{"result":{"business":""},"pois":[{"tag":""}]}', ""), ("5", None),
    ('{"result":{"business":"x"}},{"a":1}', None),
])
def test_replies_are_read_strictly(spark, reply, area):
    frame = spark.createDataFrame([("1", "2", f"renderReverse&&renderReverse({reply})")], "lat string, longitude string, body string")
    assert geocoder_reply_areas(frame).collect()[0]["business"] == area


def test_row_numbers_are_complete_with_a_further_column(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1_000_003).alias("k"), "id", F.lit("x").alias("other"))
    ranked = with_row_number(rows, [F.col("k"), F.col("id")]).agg(F.count_distinct("rank").alias("n"), F.max("rank").alias("top")).first()
    assert (ranked["n"], ranked["top"]) == (300_000, 300_000)


def test_a_hot_node_joins_its_neighbours(spark):
    edges = spark.range(1, 5000).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    chain = spark.range(10_000, 10_050).select((F.col("id") + 1).alias("src"), F.col("id").alias("dst"))
    groups = connected_components(edges.unionByName(chain)).groupBy("component").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 5000), (10_000, 51)]


def test_lowest_neighbours_are_repeated_only_where_needed(spark):
    pairs = spark.createDataFrame([(1, 7, 3), (1, 5, 3), (1, 6, 15), (2, 9, 0)], "node long, other long, salt int")
    lowest = identity_graph._lowest_by_salt(pairs, "node", "other").select("node", "low", "salt")
    assert sorted(map(tuple, lowest.collect())) == [(1, 5, 3), (1, 5, 15), (2, 9, 0)]


def test_identifiers_are_linked_by_short_numbers(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(identity_graph, "connected_components", lambda edges: seen.append(edges.dtypes) or connected_components(edges))
    columns = identity_graph.device_ids.__defaults__[0]
    # Identifiers made up for this test.
    rows = [{"imei": "b", "mac": "m"}, {"mac": "M", "idfa": "x"}, {"imei": "c"}, {"imei": "", "mac": None}]
    log = spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], ", ".join(f"{c} string" for c, _ in columns))
    got = dict(map(tuple, identity_graph.identity_components(log).collect()))
    assert got == {"IM:B": "ID:X", "MAC:M": "ID:X", "ID:X": "ID:X", "IM:C": "IM:C"}
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_delivery_lateness(spark):
    def line(when: str) -> str:
        return ",".join(["x"] * 11 + [when] + ["x"] * 73)

    rows = [("a", 1, line("2026-03-01 00:00:00")), ("a", 1, line("2026-03-01 00:00:00")), ("a", 2, line("2026-03-01 01:00:00")),
            ("a", 3, line("2026-02-30 00:00:00")), ("a", 4, "short"), ("b", 1, line("2026-03-05 00:00:00")), ("c", 1, "")]
    files = [("a", "2026-03-03 00:00:01"), ("c", None), ("d", "2026-03-01 00:00:00")]
    got = L.delivery_lateness(spark.createDataFrame(rows, "file_name string, line_no long, line string"),
                              spark.createDataFrame(files, "file_name string, delivered_at string")).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "2026-03-03 00:00:01", 4, 2, 172801, 171001.0, 1), ("b", None, 1, 0, None, None, 0),
        ("c", None, 1, 0, None, None, 0), ("d", "2026-03-01 00:00:00", 0, 0, None, None, 0)]


def test_reach_and_frequency(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/ad_events.parquet").withColumn("key", user_key())
    seen = defaultdict(lambda: [0, 0])
    for r in events.where("iseffective = 1 and key is not null").select("advertisersid", "key", "requestmode").collect():
        if r["requestmode"] in (2, 3):
            seen[r["advertisersid"], r["key"]][r["requestmode"] - 2] += 1
    expected = defaultdict(lambda: [0, 0])
    for (advertiser, _), (shown, clicks) in seen.items():
        if shown:
            expected[advertiser, shown][0] += 1
            expected[advertiser, shown][1] += clicks > 0
    got = {(r[0], r[1]): [r[2], r[3]] for r in reports.advertiser_reach_frequency(spark, small_dir).collect()}
    assert got == dict(expected)
