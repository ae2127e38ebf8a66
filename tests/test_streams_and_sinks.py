"""Streaming restarts, and the layouts the writers promise."""

import glob
import json
import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq

import brute
from adlens.plans import exports, ingest, reports
from adlens.plans.dictionaries import app_request_funnel
from adlens.streaming import jobs as S
from conftest import normalize

SIDE_TABLES = ["app_dict_lines", "app_names", "stop_word_lines", "geo_replies", "area_cells", "province_buckets"]


def _split_copy(src_dir: str, table: str, parts: int, first: int, order=None) -> tuple[str, callable]:
    """A data folder whose `table` is a directory of `parts` files, of which
    only the first `first` are present; the returned function adds the rest.
    `order` sorts the rows first, as files would be delivered."""
    dst = tempfile.mkdtemp(prefix="adlens-stream-")
    for t in SIDE_TABLES + ["ad_events", "log_lines"]:
        if t != table:
            shutil.copy(f"{src_dir}/{t}.parquet", f"{dst}/{t}.parquet")
    frame = pq.read_table(f"{src_dir}/{table}.parquet")
    if order:
        frame = frame.sort_by([(c, "ascending") for c in order])
    os.makedirs(f"{dst}/{table}.parquet")
    size = -(-frame.num_rows // parts)
    chunks = [frame.slice(i * size, size) for i in range(parts)]

    def write(indexes):
        for i in indexes:
            pq.write_table(chunks[i], f"{dst}/{table}.parquet/part-{i:03d}.parquet")

    write(range(first))
    return dst, lambda: write(range(first, parts))


def test_region_stream_restarts_without_loss_or_double_counting(spark, sf_dir):
    data, add_rest = _split_copy(sf_dir, "ad_events", 4, 2)
    out = tempfile.mkdtemp(prefix="adlens-out-")
    first = S.streaming_region_kpis(spark, data, out_dir=out, max_files_per_trigger=1, compact_every=3).collect()
    assert first
    add_rest()
    S.streaming_region_kpis(spark, data, out_dir=out, max_files_per_trigger=1, compact_every=3)
    final = S.streaming_region_kpis(spark, data, out_dir=out, max_files_per_trigger=1, compact_every=3).collect()
    assert len(glob.glob(f"{out}/updates/batch_id=*")) == 4
    assert [os.path.basename(p) for p in glob.glob(f"{out}/snapshots/upto=*")] == ["upto=2"]
    assert normalize(final) == normalize(reports.region_kpis(spark, sf_dir).collect())


def test_app_funnel_stream_matches_batch(spark, sf_dir):
    data, add_rest = _split_copy(sf_dir, "log_lines", 3, 1)
    out = tempfile.mkdtemp(prefix="adlens-out-")
    S.streaming_app_funnel(spark, data, out_dir=out, max_files_per_trigger=1)
    add_rest()
    final = S.streaming_app_funnel(spark, data, out_dir=out, max_files_per_trigger=1).collect()
    assert normalize(final) == normalize(app_request_funnel(spark, sf_dir).collect())


def test_profile_stream_matches_batch(spark, sf_dir):
    data, add_rest = _split_copy(sf_dir, "ad_events", 2, 1)
    out = tempfile.mkdtemp(prefix="adlens-out-")
    S.streaming_user_profiles(spark, data, out_dir=out)
    add_rest()
    final = S.streaming_user_profiles(spark, data, out_dir=out).collect()
    assert {(r[0], r[1]): r[2] for r in final} == brute.user_profiles(sf_dir)


def test_hourly_windows_count_every_parsable_line(spark, sf_dir):
    # Raw files arrive in delivery order; late lines sit in files at most two days later.
    data, add_rest = _split_copy(sf_dir, "log_lines", 3, 3, order=["file_name", "line_no"])
    out = tempfile.mkdtemp(prefix="adlens-out-")
    got = S.hourly_traffic_stream(spark, data, out_dir=out, max_files_per_trigger=1, compact_every=2).collect()
    events = ingest.ingest_log_lines(spark, sf_dir).select("requestdate", "requestmode").toPandas()
    ts = pd.to_datetime(events["requestdate"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    events = events[ts.notna()].assign(hour=ts[ts.notna()].dt.floor("h"))
    want = {}
    for hour, mode in zip(events["hour"], events["requestmode"]):
        r = want.setdefault(hour.to_pydatetime(), [0, 0, 0])
        if mode in (1, 2, 3):
            r[mode - 1] += 1
    assert {r["window_start"]: [r["requests"], r["impressions"], r["clicks"]] for r in got} == want
    closed = spark.read.parquet(f"{out}/closed").collect()
    assert closed and len({r["window_start"] for r in closed}) == len(closed)
    for r in closed:
        assert [r["requests"], r["impressions"], r["clicks"]] == want[r["window_start"].replace(tzinfo=None)]


def test_hourly_windows_ignore_the_session_time_zone(spark, sf_dir):
    data, _ = _split_copy(sf_dir, "log_lines", 1, 1)
    utc = S.hourly_traffic_stream(spark, data, out_dir=tempfile.mkdtemp(prefix="adlens-out-")).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = S.hourly_traffic_stream(spark, data, out_dir=tempfile.mkdtemp(prefix="adlens-out-")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, shifted)) == sorted(map(tuple, utc))


def test_json_export_is_one_ordered_file(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-out-"), "json")
    rows = exports.city_counts_json_export(spark, sf_dir, out_dir=out).collect()
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = [json.loads(line) for line in f]
    assert [tuple(d.values()) for d in lines] == [tuple(r) for r in rows]
    assert all(list(d) == ["provincename", "cityname", "pccount"] for d in lines)
    key = [((d["provincename"] is not None, d["provincename"] or ""), -d["pccount"],
            (d["cityname"] is not None, d["cityname"] or "")) for d in lines]
    assert key == sorted(key)
    assert sum(d["pccount"] for d in lines) == brute.table(sf_dir, "ad_events").shape[0]


def test_province_folders_one_per_province(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-out-"), "by_province")
    rows = exports.city_counts_by_province_export(spark, sf_dir, out_dir=out).collect()
    provinces = {r["provincename"] for r in rows}
    assert "" in provinces or None not in provinces
    assert len(glob.glob(f"{out}/provincename=*")) == len(provinces)
    lines = brute.table(sf_dir, "log_lines")["line"].str.split(",", regex=False)
    kept = lines[lines.str.len() >= 85]
    want = pd.Series(list(zip(kept.str[24], kept.str[25]))).value_counts().to_dict()
    assert {(r[0], r[1]): r[2] for r in rows} == want


def test_bucket_export_writes_thirty_folders(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-out-"), "buckets")
    rows = exports.province_city_lists_bucket_export(spark, sf_dir, out_dir=out).collect()
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/bucket=*")) == sorted(f"bucket={b}" for b in range(30))
    named = dict(zip(brute.table(sf_dir, "province_buckets")["provincename"],
                     brute.table(sf_dir, "province_buckets")["bucket"]))
    for r in rows:
        assert r["bucket"] == named.get(r["provincename"], 29)
        counts = [c["pccount"] for c in r["cities"]]
        assert counts == sorted(counts, reverse=True)


def test_province_folders_keep_numeric_looking_names_as_text(spark):
    from adlens.sources.sinks import export_by_province, read_by_province

    # Made-up counts whose province names look like numbers or are empty.
    counts = spark.createDataFrame([("007", "a", 1), ("", "b", 2), ("北京市", "c", 3)],
                                   "provincename string, cityname string, pccount bigint")
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-out-"), "p")
    export_by_province(counts, out)
    got = sorted(tuple(r) for r in read_by_province(spark, out).select("provincename", "cityname", "pccount").collect())
    assert got == [("", "b", 2), ("007", "a", 1), ("北京市", "c", 3)]
