"""The event store holds each raw line once, through restarts, replays and late copies."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.plans import geo
from adlens.plans.catalog import Catalog
from adlens.schema import LOG_COLUMNS
from adlens.sources import raw_log as L
from adlens.sources.bucketed import BucketStore
from adlens.streaming import event_store as S
from conftest import data_folder


def expected_rows(spark, data_dir):
    lines = Catalog(spark, data_dir).log_lines().dropDuplicates(["file_name", "line_no"])
    events = L.ingest_log_lines(lines, carry=["file_name", "line_no"])
    return sorted(map(tuple, events.select("file_name", "line_no", F.substring("requestdate", 1, 10), "sessionid").collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_stored_or_quarantined_once(spark, folder):
    data_dir, out = data_folder(folder), tempfile.mkdtemp(prefix="adlens-store-")
    got = S.streaming_event_store(spark, data_dir, out)
    assert sorted(map(tuple, got.collect())) == expected_rows(spark, data_dir)
    store = BucketStore(spark, f"{out}/store")
    events, rejected = S.stored_events(store), store.read_loads(S.REJECTED)
    assert events.columns == ["file_name", "line_no", *LOG_COLUMNS, "day"]
    keys = ["file_name", "line_no"]
    both = events.select(keys).unionByName(rejected.select(keys))
    every = Catalog(spark, data_dir).log_lines().select(keys).distinct()
    assert both.count() == every.count() and both.exceptAll(every).isEmpty()


def test_stopped_and_replayed_streams_store_nothing_twice(spark, small_dir):
    source, out = tempfile.mkdtemp(prefix="adlens-parts-"), tempfile.mkdtemp(prefix="adlens-out-")
    folder = f"{source}/log_lines.parquet"
    lines = Catalog(spark, small_dir).log_lines()
    lines.repartition(3).write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for name in parts[1:]:
        os.rename(f"{folder}/{name}", f"{source}/{name}")
    S.streaming_event_store(spark, source, out)  # the stream stops after the first file
    for name in parts[1:]:
        os.rename(f"{source}/{name}", f"{folder}/{name}")
    lines.coalesce(1).write.mode("append").parquet(folder)  # every line is delivered again, much later
    got = S.streaming_event_store(spark, source, out, max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == expected_rows(spark, small_dir)
    # A batch whose progress was lost is handed over again; so is a store whose commit never came.
    store = BucketStore(spark, f"{out}/store")
    versions = store.versions()
    store.write_load(S.EVENTS, S._events(lines), "day")
    S.store_lines(store, lines)
    assert store.versions() == versions
    assert sorted(map(tuple, S.stored_events(store).select(got.columns).collect())) == expected_rows(spark, small_dir)


def test_area_changes_rewrite_only_their_buckets(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="adlens-areas-")
    changes = {r["geohash"]: r for r in geo.area_dictionary_changes(spark, sf_dir, root).collect()}
    before = {r["geohash"]: r["business"] for r in Catalog(spark, sf_dir).areas().collect()}
    after = {r["geohash"]: r["business"] for r in geo.build_business_dictionary(spark, sf_dir).collect()}
    assert {k: (r["change"], r["old_business"], r["new_business"]) for k, r in changes.items()} == {
        k: ("changed" if k in before else "added", before.get(k), v) for k, v in after.items() if before.get(k) != v}
    store = BucketStore(spark, root)
    assert {r["geohash"]: r["business"] for r in store.read(geo.AREAS).collect()} == after
    assert {r["geohash"]: r["business"] for r in store.read(geo.AREAS, version=1).collect()} == before
    assert geo.area_dictionary_changes(spark, sf_dir, root).isEmpty() and store.versions() == [1, 2]
    cell = spark.createDataFrame([("wx4g0bcd", "one new area")], "geohash string, business string")
    store.commit({geo.AREAS: (store.read(geo.AREAS, buckets=store.buckets_of(cell, "geohash")).unionByName(cell), ["geohash"],
                              store.buckets_of(cell, "geohash"))})
    old, new = store.manifest(2).buckets[geo.AREAS], store.manifest().buckets[geo.AREAS]
    assert sum(old.get(b) != f for b, f in new.items()) == 1 and store.read(geo.AREAS).count() == len(after) + 1
