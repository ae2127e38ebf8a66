"""Profiles after folding in raw lines equal a full recomputation, whatever the deliveries."""

import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.operators import profiles as PR
from adlens.operators.line_ledger import lines_not_taken, merge_ledgers, taken_lines
from adlens.operators.profile_refresh import PROFILES, fold_lines, start_profiles
from adlens.plans.catalog import Catalog
from adlens.sources import raw_log as L
from adlens.sources.bucketed import BucketStore


def rows_of(df):
    return sorted(map(tuple, df.select("user_key", "tag", "weight").collect()))


def recomputed(spark, data_dir):
    """Profiles over the stored events with each distinct line's event appended."""
    cat = Catalog(spark, data_dir)
    lines = L.ingest_log_lines(cat.log_lines().dropDuplicates(["file_name", "line_no"]), all_columns=True)
    return PR.user_profiles(cat.events().unionByName(lines), cat.apps(), cat.stop_words(), cat.areas())


def test_deliveries_in_any_order_give_the_same_profiles(spark, small_dir):
    cat = Catalog(spark, small_dir)
    side = cat.apps(), cat.stop_words(), cat.areas()
    lines = cat.log_lines()
    third = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3))
    results = []
    for order in [(0, 1, 2), (2, 0, 1)]:
        store = BucketStore(spark, tempfile.mkdtemp(prefix="adlens-store-"), n_buckets=8)
        start_profiles(store, PR.user_profiles(cat.events(), *side))
        for n in order:
            fold_lines(store, lines.where((third == n) | (third == order[0])), *side)  # part of each delivery came before
        results.append(rows_of(store.read(PROFILES)))
        assert len(store.versions()) == 4
    assert results[0] == results[1] == rows_of(recomputed(spark, small_dir))


def test_ledger_tells_lines_apart(spark):
    numbers = [0, 1, 2, 8, 9, 32768, 32769, 65536, 10**12, -1, -32768]
    lines = spark.createDataFrame([("a", n) for n in numbers] + [("b", 1)], "file_name string, line_no long")
    for taken in ([1], [8, 32768, -1], [0, 65536, 10**12], numbers):
        ledger = taken_lines(lines.where(F.col("line_no").isin(taken) & (F.col("file_name") == "a")))
        ledger = merge_ledgers(ledger, ledger)
        left = sorted(map(tuple, lines_not_taken(lines, ledger).collect()))
        assert left == sorted([("a", n) for n in numbers if n not in taken] + [("b", 1)])
