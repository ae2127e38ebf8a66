"""Plan shapes the jobs rely on at scale, and laws their results obey."""

import io
import random
from contextlib import redirect_stdout

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from adlens.functions.geo import geohash
from adlens.plans import  reports, tags


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_region_report_reads_only_its_columns_and_combines_map_side(spark, sf_dir):
    text = plan_text(reports.region_kpis(spark, sf_dir))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert schema.split("struct<", 1)[1].count(":") == 12
    assert "partial_count" in text and text.count("Exchange") >= 1


def test_dictionary_join_is_broadcast_by_size(spark, sf_dir):
    df = reports.kpis_by_app(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan_text(df)


def test_identifier_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(tags.event_user_keys(spark, sf_dir))
    assert "PushedFilters: [Or(" in text


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=2**31))
def test_geohash_matches_bisection_on_random_points(spark, seed):
    rng = random.Random(seed)
    points = [(rng.uniform(-89.9, 89.9), rng.uniform(-179.9, 179.9)) for _ in range(200)]
    # Points exactly on and just under cell edges of the finest level.
    for _ in range(50):
        lat = rng.randint(-2**19 + 1, 2**19 - 1) * (180 / 2**20)
        lon = rng.randint(-2**19 + 1, 2**19 - 1) * (360 / 2**20)
        points += [(lat, lon), (lat - 1e-12, lon - 1e-12)]
    df = spark.createDataFrame(points, "lat double, longitude double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("longitude"))).collect()]
    assert got == [brute.geohash(a, b) for a, b in points]


def test_funnel_laws(spark, sf_dir):
    for r in reports.region_kpis(spark, sf_dir).collect():
        assert r["ysqq"] >= r["yxqq"] >= r["ggqq"] and r["mjzss"] <= r["zss"] and r["mjdjs"] <= r["djs"]
    total = brute.table(sf_dir, "ad_events").shape[0]
    assert sum(r["pccount"] for r in reports.city_counts(spark, sf_dir).collect()) == total
