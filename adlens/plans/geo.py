"""Geo jobs: in-box coordinates, geohash cells and the business-area dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identity import user_key
from adlens.operators import geo as G
from adlens.operators import map_cells as M
from adlens.operators.dictionaries import dictionary_changes, upsert_dictionary
from adlens.plans.catalog import Catalog
from adlens.session import checkpointed, output_dir
from adlens.sources.bucketed import BucketStore
from adlens.sources.sinks import newest_version, write_new_version

AREAS = "area_cells"


def in_box_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.in_box_coordinates(Catalog(spark, data_dir).events())


def event_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.event_geohash_cells(Catalog(spark, data_dir).events())


def geocoder_reply_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geocoder_reply_areas(Catalog(spark, data_dir).geo_replies())


def events_with_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return G.events_with_business_area(cat.events(), cat.areas())


def build_business_dictionary(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Resolve the log's distinct in-box coordinates through the stored
    geocoder replies, upsert the areas by cell, and write the merged
    dictionary as a new version."""
    cat = Catalog(spark, data_dir)
    root = table_root or output_dir(spark, "area_cells")
    merged = G.build_business_dictionary(cat.events(), cat.geo_replies(), newest_version(spark, root, cat.areas()))
    path = write_new_version(merged, root)
    return spark.read.parquet(path)


def area_dictionary_changes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert newly resolved business areas into the stored dictionary and report every change.

    The dictionary is kept in buckets of cells: only buckets with a change are written, as
    part of a new version, and earlier versions stay readable. Loads into one `store_root`
    build on each other; the first starts from the data directory's own dictionary.
    """
    cat = Catalog(spark, data_dir)
    store = BucketStore(spark, store_root or output_dir(spark, "area_store"))
    if not store.versions():
        store.commit({AREAS: (cat.areas(), ["geohash"], None)})
    resolved = checkpointed(G.resolve_business_areas(cat.events(), cat.geo_replies()))
    current = store.read(AREAS, buckets=store.buckets_of(resolved, "geohash"))
    changes = checkpointed(dictionary_changes(current, resolved, "geohash", "business"))
    touched = store.buckets_of(changes, "geohash")
    if touched:
        updates = changes.select("geohash", F.col("new_business").alias("business"))
        merged = upsert_dictionary(store.read(AREAS, buckets=touched), updates, "geohash")
        store.commit({AREAS: (merged, ["geohash"], touched)})
    return changes


def geohash_cell_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per in-box geohash cell."""
    events = Catalog(spark, data_dir).events()
    cells = G.with_geohash(G.filter_geo_box(events)).withColumn("user_key", user_key())
    return cells.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_key").alias("users"))


def area_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: in-box events, those in a cell of known business area, and the share."""
    cat = Catalog(spark, data_dir)
    events = cat.events().select("provincename", "cityname", "lat", "longitude")
    return G.area_coverage(events, cat.areas(), ["provincename", "cityname"])


def adaptive_map_cells(spark: SparkSession, data_dir: str, min_users: int = 20) -> DataFrame:
    """Events and users per map cell, each as small as `min_users` users allow."""
    return M.adaptive_cells(Catalog(spark, data_dir).events(), min_users)


def nearest_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known business area of every cell that has events and no area."""
    cat = Catalog(spark, data_dir)
    return M.nearest_areas(cat.events(), cat.areas())
