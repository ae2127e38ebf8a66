"""Geo enrichment: service-area box, geohash cells and business areas.

The business-area dictionary (`geohash`, `business`) can be large, so it is
joined without a broadcast hint; Spark broadcasts it only when its size is
known to be under the broadcast threshold. Events outside the box share a
NULL cell; they never match, and adaptive skew handling splits their
partition if it grows large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geo import (
    SPREAD_STEPS,
    base32_code,
    business_from_parts,
    cell_indexes,
    coordinate,
    in_box,
    interleave_spread,
    is_json_object,
    reply_payload,
    spread_step,
)
from adlens.operators.dictionaries import upsert_dictionary
from adlens.schema import LAT_RANGE, LON_RANGE


def _in_box() -> F.Column:
    return in_box(F.col("lat"), F.col("longitude"))


def filter_geo_box(log: DataFrame, lat=LAT_RANGE, lon=LON_RANGE) -> DataFrame:
    """Events whose coordinates parse and lie strictly inside the box
    (default: the service area)."""
    return log.where(in_box(F.col("lat"), F.col("longitude"), lat, lon))


def with_geohash(df: DataFrame, precision: int = 8, name: str = "geohash") -> DataFrame:
    """Adds the geohash cell of in-box rows; NULL for the others.

    The integer cell indexes are computed in their own projection and their
    bits are spread apart in a few more, each reading the previous one's
    columns; the interleaved code is then written in base 32 with `conv`.
    Every step is a small built-in expression inside whole-stage codegen.
    """
    x, y = cell_indexes(coordinate(F.col("lat")), coordinate(F.col("longitude")), precision)
    staged = df.withColumn("_gbox", _in_box())
    staged = staged.withColumns({"_gx": F.when(F.col("_gbox"), x), "_gy": F.when(F.col("_gbox"), y)})
    for shift, mask in SPREAD_STEPS:
        staged = staged.withColumns({"_gx": spread_step(F.col("_gx"), shift, mask),
                                     "_gy": spread_step(F.col("_gy"), shift, mask)})
    code = interleave_spread(F.col("_gx"), F.col("_gy"), precision)
    return staged.withColumn(name, base32_code(code, precision)).drop("_gbox", "_gx", "_gy")


def in_box_coordinates(log: DataFrame) -> DataFrame:
    """Distinct in-box (lat, longitude) pairs, compared as stored text."""
    return filter_geo_box(log.select("lat", "longitude")).distinct()


def event_geohash_cells(log: DataFrame, precision: int = 8) -> DataFrame:
    """Every in-box event with its stored coordinates and its cell."""
    return with_geohash(filter_geo_box(log.select("sessionid", "lat", "longitude")), precision)


def geocoder_reply_areas(replies: DataFrame) -> DataFrame:
    """The business area named by each stored reverse-geocoder reply.

    `json_tuple` pulls the top-level `result` and `pois` texts in a single pass, and
    only those small texts are read further. It accepts more than JSON, so bodies
    must also parse strictly. Being a generator, it keeps later filters on the area
    from re-parsing the body.
    """
    payload = replies.select("lat", "longitude", reply_payload(F.col("body")).alias("_payload"))
    strict = F.when(is_json_object(F.col("_payload")), F.col("_payload"))
    parts = payload.select("lat", "longitude", F.json_tuple(strict, "result", "pois").alias("_result", "_pois"))
    return parts.select("lat", "longitude", business_from_parts(F.col("_result"), F.col("_pois")).alias("business"))


def with_cell_area(located: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds `business`, the area of exactly the row's `geohash` (NULL when the
    cell is unknown). No row is dropped."""
    cells = areas.select(F.col("geohash").alias("_cell"), F.col("business"))
    return located.join(cells, located["geohash"] == cells["_cell"], "left").drop("_cell")


def with_business_area(log: DataFrame, areas: DataFrame, precision: int = 8) -> DataFrame:
    """Adds `geohash` (in-box events only) and `business`, its area."""
    return with_cell_area(with_geohash(log, precision), areas)


def events_with_business_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    return with_business_area(log.select("sessionid", "lat", "longitude"), areas).select(
        "sessionid", "geohash", "business")


def area_coverage(log: DataFrame, areas: DataFrame, by: list[str]) -> DataFrame:
    """Per group: in-box events, those in a cell of known business area, and their share.

    Events are counted by cell first, so only one row per group and cell meets the areas.
    """
    cells = with_geohash(filter_geo_box(log)).groupBy(*by, "geohash").agg(F.count(F.lit(1)).alias("n"))
    known = areas.select(F.col("geohash").alias("_cell"), F.lit(True).alias("_known"))
    report = cells.join(known, cells["geohash"] == known["_cell"], "left").groupBy(*by).agg(
        F.sum("n").alias("inbox_events"), F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("known_events"))
    return report.withColumn("coverage", F.col("known_events") / F.col("inbox_events"))


def resolve_business_areas(log: DataFrame, replies: DataFrame, precision: int = 8) -> DataFrame:
    """New (geohash, business) pairs from the log's in-box coordinates.

    Each distinct coordinate is looked up once, by exact text, in the
    replies; empty results are dropped and the greatest area name wins
    within a cell.
    """
    coords = in_box_coordinates(log)
    found = geocoder_reply_areas(replies).where(F.col("business").isNotNull() & (F.col("business") != ""))
    resolved = coords.join(found, ["lat", "longitude"], "inner")
    return (with_geohash(resolved, precision)
            .groupBy("geohash").agg(F.max("business").alias("business")))


def build_business_dictionary(log: DataFrame, replies: DataFrame, current: DataFrame) -> DataFrame:
    """The stored area dictionary after upserting the newly resolved cells."""
    return upsert_dictionary(current.select("geohash", "business"), resolve_business_areas(log, replies), "geohash")
