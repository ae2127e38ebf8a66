"""Map cells: a traffic map that singles out nobody, and the nearest cell with a known area."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.identity import DEVICE_ID_INPUTS, user_key
from adlens.operators.geo import filter_geo_box, with_geohash
from adlens.schema import GEOHASH_ALPHABET
from adlens.session import checkpointed

EARTH_RADIUS_M = 6_371_000
PRECISION = 8
AXIS_BITS = 20  # of longitude and latitude each, in a cell of 8 characters
# How many low bits of each axis are left out at each level of the search.
LEVELS = [14, 9, 5, 2, 0]


def adaptive_cells(log: DataFrame, min_users: int = 20, precision: int = PRECISION) -> DataFrame:
    """(geohash, events, users): cells as small as possible with at least `min_users` users each.

    Events in a cell with fewer users move to the cell one character shorter, where only
    moved events count, and so on; the rest forms the cell ''. Events are counted by cell and
    user first, so each level handles counts and not events.
    """
    located = with_geohash(filter_geo_box(log.select("lat", "longitude", *DEVICE_ID_INPUTS)), precision)
    moving = located.groupBy("geohash", user_key().alias("user_key")).agg(F.count(F.lit(1)).alias("events"))
    levels = []
    for length in range(precision, -1, -1):
        moving = checkpointed(moving)
        cells = moving.groupBy("geohash").agg(F.sum("events").alias("events"), F.count("user_key").alias("users"))
        if length == 0:
            levels.append(cells)
            break
        levels.append(cells.where(F.col("users") >= min_users))
        small = cells.where(F.col("users") < min_users).select("geohash")
        moving = (moving.join(small, "geohash").groupBy(F.substring("geohash", 1, length - 1).alias("geohash"), "user_key")
                  .agg(F.sum("events").alias("events")))
    result = levels[0]
    for cells in levels[1:]:
        result = result.unionByName(cells)
    return result


def with_cell_indexes(cells: DataFrame) -> DataFrame:
    """Adds `x` and `y`, the longitude and latitude index of each 8-character `geohash`."""
    digits = F.translate("geohash", GEOHASH_ALPHABET, "0123456789abcdefghijklmnopqrstuv")
    code = F.conv(digits, 32, 10).cast("long")
    bits = cells.withColumn("_code", code).withColumns({"x": F.shiftright("_code", 1), "y": F.col("_code")})
    even = 0x5555555555555555
    bits = bits.withColumns({a: F.col(a).bitwiseAND(F.lit(even)) for a in "xy"})
    for shift, mask in [(1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F), (4, 0x00FF00FF00FF00FF),
                        (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF)]:
        bits = bits.withColumns({a: F.col(a).bitwiseOR(F.shiftright(a, shift)).bitwiseAND(F.lit(mask)) for a in "xy"})
    return bits.drop("_code")


def _centres(index: Column, level: int, degrees: float) -> tuple[Column, Column]:
    """Least and greatest coordinate, in radians, of cell centres in a block of 2^level cells."""
    step = math.radians(degrees) / (1 << AXIS_BITS)
    first = index * (1 << level) + 0.5
    return first * step - math.radians(degrees) / 2, (first + ((1 << level) - 1)) * step - math.radians(degrees) / 2


def block_distances(level: int) -> tuple[Column, Column]:
    """Bounds, in metres, on the distance of cell centres in the blocks (ux, uy) and (kx, ky).

    Each term of the haversine formula is bounded by itself. At level 0 both are the exact distance.
    """
    (west1, east1), (west2, east2) = (_centres(F.col(c), level, 360.0) for c in ("ux", "kx"))
    (south1, north1), (south2, north2) = (_centres(F.col(c), level, 180.0) for c in ("uy", "ky"))
    zero = F.lit(0.0)

    def half_sine(angle: Column) -> Column:
        return F.sin(angle / 2) * F.sin(angle / 2)

    def cosines(south: Column, north: Column) -> tuple[Column, Column]:
        a, b = F.cos(south), F.cos(north)
        return F.least(a, b), F.when((south <= 0) & (north >= 0), 1.0).otherwise(F.greatest(a, b))

    nearest_lat, farthest_lat = F.greatest(zero, south1 - north2, south2 - north1), F.greatest(north1 - south2, north2 - south1)
    nearest_lon, farthest_lon = F.greatest(zero, west1 - east2, west2 - east1), F.greatest(east1 - west2, east2 - west1)
    near, far = half_sine(nearest_lon), half_sine(farthest_lon)
    around = (nearest_lon <= math.pi) & (farthest_lon >= math.pi)
    (least1, most1), (least2, most2) = cosines(south1, north1), cosines(south2, north2)

    def metres(h: Column) -> Column:
        return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)

    return (metres(half_sine(nearest_lat) + least1 * least2 * F.least(near, far)),
            metres(half_sine(farthest_lat) + most1 * most2 * F.when(around, 1.0).otherwise(F.greatest(near, far))))


def nearest_areas(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Per cell with events but no known business area: its events and the nearest known cell.

    Returns (geohash, events, nearest_geohash, business, distance_m); equal distances in whole
    metres go to the smallest cell name, and all three are NULL if no cell is known.

    Both sides are searched by blocks, large ones first. A pair of blocks is dropped when some other
    block is surely nearer, and the rest is split into smaller blocks, down to single cells: every
    step is an equality join of few pairs, however far away the nearest cell lies.
    """
    known = areas.where(F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{{PRECISION}}}\\z") & (F.col("business") != ""))
    known = checkpointed(with_cell_indexes(known.groupBy("geohash").agg(F.max("business").alias("business"))))
    events = with_geohash(filter_geo_box(log.select("lat", "longitude"))).groupBy("geohash").agg(F.count(F.lit(1)).alias("events"))
    unknown = checkpointed(with_cell_indexes(events.join(known.select("geohash"), "geohash", "left_anti")))

    def blocks(cells: DataFrame, side: str, level: int, parent: int) -> DataFrame:
        """The blocks of a level that hold cells, with the block of the level before that each lies in."""
        here = cells.select(*[F.shiftright(a, level).alias(f"{side}{a}") for a in "xy"]).distinct()
        return here.select("*", *[F.shiftright(f"{side}{a}", parent - level).alias(f"_{side}{a}") for a in "xy"])

    pairs, before = known.sparkSession.createDataFrame([(0, 0, 0, 0)], "_ux long, _uy long, _kx long, _ky long"), AXIS_BITS
    for level in LEVELS:
        split = (pairs.join(blocks(unknown, "u", level, before), ["_ux", "_uy"])
                 .join(blocks(known, "k", level, before), ["_kx", "_ky"]).select("ux", "uy", "kx", "ky"))
        least, most = block_distances(level)
        split = checkpointed(split.withColumns({"least": least, "most": most}))
        bound = split.groupBy("ux", "uy").agg(F.min("most").alias("bound"))
        # A metre more, as distances that round to the same metre are equal.
        pairs = split.join(bound, ["ux", "uy"]).where(F.col("least") <= F.col("bound") + 1).select(
            *[F.col(c).alias(f"_{c}") for c in ("ux", "uy", "kx", "ky")], F.round("least").cast("long").alias("distance_m"))
        before = level
    places = known.select(F.col("x").alias("_kx"), F.col("y").alias("_ky"), F.col("geohash").alias("nearest_geohash"), "business")
    best = pairs.join(places, ["_kx", "_ky"]).groupBy(F.col("_ux").alias("x"), F.col("_uy").alias("y")).agg(
        F.min(F.struct("distance_m", "nearest_geohash", "business")).alias("best"))
    return unknown.join(best, ["x", "y"], "left").select(
        "geohash", "events", "best.nearest_geohash", "best.business", "best.distance_m")
