"""Coordinate, geohash and geocoder-reply expressions.

All of these are plain column expressions, so they run inside whole-stage
code generation on the executors; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.parsing import double_or_null
from adlens.schema import GEOHASH_ALPHABET, LAT_RANGE, LON_RANGE


def coordinate(text: Column) -> Column:
    """A coordinate stored as text, read as a Java double (NULL if it is not one)."""
    return double_or_null(text)


def in_box(lat_text: Column, lon_text: Column, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> Column:
    """True when both coordinates parse and lie strictly inside the box.

    Unparsable, NULL and NaN coordinates are outside; the result is never NULL.
    """
    lat, lon = coordinate(lat_text), coordinate(lon_text)
    inside = (lat > lat_range[0]) & (lat < lat_range[1]) & (lon > lon_range[0]) & (lon < lon_range[1])
    return F.coalesce(inside, F.lit(False))


def _cell_index(value: Column, span: float, bits: int) -> Column:
    """floor(value / (span / 2^bits)) + 2^(bits-1), clamped to the valid range."""
    idx = F.floor(value / F.lit(span / (1 << bits))) + F.lit(1 << (bits - 1))
    return F.least(F.greatest(idx, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def geohash_bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a cell; longitude gets the odd bit."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def cell_indexes(lat: Column, lon: Column, precision: int = 8) -> tuple[Column, Column]:
    """Integer cell indexes (x for longitude, y for latitude) of a point."""
    lon_bits, lat_bits = geohash_bits(precision)
    return _cell_index(lon, 360.0, lon_bits), _cell_index(lat, 180.0, lat_bits)


def geohash_from_indexes(x: Column, y: Column, precision: int = 8) -> Column:
    """Base-32 text of the cell with longitude index `x` and latitude index `y`.

    The code interleaves the bits longitude first, highest first; character
    `i` holds code bits 5i..5i+4, each taken straight from `x` or `y`.
    """
    lon_bits, lat_bits = geohash_bits(precision)
    chars = []
    for i in range(precision):
        value = None
        for j in range(5):
            k = 5 * i + j
            src, width = (x, lon_bits) if k % 2 == 0 else (y, lat_bits)
            bit = F.shiftright(src, width - 1 - k // 2).bitwiseAND(F.lit(1))
            term = F.shiftleft(bit, 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, 1))
    return F.concat(*chars)


# Masks that move the low 32 bits of a value onto the even bit positions,
# one shift step at a time.
SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def spread_step(v: Column, shift: int, mask: int) -> Column:
    """One step of spreading a value's bits apart: (v | v << shift) & mask."""
    return F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))


def interleave_spread(x_spread: Column, y_spread: Column, precision: int = 8) -> Column:
    """The interleaved cell code from the spread indexes; longitude leads."""
    if (5 * precision) % 2 == 0:
        return F.shiftleft(x_spread, 1).bitwiseOR(y_spread)
    return x_spread.bitwiseOR(F.shiftleft(y_spread, 1))


def base32_code(code: Column, precision: int = 8) -> Column:
    """Render a cell code in the geohash alphabet, `precision` characters."""
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.translate(F.lower(digits), "0123456789abcdefghijklmnopqrstuv", GEOHASH_ALPHABET)


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """Base-32 geohash cell of (lat, lon) doubles, `precision` characters long.

    The cell index is `floor(v / cell_size) + half_range`, which keeps
    points just under a cell edge in the lower cell. For wide projections
    prefer `adlens.operators.geo.with_geohash`, which computes the indexes
    once in their own projection.
    """
    x, y = cell_indexes(lat, lon, precision)
    return F.when(lat.isNotNull() & lon.isNotNull(), geohash_from_indexes(x, y, precision))


def geohash_of_text(lat_text: Column, lon_text: Column, precision: int = 8) -> Column:
    """Cell of an in-box event from its stored coordinate text; NULL outside the box."""
    return F.when(in_box(lat_text, lon_text), geohash(coordinate(lat_text), coordinate(lon_text), precision))


# Prefix of the geocoder's JSONP replies.
JSONP_PREFIX = "renderReverse&&renderReverse("


def reply_payload(body: Column) -> Column:
    """The JSON text inside a JSONP reply: after the wrapper's prefix, up to
    the last `)`. NULL when the prefix is missing or no `)` follows."""
    rest = F.substring(body, F.lit(len(JSONP_PREFIX) + 1), F.length(body))
    # Position (1-based) of the last ')' in the rest of the body.
    last_close = F.length(rest) - F.locate(")", F.reverse(rest)) + 1
    return F.when(body.startswith(JSONP_PREFIX) & (F.locate(")", rest) > 0), F.substring(rest, 1, last_close - 1))


def is_json_object(text: Column) -> Column:
    """True for one JSON object and nothing else: no single quotes, no text after it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT") & alone, F.lit(False))


def business_from_parts(result_json: Column, pois_json: Column) -> Column:
    """Business area from a reply's top-level `result` and `pois` JSON texts.

    The area is `result.business` when that is a non-empty string, otherwise
    the `tag` of the first POI; NULL when `result` is missing or not an
    object, or when neither gives a value.
    """
    value = F.try_variant_get(F.try_parse_json(result_json), "$.business", "variant")
    business = F.when(F.schema_of_variant(value) == "STRING", F.get_json_object(result_json, "$.business"))
    poi_tag = F.get_json_object(pois_json, "$[0].tag")
    is_object = F.coalesce(result_json.startswith("{"), F.lit(False))
    return F.when(is_object, F.coalesce(F.nullif(business, F.lit("")), poi_tag))
