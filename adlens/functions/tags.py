"""Tag families of an event, each an ARRAY<STRING> column expression.

Tags are case-sensitive and carry their family prefix with nothing between
prefix and value:

* slot: `LC` + slot type (zero-padded to two digits when <= 9, so -1 gives
  `LC0-1`), and `LN` + slot type name when the name is present;
* app and channel: `APP` + app name (see `app_name_tag`), and `CN` + channel ID;
* device: exactly three codes for operating system, network and carrier;
* keywords: `K` + each pipe-separated keyword of 3 to 8 UTF-16 code units
  that is not a stop word, once each;
* region: `ZP` + province and `ZP` + city, the second dropped when equal;
* business area: `SN` + the area of the event's geohash cell (`SNnull` for
  an in-box event whose cell is unknown), nothing outside the box.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.identity import present
from adlens.schema import (
    APP_NAME_UNKNOWN,
    CARRIER_CODES,
    CARRIER_OTHER,
    NETWORK_CODES,
    NETWORK_OTHER,
    OS_CODES,
    OS_OTHER,
)

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def ad_slot_tags() -> Column:
    slot = F.col("adspacetype")
    code = F.when(slot <= 9, F.concat(F.lit("LC0"), slot.cast("string"))).otherwise(
        F.concat(F.lit("LC"), slot.cast("string"))
    )
    name = F.col("adspacetypename")
    return F.when(present(name), F.array(code, F.concat(F.lit("LN"), name))).otherwise(F.array(code))


def app_name_tag(dict_name: Column, dict_hit: Column, default: str = APP_NAME_UNKNOWN) -> Column:
    """`APP` + the event's app name, else the dictionary's, else `default`."""
    name = F.when(present(F.col("appname")), F.col("appname")).when(dict_hit, F.coalesce(dict_name, F.lit(""))).otherwise(
        F.lit(default)
    )
    return F.concat(F.lit("APP"), name)


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))


def app_channel_tags(dict_name: Column, dict_hit: Column) -> Column:
    return F.array(app_name_tag(dict_name, dict_hit), channel_tag())


def _code(column: str, codes, other: str) -> Column:
    c = F.col(column)
    expr = None
    for value, code in codes:
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(other))


def os_code() -> Column:
    return _code("client", OS_CODES, OS_OTHER)


def network_code() -> Column:
    return _code("networkmannername", NETWORK_CODES, NETWORK_OTHER)


def carrier_code() -> Column:
    return _code("ispname", CARRIER_CODES, CARRIER_OTHER)


def device_tags() -> Column:
    return F.array(os_code(), network_code(), carrier_code())


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts it (astral characters count 2)."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def keyword_pieces() -> Column:
    """`keywords` split on every pipe; NULL gives an empty array."""
    return F.coalesce(F.split(F.col("keywords"), r"\|", -1), F.array().cast("array<string>"))


def keyword_candidates(min_len: int = KEYWORD_MIN_LEN, max_len: int = KEYWORD_MAX_LEN) -> Column:
    """Distinct keywords of the allowed length, before stop-word removal."""
    def keep(w):
        n = utf16_length(w)
        return (n >= min_len) & (n <= max_len)

    return F.array_distinct(F.filter(keyword_pieces(), keep))


def keyword_tags(stop_tags: Column | None = None,
                 min_len: int = KEYWORD_MIN_LEN, max_len: int = KEYWORD_MAX_LEN) -> Column:
    """`K` + each distinct keyword of the allowed length, but for those in the array `stop_tags`."""
    tags = F.transform(keyword_candidates(min_len, max_len), lambda w: F.concat(F.lit("K"), w))
    return tags if stop_tags is None else F.array_except(tags, stop_tags)


def region_tags() -> Column:
    province = F.concat(F.lit("ZP"), F.coalesce(F.col("provincename"), F.lit("")))
    city = F.concat(F.lit("ZP"), F.coalesce(F.col("cityname"), F.lit("")))
    return F.when(province == city, F.array(province)).otherwise(F.array(province, city))


def business_area_tags(in_box: Column, business: Column) -> Column:
    tag = F.concat(F.lit("SN"), F.coalesce(business, F.lit("null")))
    return F.when(in_box, F.array(tag)).otherwise(F.array().cast("array<string>"))
