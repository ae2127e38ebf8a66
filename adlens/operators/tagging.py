"""Per-event tags, one array column per tag family or all families together.

Dictionary lookups are joins: the app dictionary on `appid`, the area
dictionary on the event's geohash cell. The stop-word set is a small fixed
table, read as one array by a subquery that runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.geo import in_box
from adlens.operators.dictionaries import with_dictionary_name
from adlens.operators.geo import with_business_area


def stop_tags(stop_words: DataFrame | None) -> Column | None:
    """The keyword tags of all stop words, as one array."""
    if stop_words is None:
        return None
    return stop_words.agg(F.collect_set(F.concat(F.lit("K"), F.col("word")))).scalar()


def tag_ad_slot(log: DataFrame) -> DataFrame:
    return log.withColumn("tags", T.ad_slot_tags())


def tag_device(log: DataFrame) -> DataFrame:
    return log.withColumn("tags", T.device_tags())


def tag_region(log: DataFrame) -> DataFrame:
    return log.withColumn("tags", T.region_tags())


def tag_app_channel(log: DataFrame, apps: DataFrame) -> DataFrame:
    joined = with_dictionary_name(log, apps)
    return joined.withColumn("tags", T.app_channel_tags(F.col("_dict_name"), F.col("_dict_hit"))).drop(
        "_dict_name", "_dict_hit")


def tag_business_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    joined = with_business_area(log, areas)
    tags = T.business_area_tags(in_box(F.col("lat"), F.col("longitude")), F.col("business"))
    return joined.withColumn("tags", tags).drop("geohash", "business")


def tag_keywords(log: DataFrame, stop_words: DataFrame | None, out: str = "tags") -> DataFrame:
    return log.withColumn(out, F.sort_array(T.keyword_tags(stop_tags(stop_words))))


def event_tags(log: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame,
               extra: tuple[Column, ...] = ()) -> DataFrame:
    """Adds `tags`: the sorted set union of every tag family for each event.

    `extra` takes further ARRAY<STRING> expressions of the caller's own.
    """
    joined = with_business_area(with_dictionary_name(log, apps), areas)
    families = [
        T.ad_slot_tags(),
        T.app_channel_tags(F.col("_dict_name"), F.col("_dict_hit")),
        T.device_tags(),
        T.keyword_tags(stop_tags(stop_words)),
        T.region_tags(),
        T.business_area_tags(in_box(F.col("lat"), F.col("longitude")), F.col("business")),
        *extra,
    ]
    tags = F.sort_array(F.array_distinct(F.concat(*families)))
    return joined.withColumn("tags", tags).drop("_dict_name", "_dict_hit", "geohash", "business")
