"""User profiles: tags summed per device user key.

Tags are exploded to one row per (event, tag) and counted by
(user_key, tag). Spark combines counts on the map side, so a placeholder
device ID that owns a large share of all events sends one partial count per
(task, tag), never its events, and no list grows with a user's events.
Nested profiles are built from these counts, so their size is bounded by
the number of distinct tags of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.arrays import explode_rows
from adlens.functions.geo import in_box
from adlens.functions.identity import DEVICE_ID_INPUTS, device_ids, has_device_id, user_key
from adlens.operators.dictionaries import with_dictionary_name
from adlens.operators.geo import with_business_area
from adlens.operators.tagging import stop_tags

# Columns the tag families and the user key read.
TAG_INPUTS = [
    "adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid", "client",
    "networkmannername", "ispname", "keywords", "provincename", "cityname", "lat", "longitude",
]


def filter_has_device_id(log: DataFrame) -> DataFrame:
    """Events with at least one device identifier."""
    return log.where(has_device_id())


def with_device_ids(log: DataFrame) -> DataFrame:
    """Adds `device_ids`: the event's prefixed identifiers in priority order."""
    return log.withColumn("device_ids", device_ids())


def with_user_key(log: DataFrame) -> DataFrame:
    """Adds `user_key`: the event's highest-priority prefixed identifier."""
    return log.withColumn("user_key", user_key())


def identified_events(log: DataFrame) -> DataFrame:
    """Events with at least one device identifier, with their `user_key`."""
    return with_user_key(filter_has_device_id(log))


def user_tag_rows(log: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (identified event, distinct tag): `user_key`, `tag` and
    the `keep` columns."""
    needed = list(dict.fromkeys([*TAG_INPUTS, *DEVICE_ID_INPUTS, *keep]))
    events = identified_events(log.select(*needed)).select("user_key", *TAG_INPUTS, *keep)
    joined = with_business_area(with_dictionary_name(events, apps), areas)
    tags = F.array_distinct(F.concat(
        T.ad_slot_tags(),
        T.app_channel_tags(F.col("_dict_name"), F.col("_dict_hit")),
        T.device_tags(),
        T.keyword_tags(stop_tags(stop_words)),
        T.region_tags(),
        T.business_area_tags(in_box(F.col("lat"), F.col("longitude")), F.col("business")),
    ))
    return explode_rows(joined, tags, "tag", "user_key", *keep)


def user_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame,
                  nested: bool = False) -> DataFrame:
    """(user_key, tag, weight): how many of the user's events carry the tag;
    with `nested`, one row per user with a tag-to-weight map."""
    rows = user_tag_rows(log, apps, stop_words, areas)
    profiles = rows.groupBy("user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))
    return nest_profiles(profiles) if nested else profiles


def without_keywords(profiles: DataFrame, log: DataFrame, words: DataFrame) -> DataFrame:
    """`profiles` of the events of `log` without the keyword tags of `words` (column `word`).

    There may be far more words than events carry, so they are first reduced to those that occur.
    No user disappears, as every event has other tags too.
    """
    carried = explode_rows(log, T.keyword_candidates(), "word").distinct().join(words, "word", "left_semi")
    return profiles.join(carried.select(F.concat(F.lit("K"), "word").alias("tag")), "tag", "left_anti").select(*profiles.columns)


def nest_profiles(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """One row per user holding a tag-to-weight map, tags in sorted order."""
    entries = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    return profiles.groupBy(key).agg(F.map_from_entries(entries).alias("tags"))


def profile_lines(nested: DataFrame, key: str = "user_key") -> F.Column:
    """Text line of a nested profile: the key, a tab, then the tag-to-weight
    map as a JSON object (tags may hold commas and colons, so JSON keeps the
    line unambiguous)."""
    return F.concat(F.col(key), F.lit("\t"), F.to_json(F.col("tags")))


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per tag: distinct users carrying it and the identified events carrying it.

    Profiles hold one row per (user, tag), so users is a plain count and
    events the sum of weights.
    """
    return profiles.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("bigint").alias("events"))


def unified_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles re-keyed by identity component: weights summed over the user
    keys of each component."""
    keyed = profiles.join(components.withColumnRenamed("identifier", "user_key"), "user_key", "left")
    keyed = keyed.withColumn("component", F.coalesce("component", "user_key"))
    return keyed.groupBy("component", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
