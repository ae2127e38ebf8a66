"""Tagging jobs: one tag family, or all of them, per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identity import device_ids, has_device_id, user_key
from adlens.operators import tagging as TG
from adlens.operators.keywords import heavy_keyword_tags, keyword_tag_counts
from adlens.operators.keywords import keyword_token_counts as count_tokens
from adlens.operators.reports import top_per_group
from adlens.plans.catalog import Catalog


def _events(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return Catalog(spark, data_dir).events().select("sessionid", *cols)


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return TG.tag_ad_slot(_events(spark, data_dir, "adspacetype", "adspacetypename")).select("sessionid", "tags")


def app_channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir, "appid", "appname", "adplatformproviderid")
    return TG.tag_app_channel(events, Catalog(spark, data_dir).apps()).select("sessionid", "tags")


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir, "client", "networkmannername", "ispname")
    return TG.tag_device(events).select("sessionid", "tags")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir, "keywords")
    return TG.tag_keywords(events, Catalog(spark, data_dir).stop_words()).select("sessionid", "tags")


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return TG.tag_region(_events(spark, data_dir, "provincename", "cityname")).select("sessionid", "tags")


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir, "lat", "longitude")
    return TG.tag_business_area(events, Catalog(spark, data_dir).areas()).select("sessionid", "tags")


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag family of each event, as one sorted set."""
    cat = Catalog(spark, data_dir)
    return TG.event_tags(cat.events(), cat.apps(), cat.stop_words(), cat.areas()).select("sessionid", "tags")


def event_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    events = Catalog(spark, data_dir).events()
    return events.where(has_device_id()).select("sessionid", device_ids().alias("device_ids"))


def event_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    events = Catalog(spark, data_dir).events()
    return events.where(has_device_id()).select("sessionid", user_key().alias("user_key"))


def keyword_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword token after stop-word removal: occurrences and events."""
    cat = Catalog(spark, data_dir)
    return count_tokens(cat.events().select("keywords"), cat.stop_words())


def top_keywords_by_province(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    cat = Catalog(spark, data_dir)
    counts = keyword_tag_counts(cat.events().select("provincename", "keywords"), cat.stop_words(), ["provincename"])
    ranked = top_per_group(counts, ["provincename"], [F.desc("events"), F.asc("tag")], k)
    return ranked.select("provincename", "rank", "tag", "events")


def approx_top_keywords(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return heavy_keyword_tags(cat.events().select("keywords"), cat.stop_words(), min_share)
