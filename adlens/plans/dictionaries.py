"""Dictionary jobs: parse, upsert and use the app dictionary and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import dictionaries as D
from adlens.operators import reports as R
from adlens.plans.catalog import Catalog
from adlens.session import output_dir
from adlens.sources import raw_log as L
from adlens.sources.sinks import newest_version, write_new_version


def parse_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).apps()


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).stop_words()


def app_dictionary_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the raw dictionary file into the stored dictionary and write the
    result as a new version; the previous version stays readable.

    Loads into one `table_root` build on each other; the first starts from the
    data directory's own dictionary."""
    cat = Catalog(spark, data_dir)
    root = table_root or output_dir(spark, "app_names")
    current = newest_version(spark, root, cat.stored_apps()).select("appid", "appname")
    path = write_new_version(D.upsert_dictionary(current, cat.apps(), "appid"), root)
    return spark.read.parquet(path)


def fill_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's app name: its own, else the dictionary's, else 不明确."""
    cat = Catalog(spark, data_dir)
    events = cat.events().select("sessionid", "appid", "appname")
    return D.fill_app_name(events, cat.apps())


def missing_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return D.missing_app_ids(cat.events().select("appid"), cat.apps())


def _funnel(spark: SparkSession, data_dir: str, rules: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return R.app_request_funnel(L.ingest_log_lines(cat.log_lines()), cat.apps(), rules)


def app_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to request counts per app name under the legacy first-match rules."""
    return _funnel(spark, data_dir, "first_match")


def app_request_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to the real request funnel per app name."""
    return _funnel(spark, data_dir, "independent")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with an app ID, names filled from the stored dictionary (NULL on a miss)."""
    cat = Catalog(spark, data_dir)
    return D.enrich_log(L.ingest_log_lines(cat.log_lines()), cat.stored_apps())
