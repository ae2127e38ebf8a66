"""Export jobs: city counts to JSON lines, per-province folders, fixed
buckets and a database table. Each returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.operators.dictionaries import enrich_log
from adlens.plans.catalog import Catalog
from adlens.session import checkpointed, run_dir
from adlens.sources import raw_log as L
from adlens.sources import sinks as K

# Session settings that name the database of `city_counts_jdbc_export`.
JDBC_URL_CONF = "spark.adlens.jdbc.url"
JDBC_TABLE_CONF = "spark.adlens.jdbc.table"
JDBC_USER_CONF = "spark.adlens.jdbc.user"
JDBC_PASSWORD_CONF = "spark.adlens.jdbc.password"
JDBC_DRIVER_CONF = "spark.adlens.jdbc.driver"


def _raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city (fields 24 and 25) of every raw line wide enough to be an event."""
    split = L.split_log_lines(Catalog(spark, data_dir).log_lines())
    return split.select(F.col("fields")[24].alias("provincename"), F.col("fields")[25].alias("cityname"))


def city_counts_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """City counts written as one JSON-lines file in report order
    (province, count descending, city); returns the file's lines."""
    out = out_dir or run_dir(spark, "city_counts_json")
    order = [F.asc_nulls_first("provincename"), F.desc("pccount"), F.asc_nulls_first("cityname")]
    K.export_json(R.city_counts(Catalog(spark, data_dir).events()), out, order)
    return spark.read.schema("provincename STRING, cityname STRING, pccount BIGINT").json(out)


def city_counts_by_province_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw-log city counts written with one folder per province; returns the
    rows read back with '' restored. Fails unless there are as many folders as provinces."""
    out = out_dir or run_dir(spark, "city_counts_by_province")
    counts = _raw_fields(spark, data_dir).groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)).alias("pccount"))
    counts = checkpointed(counts)
    provinces = counts.agg(F.count_distinct("provincename")).first()[0]
    K.export_by_province(counts, out)
    written = K.read_by_province(spark, out)
    folders = {path.rsplit("/", 1)[0] for path in written.inputFiles()}
    if len(folders) != provinces:
        raise RuntimeError(f"{provinces} provinces were counted, but {len(folders)} folders written to {out}")
    return written.select("provincename", "cityname", "pccount")


def enriched_events_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events with an app ID, names filled from the stored dictionary, written as
    comma-separated text in column order; returns the lines read back.

    NULL is written as an empty field.
    """
    cat = Catalog(spark, data_dir)
    out = out_dir or run_dir(spark, "enriched-events")
    events = enrich_log(L.ingest_log_lines(cat.log_lines(), all_columns=True), cat.stored_apps())
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in events.columns]
    K.export_text(events, out, F.concat_ws(",", *fields))
    return spark.read.text(out).withColumnRenamed("value", "line")


def province_city_lists_bucket_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw-log city lists per province, written into 30 fixed bucket folders."""
    out = out_dir or run_dir(spark, "province_buckets")
    counts = _raw_fields(spark, data_dir).groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)).alias("pccount"))
    lists = R.city_lists(counts)
    written = K.export_province_buckets(lists, Catalog(spark, data_dir).province_buckets(), out)
    return written.select("provincename", F.col("bucket").cast("int"), "cities")


def city_counts_jdbc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """City counts (`pcsum`) overwriting a database table named by the
    session settings `spark.adlens.jdbc.*`; returns the table read back."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    table = spark.conf.get(JDBC_TABLE_CONF, None)
    if not url or not table:
        raise ValueError(f"set {JDBC_URL_CONF} and {JDBC_TABLE_CONF} to export to a database")
    props = {}
    for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF), ("driver", JDBC_DRIVER_CONF)):
        value = spark.conf.get(conf, None)
        if value:
            props[key] = value
    counts = R.city_counts(Catalog(spark, data_dir).events(), count_col="pcsum")
    K.export_jdbc(counts, url, table, props)
    return K.read_jdbc(spark, url, table, props)
