"""Ingestion jobs: raw log lines to typed events, with quarantine and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.plans.catalog import Catalog
from adlens.session import run_dir
from adlens.sources import raw_log as L
from adlens.sources.sinks import write_parquet_log


def split_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into their fields, keeping lines wide enough to be events."""
    return L.split_log_lines(Catalog(spark, data_dir).log_lines()).select("file_name", "line_no", "fields")


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to typed events: short lines dropped, bad numbers 0."""
    return L.ingest_log_lines(Catalog(spark, data_dir).log_lines(), all_columns=True)


def rejected_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw lines: typed events and quarantined short lines are written
    to separate folders; returns the quarantine as read back."""
    lines = Catalog(spark, data_dir).log_lines()
    out = out_dir or run_dir(spark, "ingest")
    write_parquet_log(L.ingest_log_lines(lines, all_columns=True), f"{out}/events")
    L.rejected_log_lines(lines).write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def strict_ingest_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw lines only if every number in them parses.

    Returns the refused lines with the field at fault. Short lines are among
    them, but do not stop the load; the typed events are then in `events`
    below the output folder.
    """
    lines = Catalog(spark, data_dir).log_lines()
    out = out_dir or run_dir(spark, "strict-ingest")
    L.refused_log_lines(lines).write.mode("errorifexists").parquet(f"{out}/refused")
    refused = spark.read.parquet(f"{out}/refused")
    if refused.where(F.col("column_name").isNotNull()).isEmpty():
        write_parquet_log(L.parse_log_strict(lines), f"{out}/events")
    return refused


def region_kpis_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed and reported as the regional measures, in one plan."""
    return R.region_kpis(L.ingest_log_lines(Catalog(spark, data_dir).log_lines()))


def redelivered_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines read more than once (re-delivered files), with their copy count."""
    return L.redelivered_lines(Catalog(spark, data_dir).log_lines())


def ingest_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ingest_quality_by_file(Catalog(spark, data_dir).log_lines())


def delivery_lateness_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: how late its lines were delivered, and how many by more than two days."""
    cat = Catalog(spark, data_dir)
    return L.delivery_lateness(cat.log_lines(), cat.table("log_deliveries"))
