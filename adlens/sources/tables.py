"""Readers for the stored tables and raw text inputs.

Tables are Parquet, one folder or file per table under a data directory.
Readers return lazy DataFrames; column pruning and filter pushdown reach the
Parquet scan because nothing here forces a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.dictionaries import parse_app_dictionary, stop_word_set
from adlens.schema import LOG_COLUMNS
from adlens.sources.raw_log import normalize_log_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table `name` stored under `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet_log(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The typed ad log at `path`, in the canonical layout; optionally
    registered as a temporary view for SQL."""
    df = spark.read.parquet(path)
    if df.columns != LOG_COLUMNS:
        df = normalize_log_schema(df)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as rows of (file_name, position, line).

    `position` orders lines within the input: by file, then by split, then
    by position inside the split. Text files are split at line boundaries,
    so this is file order without numbering lines through one task.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("position"),
        F.col("value").alias("line"),
    )


def scan_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text at `path` as (file_name, line) rows, for `ingest_log_lines`."""
    return read_text_lines(spark, path).select("file_name", "line")


def load_app_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """An `appid:appname` text file as one (appid, appname) per ID; the last
    line of an ID, in file order, wins."""
    return parse_app_dictionary(read_text_lines(spark, path), position="position")


def load_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A one-word-per-line text file as the set of exact words."""
    return stop_word_set(spark.read.text(path), line_col="value")
