"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import run_dir

# Words are runs of anything but ASCII white space, which is also how
# `bytes.split()` separates them.
SPACES = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for other in SPACES:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


# Frees the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the session's shared folder and read back.

    The rows are computed once, a lost executor costs no recomputation, the
    shuffle files behind them are freed, and Spark knows the size of the stored
    table when it chooses how to join it.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
