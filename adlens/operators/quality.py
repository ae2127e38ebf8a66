"""Data-quality checks over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """A 128-bit fingerprint of the whole row as two independent 64-bit hashes.

    NULL positions are hashed as well (as a bit mask), so rows that differ
    only in where their NULLs are do not collide; NaN hashes equal to NaN.
    """
    cols = columns or df.columns
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(nulls, *[F.col(c) for c in cols])
    h2 = F.xxhash64(F.lit("salt"), nulls, *[F.col(c) for c in reversed(cols)])
    return F.struct(h1.alias("h1"), h2.alias("h2"))


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: `copies`, and `distinct_rows`,
    how many of those rows differ.

    Only (key, fingerprint) pairs are shuffled, never whole rows; two rows
    of one key are told apart by a 128-bit fingerprint.
    """
    versions = (df.select(F.col(key), row_fingerprint(df).alias("_fp"))
                .groupBy(key, "_fp").agg(F.count(F.lit(1)).alias("_n")))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("copies") > 1)
