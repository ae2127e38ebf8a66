"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column, name: str, *keep) -> DataFrame:
    """One row per element of `array`, with the `keep` columns.

    Uses `explode_outer` and drops the NULL it yields for an empty array.
    A plain `explode` makes Spark add a `size(array) > 0` filter below the
    generator and push it down, evaluating a computed array twice.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())
