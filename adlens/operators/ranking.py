"""Ordering helpers: distributed top-k and a gap-free global row number.

`top_k` lets Spark plan `TakeOrderedAndProject`, which keeps only k rows per
task before merging, so the whole input is never sorted. `with_row_number`
numbers every row of an ordered result without a single-partition window:
rows are range-partitioned on the order, numbered inside each partition,
and shifted by the row counts of the partitions before them. The only
data that crosses to one place is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpointed


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of `df` under `order`, numbered 1..k in `rank_col`."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *df.columns)


def with_row_number(df: DataFrame, order: list[Column], rank_col: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """All rows of `df` with their 1-based position under `order`.

    `order` should be total (end with a unique key) for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: range boundaries are sampled, and a second run of the plan could draw others.
    ranged = checkpointed(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a size bound that does not grow with the data.
    numbered = local.join(F.broadcast(offsets), "_part")
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int").alias(rank_col)
    return numbered.select(rank, *df.columns)
