"""Running totals within groups of any size, without one task per group.

Rows are dealt by ranges of group and order, so a large group is spread over several
tasks. Each range computes its own running totals; the totals of the same group in
earlier ranges, at most one row for each range, are then added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpointed, run_dir

RANGE = "_range"


def in_ranges(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """`rows` dealt by ranges of group and order, with the number of the range in `_range`."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(rows.repartitionByRange(n, *group, *order).withColumn(RANGE, F.spark_partition_id()))


def running_totals(ranged: DataFrame, group: list[str], order: list[Column], values: dict[str, Column],
                   total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """`ranged` with a running total of each of `values`, up to and with the row, by name.

    `total` aggregates values (such as `F.sum` or `F.max`) and `add` combines two totals.
    Group columns must not be NULL.
    """
    within = Window.partitionBy(RANGE, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    by_range = Window.partitionBy(*group).orderBy(RANGE)
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(RANGE, *group).agg(*[total(v).alias(n) for n, v in values.items()])
    before = sums.select(RANGE, *group, F.row_number().over(by_range).alias("_nth"),
                         *[total(F.col(n)).over(earlier).alias(f"_{n}") for n in values]).where("_nth > 1").drop("_nth")
    # Written out, so that its size is known to be small when it is joined.
    path = run_dir(ranged.sparkSession, "totals-before")
    before.write.parquet(path)
    before = ranged.sparkSession.read.schema(before.schema).parquet(path)
    local = ranged.withColumns({n: total(v).over(within) for n, v in values.items()})
    joined = local.join(before, [RANGE, *group], "left")
    return joined.withColumns({n: F.when(F.col(f"_{n}").isNull(), F.col(n)).when(F.col(n).isNull(), F.col(f"_{n}"))
                               .otherwise(add(F.col(n), F.col(f"_{n}"))) for n in values}).drop(*[f"_{n}" for n in values])
