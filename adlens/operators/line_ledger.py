"""A ledger of raw log lines: which (file_name, line_no) were taken, one bit for each line.

Rows hold the bits of 32,768 neighbouring lines of a file. Adding lines that are there
already changes nothing, so a ledger may be updated again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = ["file_name", "block"]


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_name STRING, block BIGINT, taken BINARY")


def with_block(lines: DataFrame) -> DataFrame:
    """`lines` with the number of the ledger's block that each belongs to."""
    return lines.withColumn("block", F.bitmap_bucket_number("line_no"))


def taken_lines(lines: DataFrame) -> DataFrame:
    """(file_name, block, taken): the ledger of exactly these lines."""
    return with_block(lines).groupBy(*BLOCK).agg(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("taken"))


def merge_ledgers(ledger: DataFrame, other: DataFrame) -> DataFrame:
    """One ledger of the lines of both."""
    return ledger.unionByName(other).groupBy(*BLOCK).agg(F.bitmap_or_agg("taken").alias("taken"))


def lines_not_taken(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of `lines` that are not in the ledger, copies included."""
    at = F.bitmap_bit_position("line_no")
    byte = F.conv(F.hex(F.substring(F.col("taken"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_taken = F.expr("shiftright(_byte, cast(bitmap_bit_position(line_no) % 8 AS INT)) & 1") == 1
    joined = with_block(lines).join(ledger, BLOCK, "left").withColumn("_byte", byte)
    return joined.where(F.col("taken").isNull() | ~is_taken).select(*lines.columns)
