"""Writers: Parquet, JSON lines, text, partitioned folders, JDBC and
versioned dictionary tables.

Writers that promise a single file (`export_json`) are meant for aggregated
reports, whose size is bounded by their groups, never for event-level data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def write_parquet_log(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Typed events as unpartitioned Parquet; by default fails if `path` exists."""
    log.write.mode(mode).parquet(path)


def export_json(report: DataFrame, path: str, order_by: list[Column]) -> None:
    """Replace `path` with one JSON-lines file holding `report` in order."""
    (report.repartition(1).sortWithinPartitions(*order_by)
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def export_text(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """One text line per row of `df`, built by the `line` expression."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def export_by_province(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """City counts with one folder per province present in the data.

    Rows are shuffled by province first so each folder is written by one
    task; Spark names the folder of a '' province after its default
    partition, and `read_by_province` restores ''.
    """
    (counts.repartition("provincename").write.mode(mode)
     .partitionBy("provincename").parquet(path))


def read_by_province(spark: SparkSession, path: str,
                     schema: str = "cityname STRING, pccount BIGINT, provincename STRING") -> DataFrame:
    """Read `export_by_province` output back, with '' restored for the
    default partition folder. The schema is given so that folder names are
    read as text, never inferred as numbers."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.withColumn("provincename", F.coalesce(F.col("provincename"), F.lit("")))


def export_province_buckets(lists: DataFrame, buckets: DataFrame, path: str,
                            n_buckets: int = 30, mode: str = "overwrite") -> DataFrame:
    """Assign provinces to fixed buckets and write one folder per bucket.

    A province missing from `buckets` goes to the last bucket. `buckets` is a
    fixed table of named provinces, so it is broadcast. Every bucket gets a
    folder, an empty one when no province falls in it. Returns the written
    rows as a DataFrame over the output.
    """
    other = n_buckets - 1
    assigned = (lists.join(F.broadcast(buckets.select("provincename", "bucket")), "provincename", "left")
                .withColumn("bucket", F.coalesce(F.col("bucket"), F.lit(other)).cast("int")))
    (assigned.repartition(n_buckets, "bucket").write.mode(mode)
     .partitionBy("bucket").parquet(path))
    spark = lists.sparkSession
    _ensure_bucket_folders(spark, path, n_buckets)
    return spark.read.option("basePath", path).parquet(path)


def _ensure_bucket_folders(spark: SparkSession, path: str, n_buckets: int) -> None:
    """Create the folder of every bucket that received no rows."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(hconf)
    for b in range(n_buckets):
        folder = jvm.org.apache.hadoop.fs.Path(root, f"bucket={b}")
        if not fs.exists(folder):
            fs.mkdirs(folder)


def export_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Overwrite a database table with `report`.

    The connection URL, table and credentials come from the caller's
    configuration, never from code.
    """
    report.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def new_version_path(table_root: str) -> str:
    """Folder for a new version of a table: sortable by time, never reused."""
    return f"{table_root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_new_version(df: DataFrame, table_root: str) -> str:
    """Write `df` as a new version under `table_root`; older versions stay
    readable. Returns the version's path."""
    path = new_version_path(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version under `table_root`, if any."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(hconf)
    if not fs.exists(root):
        return None
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return f"{table_root.rstrip('/')}/{max(names)}" if names else None


def newest_version(spark: SparkSession, table_root: str, otherwise: DataFrame) -> DataFrame:
    """The newest version under `table_root`, or `otherwise` before the first one."""
    path = latest_version(spark, table_root)
    return spark.read.parquet(path) if path else otherwise
