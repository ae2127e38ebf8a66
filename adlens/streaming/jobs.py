"""Structured Streaming versions of the reports.

Inputs are read as append-only file streams. Each job is a stateful
streaming aggregation in update mode whose changed rows are written, per
micro-batch, by `foreachBatch` into `updates/batch_id=N`. A batch folder is
overwritten if the batch is replayed after a failure, and Spark's checkpoint
(offsets, commits and aggregation state under `checkpoint/`) makes every
replayed batch hold the same rows, so a restart neither loses nor double
counts anything. The current result is the latest row of each key. Every
`compact_every` batches the latest rows are also written as a snapshot,
`snapshots/upto=N`, so reading the result touches the newest snapshot and
the batches after it rather than every batch ever written.

For large keyed state (user profiles), run the session with the RocksDB
state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import measure_aggregates
from adlens.operators.dictionaries import fill_app_name, filter_has_app
from adlens.operators.profiles import user_tag_rows
from adlens.operators.reports import kpi_report
from adlens.plans.catalog import Catalog
from adlens.schema import LOG_SCHEMA
from adlens.session import output_dir
from adlens.sources import raw_log as L
from adlens.sources.tables import table_path

LOG_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as an append-only stream of its files.

    A table stored as a single file is watched through its folder, filtered
    to that file name.
    """
    # Files are read however old they are: by default Spark skips those a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, root: str, upto: int | None = None) -> int | None:
    """Batch number of the newest complete snapshot (at most `upto`), if any."""
    folder, fs = _hadoop_fs(spark, f"{root}/snapshots")
    if not fs.exists(folder):
        return None
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            n = int(name.removeprefix("upto="))
            if upto is None or n <= upto:
                found.append(n)
    return max(found) if found else None


def published_rows(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """What was published as of batch `upto` (default: all batches), with its `batch_id`:
    the newest snapshot and the update batches written after it."""
    snap = latest_snapshot(spark, root, upto)
    updates = spark.read.option("basePath", f"{root}/updates").parquet(f"{root}/updates")
    if snap is not None:
        updates = updates.where(F.col("batch_id") > snap)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    if snap is not None:
        snapshot = spark.read.parquet(f"{root}/snapshots/upto={snap}").withColumn("batch_id", F.lit(snap))
        updates = snapshot.unionByName(updates.withColumn("batch_id", F.col("batch_id").cast("int")))
    return updates


def current_rows(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest row of each key as of batch `upto`."""
    updates = published_rows(spark, root, upto)
    cols = [c for c in updates.columns if c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row")
    return updates.groupBy(*keys).agg(latest).select("_row.*")


def _batch_writer(root: str, current: Callable[[SparkSession, int], DataFrame], compact_every: int, on_batch=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            current(batch.sparkSession, batch_id).write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id}")
        if on_batch is not None:
            on_batch(batch, batch_id)
    return write


def run_stream(rows: DataFrame, root: str, write: Callable[[DataFrame, int], None], mode: str, available_now: bool = True):
    """Hand every micro-batch to `write`.

    With `available_now` the query processes everything present and stops;
    otherwise it keeps running and the handle is returned.
    """
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_update_stream(aggregated: DataFrame, root: str, keys: list[str], available_now: bool = True, compact_every: int = 50):
    """Run a streaming aggregation in update mode with per-batch update folders
    and a snapshot of the current rows every `compact_every` batches."""
    write = _batch_writer(root, lambda spark, upto: current_rows(spark, root, keys, upto), compact_every)
    return run_stream(aggregated, root, write, "update", available_now)


def streaming_region_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None, compact_every: int = 50,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The regional measures kept up to date over the event table read as a stream."""
    root = out_dir or output_dir(spark, "streaming_region_kpis")
    events = read_stream(spark, table_path(data_dir, "ad_events"), LOG_SCHEMA, max_files_per_trigger)
    aggregated = events.groupBy("provincename", "cityname").agg(*measure_aggregates("independent"))
    keys = ["provincename", "cityname"]
    run_update_stream(aggregated, root, keys, compact_every=compact_every)
    return current_rows(spark, root, keys)


def streaming_app_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None, compact_every: int = 50,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Request funnel per app name (legacy first-match rules) from raw lines read as a stream."""
    root = out_dir or output_dir(spark, "streaming_app_funnel")
    lines = read_stream(spark, table_path(data_dir, "log_lines"), LOG_LINES_SCHEMA, max_files_per_trigger)
    named = fill_app_name(filter_has_app(L.ingest_log_lines(lines)), Catalog(spark, data_dir).apps())
    # A stream keeps one running aggregation, so names are looked up before it.
    aggregated = kpi_report(named, ["appname"], "first_match", ["ysqq", "yxqq", "ggqq"])
    run_update_stream(aggregated, root, ["appname"], compact_every=compact_every)
    return current_rows(spark, root, ["appname"])


def streaming_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None, compact_every: int = 50,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """User tag profiles kept up to date over the event table read as a stream."""
    root = out_dir or output_dir(spark, "streaming_user_profiles")
    cat = Catalog(spark, data_dir)
    events = read_stream(spark, table_path(data_dir, "ad_events"), LOG_SCHEMA, max_files_per_trigger)
    rows = user_tag_rows(events, cat.apps(), cat.stop_words(), cat.areas())
    aggregated = rows.groupBy("user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))
    run_update_stream(aggregated, root, ["user_key", "tag"], compact_every=compact_every)
    return current_rows(spark, root, ["user_key", "tag"])


def hourly_totals(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Each hour's counts, added up over the batches up to `upto`."""
    return published_rows(spark, root, upto).groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("requests", "impressions", "clicks")], F.max("latest_event").alias("latest_event"))


def _closed_window_marker(root: str, lateness_hours: int):
    """After each batch, record the windows that are complete.

    A window counts as complete once its end is `lateness_hours` behind the
    latest event time seen so far. Rows that come later still are counted in the
    totals, but the window is not recorded again.
    """
    def mark(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = hourly_totals(spark, root, batch_id)
        now = totals.agg(F.max("latest_event")).first()[0]
        before = hourly_totals(spark, root, batch_id - 1).agg(F.max("latest_event")).first()[0] if batch_id > 0 else None
        lag = F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
        # Window starts are the text's hours; event times are the same text read as UTC.
        start = F.to_timestamp(F.concat(F.col("window_start").cast("string"), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")
        closing = totals.where(start + lag <= F.lit(now))
        if before is not None:
            closing = closing.where(start + lag > F.lit(before))
        (closing.select("window_start", "requests", "impressions", "clicks").write.mode("overwrite")
         .parquet(f"{root}/closed/batch_id={batch_id}"))
    return mark


def hourly_traffic_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, lateness_hours: int = 48,
                          compact_every: int = 50) -> DataFrame:
    """Hourly event-time windows of requests, impressions and clicks from raw
    lines read as a stream.

    Every batch publishes its own counts per hour, and reading adds them up, so
    no row is dropped however late it comes or in whatever order files arrive. A
    window is also written to `closed/` once it is `lateness_hours` old.
    """
    root = out_dir or output_dir(spark, "hourly_traffic_stream")
    lines = read_stream(spark, table_path(data_dir, "log_lines"), LOG_LINES_SCHEMA, max_files_per_trigger)
    # The text is read as UTC, so hour windows line up with the text's hours
    # whatever the session time zone; the reported start is the text's hour.
    events = L.ingest_log_lines(lines).select(
        F.try_to_timestamp(F.concat(F.col("requestdate"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")).alias("event_time"),
        F.substring("requestdate", 1, 13).alias("hour"),
        "requestmode").where(F.col("event_time").isNotNull())
    publish = _batch_writer(root, lambda session, upto: hourly_totals(session, root, upto), compact_every,
                            _closed_window_marker(root, lateness_hours))

    def count_hours(batch: DataFrame, batch_id: int) -> None:
        start = F.to_timestamp_ntz(F.concat(F.col("hour"), F.lit(":00:00"))).alias("window_start")
        publish(batch.groupBy(start).agg(
            F.count_if(F.col("requestmode") == 1).alias("requests"),
            F.count_if(F.col("requestmode") == 2).alias("impressions"),
            F.count_if(F.col("requestmode") == 3).alias("clicks"),
            F.max("event_time").alias("latest_event")), batch_id)

    run_stream(events, root, count_hours, "append")
    return hourly_totals(spark, root).drop("latest_event")
