"""A typed event store fed by a stream of raw lines, each line stored exactly once.

Every micro-batch leaves out the lines that the store's ledger holds already, writes
events by day and too short lines apart, and then publishes both together with the
updated ledger as one version. A batch that is replayed after a failure finds either
nothing of itself or all of itself, and copies are recognised however far apart they
arrive: there is no time limit and no state in memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.line_ledger import BLOCK, empty_ledger, lines_not_taken, merge_ledgers, taken_lines, with_block
from adlens.session import output_dir
from adlens.sources import raw_log as L
from adlens.sources.bucketed import BucketStore
from adlens.sources.tables import table_path
from adlens.streaming.jobs import LOG_LINES_SCHEMA, read_stream, run_stream

EVENTS, REJECTED, STORED_LINES = "events", "rejected", "stored_lines"


def store_lines(store: BucketStore, lines: DataFrame) -> None:
    """Add the lines that are not in the store: events by day, short lines with their width."""
    if not store.versions():
        loads = {EVENTS: store.write_load(EVENTS, _events(lines.limit(0)), "day"),
                 REJECTED: store.write_load(REJECTED, L.rejected_log_lines(lines.limit(0)))}
        store.commit({STORED_LINES: (empty_ledger(store.spark), BLOCK, None)}, loads)
    ledger = store.read(STORED_LINES, buckets=store.buckets_of(with_block(lines.select("file_name", "line_no")), *BLOCK))
    fresh = lines_not_taken(lines, ledger).dropDuplicates(["file_name", "line_no"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        taken = taken_lines(fresh)
        touched = store.buckets_of(taken, *BLOCK)
        if touched:
            loads = {EVENTS: store.write_load(EVENTS, _events(fresh).hint("rebalance", "day"), "day"),
                     REJECTED: store.write_load(REJECTED, L.rejected_log_lines(fresh))}
            counted = merge_ledgers(store.read(STORED_LINES, buckets=touched), taken)
            store.commit({STORED_LINES: (counted, BLOCK, touched)}, loads)
    finally:
        fresh.unpersist()


def _events(lines: DataFrame) -> DataFrame:
    """The typed events with their line's place and the day of their request, as text."""
    events = L.ingest_log_lines(lines, carry=["file_name", "line_no"], all_columns=True)
    return events.withColumn("day", F.substring("requestdate", 1, 10))


def stored_events(store: BucketStore) -> DataFrame:
    """All events of the store; filters on `day` read only the folders of those days."""
    return store.read_loads(EVENTS, partitioned_by="day")


def streaming_event_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving raw lines into the event store until none is left, and read it back.

    A later run with the same `out_dir` goes on where the last one stopped.
    """
    root = out_dir or output_dir(spark, "event_store")
    store = BucketStore(spark, f"{root}/store")
    lines = read_stream(spark, table_path(data_dir, "log_lines"), LOG_LINES_SCHEMA, max_files_per_trigger)
    run_stream(lines, root, lambda batch, _: store_lines(store, batch), "append")
    return stored_events(store).select("file_name", "line_no", "day", "sessionid")
