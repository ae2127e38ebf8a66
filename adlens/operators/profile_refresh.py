"""User profiles kept up to date: newly delivered raw lines are folded in, each once.

The store holds the profiles in buckets of user keys and a ledger of the lines counted so
far. Both change in one version, so a failure leaves neither without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import profiles as PR
from adlens.operators.line_ledger import BLOCK, empty_ledger, lines_not_taken, merge_ledgers, taken_lines, with_block
from adlens.session import checkpointed
from adlens.sources import raw_log as L
from adlens.sources.bucketed import BucketStore

PROFILES, COUNTED = "profiles", "counted_lines"


def start_profiles(store: BucketStore, profiles: DataFrame) -> int:
    """The first version: given profiles, and no line counted."""
    return store.commit({PROFILES: (profiles, ["user_key"], None), COUNTED: (empty_ledger(store.spark), BLOCK, None)})


def fold_lines(store: BucketStore, lines: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame) -> DataFrame:
    """Add the events of lines that were not counted before, and return the newest profiles.

    Copies of a line count once, whether they come in one delivery or in several. Only
    buckets of users with new events are read and written; without new lines there is no new version.
    """
    ledger = store.read(COUNTED, buckets=store.buckets_of(with_block(lines.select("file_name", "line_no")), *BLOCK))
    events = L.ingest_log_lines(lines, carry=["file_name", "line_no"]).dropDuplicates(["file_name", "line_no"])
    added = checkpointed(PR.user_profiles(lines_not_taken(events, ledger), apps, stop_words, areas))
    delivered = checkpointed(taken_lines(lines_not_taken(lines.select("file_name", "line_no"), ledger)))
    if not delivered.isEmpty():
        users, blocks = store.buckets_of(added, "user_key"), store.buckets_of(delivered, *BLOCK)
        merged = (store.read(PROFILES, buckets=users).unionByName(added)
                  .groupBy("user_key", "tag").agg(F.sum("weight").alias("weight")))
        counted = merge_ledgers(store.read(COUNTED, buckets=blocks), delivered)
        store.commit({PROFILES: (merged, ["user_key"], users), COUNTED: (counted, BLOCK, blocks)})
    return store.read(PROFILES)
