"""Keyword statistics over the event log.

Keywords are counted per row before anything is shuffled: a row's tokens
are sorted and run-length encoded with array functions, so a row with many
repeats of one word emits one (token, occurrences) pair, and the global
count is one map-side-combined aggregation by token. Stop words are removed
from the counts, so only one row per token meets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.arrays import explode_rows
from adlens.operators.dictionaries import remove_stop_words


def with_token_runs(log: DataFrame, out: str = "runs") -> DataFrame:
    """Adds `out`, ARRAY<STRUCT<token, occ>>: each distinct keyword piece of
    the row with its number of occurrences in the row.

    The sorted pieces and the run starts are computed in their own
    projections, so the lambdas index into materialised arrays and the whole
    encoding is O(n log n) per row.
    """
    staged = log.withColumn("_s", F.sort_array(T.keyword_pieces())).withColumn("_n", F.size("_s"))
    s, n = F.col("_s"), F.col("_n")
    staged = staged.withColumn("_starts", F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, F.greatest(i - 1, F.lit(1))))))
    starts = F.col("_starts")
    runs = F.transform(starts, lambda st, j: F.struct(
        F.try_element_at(s, st).alias("token"),
        (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - st).cast("bigint").alias("occ")))
    empty = F.array().cast("array<struct<token:string,occ:bigint>>")
    return staged.withColumn(out, F.when(n > 0, runs).otherwise(empty)).drop("_s", "_n", "_starts")


def keyword_token_counts(log: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """(token, occurrences, events) for every keyword piece that is not a stop word."""
    runs = explode_rows(with_token_runs(log.select("keywords")), F.col("runs"), "r").select("r.token", "r.occ")
    counts = runs.groupBy("token").agg(F.sum("occ").alias("occurrences"), F.count(F.lit(1)).alias("events"))
    return counts if stop_words is None else remove_stop_words(counts, stop_words, "token")


def keyword_tag_counts(log: DataFrame, stop_words: DataFrame | None, by: list[str] = ()) -> DataFrame:
    """Rows carrying each keyword tag, per group of `by`."""
    counts = (explode_rows(log, T.keyword_candidates(), "word", *by)
              .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("events")))
    kept = counts if stop_words is None else remove_stop_words(counts, stop_words)
    return kept.select(*by, F.concat(F.lit("K"), F.col("word")).alias("tag"), "events")


def heavy_keyword_tags(log: DataFrame, stop_words: DataFrame | None, min_share: float = 0.01) -> DataFrame:
    """Keyword tags carried by at least `min_share` of all rows, with counts.

    Counts are exact: the grouped count is combined per task before the
    shuffle, so memory is bounded by the tag vocabulary, and the total row
    count is a scalar subquery evaluated once.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    counts = keyword_tag_counts(log, stop_words)
    return (counts.where(F.col("events") >= F.lit(min_share) * total)
            .select("tag", F.col("events").cast("double").alias("events_est")))
