"""Side dictionaries: the app dictionary and the stop-word set.

The app dictionary arrives as `appid:appname` lines. A line without a colon
is skipped, the ID is the text before the first colon and the name the text
between the first and second colon, untrimmed. When an ID repeats, the line
with the greatest position wins. Lookups are left joins on `appid`; the
dictionary is first reduced to one row per ID so a join never multiplies
events. Whether the join broadcasts is left to Spark's size-based planning,
which falls back to a shuffle join when the dictionary is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.identity import present
from adlens.schema import APP_NAME_UNCLEAR


def parse_app_dictionary(lines: DataFrame, position: str = "line_no", line_col: str = "line") -> DataFrame:
    """One (appid, appname) per app ID; the last line for an ID wins."""
    parts = F.split(F.col(line_col), ":", -1)
    return (lines.where(F.col(line_col).contains(":"))
            .select(F.get(parts, 0).alias("appid"), F.get(parts, 1).alias("appname"), F.col(position).alias("_pos"))
            .groupBy("appid")
            .agg(F.max_by("appname", "_pos").alias("appname")))


def stop_word_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stop words, exactly as written: untrimmed, case-sensitive."""
    return lines.select(F.col(line_col).alias("word")).distinct()


def upsert_dictionary(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Key-value upsert: every update replaces the row with its key, other
    rows stay. `updates` must hold one row per key.

    Both inputs are unioned and reduced per key in one aggregation, the
    update winning: a single shuffle by key, and no join.
    """
    cols = current.columns
    values = [c for c in cols if c != key]
    tagged = (current.select(*cols, F.lit(0).alias("_src"))
              .unionByName(updates.select(*cols, F.lit(1).alias("_src"))))
    latest = F.max_by(F.struct(*values), F.col("_src")).alias("_v")
    return tagged.groupBy(key).agg(latest).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def dictionary_changes(current: DataFrame, updates: DataFrame, key: str, value: str) -> DataFrame:
    """What an upsert of `updates`, one row per key, would change.

    One row per key that is missing (`added`) or holds another value, compared
    exactly (`changed`), with the old and the new value.
    """
    old = current.select(F.col(key).alias("_key"), F.col(value).alias("_old"), F.lit(True).alias("_known"))
    joined = updates.join(old, updates[key] == old["_key"], "left")
    changed = F.col("_known").isNull() | ~F.col(value).eqNullSafe(F.col("_old"))
    return joined.where(changed).select(
        key, F.when(F.col("_known"), "changed").otherwise("added").alias("change"),
        F.col("_old").alias(f"old_{value}"), F.col(value).alias(f"new_{value}"))


def with_dictionary_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Adds `_dict_name` and `_dict_hit` from a left join on the exact `appid`."""
    dictionary = apps.select(
        F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"), F.lit(True).alias("_dict_hit")
    )
    joined = log.join(dictionary, log["appid"] == dictionary["_dict_appid"], "left").drop("_dict_appid")
    return joined.withColumn("_dict_hit", F.coalesce(F.col("_dict_hit"), F.lit(False)))


def filled_app_name(default: str | None = APP_NAME_UNCLEAR) -> Column:
    """App name after a `with_dictionary_name` join: the event's own name when
    present, else the dictionary's (even ''), else `default`."""
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return (F.when(present(F.col("appname")), F.col("appname"))
            .when(F.col("_dict_hit"), F.col("_dict_name"))
            .otherwise(fallback))


def fill_app_name(log: DataFrame, apps: DataFrame, default: str | None = APP_NAME_UNCLEAR) -> DataFrame:
    """The log with empty app names filled from the dictionary, else `default`.

    An existing name always stays. With `default=None` a miss gives NULL,
    which is how stored events are enriched.
    """
    joined = with_dictionary_name(log, apps)
    return joined.withColumn("appname", filled_app_name(default)).drop("_dict_name", "_dict_hit")


def filter_has_app(log: DataFrame) -> DataFrame:
    """Events with a non-empty `appid` (NULL compares as unknown and is dropped);
    the plain comparison is pushed into the Parquet scan."""
    return log.where(F.col("appid") != F.lit(""))


def enrich_log(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Events with an app ID, names filled from the stored dictionary; a miss
    gives NULL. Column order is that of `log`."""
    return fill_app_name(filter_has_app(log), apps, default=None).select(*log.columns)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Token rows whose word is not exactly a stop word."""
    stops = stop_words.select(F.col("word").alias(word_col))
    return tokens.join(stops, word_col, "left_anti")


def missing_app_ids(log: DataFrame, apps: DataFrame) -> DataFrame:
    """App IDs used by events that the dictionary does not know, with event counts.

    Counts are reduced per app ID before the anti join, so only one row per
    ID is shuffled against the dictionary.
    """
    used = filter_has_app(log).groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    return used.join(apps.select("appid"), on="appid", how="left_anti")
