"""Audiences of tags as small sketches, to ask how they overlap without reading events again.

For each tag and day a theta sketch stands for the set of users with the tag. Sketches of
several days or tags can be united, intersected and subtracted, so any question about
two tags and any days is answered from them alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.profiles import user_tag_rows

# 2^16 hashes for each sketch at most: a standard error of 0.4 % of the users of either tag.
SKETCH_SIZE = 16


def daily_audiences(log: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame) -> DataFrame:
    """(tag, day, users): a sketch of the users with each tag on each day, NULL day included."""
    rows = user_tag_rows(log, apps, stop_words, areas, keep=("requestdate",))
    return rows.groupBy("tag", F.substring("requestdate", 1, 10).alias("day")).agg(
        F.theta_sketch_agg("user_key", SKETCH_SIZE).alias("users"))


def audiences(daily: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """(tag, users): each tag's sketch over a period, by default all days and rows without a day."""
    if first_day is not None:
        daily = daily.where(F.col("day") >= first_day)
    if last_day is not None:
        daily = daily.where(F.col("day") <= last_day)
    return daily.groupBy("tag").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))


def audience_overlap(tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimated users of `tag_a` or `tag_b`, of both, and of only one, for each of `pairs`.

    `tags` comes from `audiences`. A tag without users in the period has none.
    """
    nobody = tags.sparkSession.range(1).agg(F.theta_sketch_agg(F.lit(None).cast("string"), SKETCH_SIZE)).scalar()

    def users(side: str) -> DataFrame:
        return tags.select(F.col("tag").alias(f"tag_{side}"), F.col("users").alias(f"_{side}"))

    joined = pairs.join(users("a"), "tag_a", "left").join(users("b"), "tag_b", "left")
    a, b = F.coalesce("_a", nobody), F.coalesce("_b", nobody)

    def estimate(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double").alias(name)

    return joined.select("tag_a", "tag_b", estimate(F.theta_union(a, b, SKETCH_SIZE), "either_est"),
                         estimate(F.theta_intersection(a, b), "both_est"), estimate(F.theta_difference(a, b), "only_a_est"),
                         estimate(F.theta_difference(b, a), "only_b_est"))
