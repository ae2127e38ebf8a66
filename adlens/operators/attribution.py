"""Which impression led to each click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identity import DEVICE_ID_INPUTS
from adlens.operators.profiles import with_user_key
from adlens.operators.running import in_ranges, running_totals


def attribute_clicks(log: DataFrame) -> DataFrame:
    """Each effective click with the user's latest earlier impression of the same advertiser.

    Impressions and clicks are put in one order of time, and the greatest (time, session) of the
    impressions so far is carried along: an as-of join that shuffles each row once and splits
    a user with very many events. Times are compared as text; of equal times the greatest session
    counts. Clicks without user or time, or without an earlier impression, have none.
    """
    rows = with_user_key(log.select("sessionid", "advertisersid", "requestdate", "requestmode", "iseffective", *DEVICE_ID_INPUTS)
                         .where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)))
    rows = rows.select("sessionid", "user_key", "advertisersid", "requestdate", (F.col("requestmode") == 3).alias("is_click"))
    traced = F.col("user_key").isNotNull() & F.col("requestdate").isNotNull()
    group, order = ["user_key", "advertisersid"], [F.col("requestdate"), F.col("is_click"), F.col("sessionid")]
    shown = F.when(~F.col("is_click"), F.struct(F.col("requestdate").alias("date"), F.col("sessionid").alias("session")))
    seen = running_totals(in_ranges(rows.where(traced), group, order), group, order, {"shown": shown}, F.max, F.greatest)
    clicks = ["sessionid", "user_key", "advertisersid", "requestdate"]
    none = F.lit(None).cast("string")
    credited = seen.where("is_click").select(*clicks, F.col("shown.session").alias("impression_sessionid"),
                                             F.col("shown.date").alias("impression_date"))
    untraced = rows.where(F.col("is_click") & ~traced).select(
        *clicks, none.alias("impression_sessionid"), none.alias("impression_date"))
    return credited.unionByName(untraced)
