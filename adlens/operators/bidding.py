"""How likely a bid is to win at each price, never less likely at a higher one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import measure_conditions
from adlens.operators.running import RANGE, in_ranges, running_totals

CHANNEL, PRICE = "adplatformproviderid", "bidprice"
# Neighbouring ranges of prices whose pools are merged by one task.
MERGED_RANGES = 64


def bids_by_price(log: DataFrame) -> DataFrame:
    """(channel, price, bids, wins) of all bids with a price; -0.0 counts as 0.0."""
    bids = log.where(measure_conditions()["cyjjs"] & F.col(PRICE).isNotNull() & ~F.isnan(PRICE))
    price = F.when(F.col(PRICE) == 0, 0.0).otherwise(F.col(PRICE)).alias(PRICE)
    return bids.groupBy(CHANNEL, price).agg(F.count(F.lit(1)).alias("bids"), F.count_if(F.col("iswin") == 1).alias("wins"))


def win_probability(log: DataFrame) -> DataFrame:
    """(channel, price, bids, wins, win_probability): the rising series with the least squared error.

    Prices are dealt by ranges, so a channel with most of the bids is split. Each range is
    pooled by itself, then neighbouring ranges together, until one task sees all pools of a channel:
    they are few, as N bids have fewer than 3 N^(2/3) different shares that rise.
    """
    # Defined here so that it is sent along with the tasks.
    def pool_violators(rows: pd.DataFrame) -> pd.DataFrame:
        """Neighbouring prices of one channel pooled until the share of wins rises from pool to pool.

        A pool carries its lowest price. Pools of pools are those of the rows themselves, so parts may
        be pooled first. Shares are compared as whole numbers, without rounding.
        """
        pools: list[list] = []
        for price, bids, wins in rows.sort_values(PRICE)[[PRICE, "bids", "wins"]].itertuples(index=False, name=None):
            while pools and pools[-1][2] * bids >= wins * pools[-1][1]:
                price, more, won = pools.pop()
                bids, wins = bids + more, wins + won
            pools.append([price, bids, wins])
        out = pd.DataFrame(pools, columns=[PRICE, "bids", "wins"])
        return out.assign(**{CHANNEL: rows[CHANNEL].iloc[0], RANGE: rows[RANGE].iloc[0]})

    n_ranges = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prices = in_ranges(bids_by_price(log), [CHANNEL], [F.col(PRICE)])
    pools, width = prices, 1
    schema = f"{PRICE} double, bids long, wins long, {CHANNEL} int, {RANGE} int"
    while True:
        pools = pools.groupBy(CHANNEL, F.floor(F.col(RANGE) / width).alias("_block")).applyInPandas(pool_violators, schema)
        if width >= n_ranges:
            break
        width *= MERGED_RANGES
    starts = pools.select(CHANNEL, PRICE, F.struct(F.col(PRICE).alias("start"), (F.col("wins") / F.col("bids")).alias("share")).alias("_started"))
    ranged = prices.join(starts, [CHANNEL, PRICE], "left")
    # The pool that started last holds the price.
    found = running_totals(ranged, [CHANNEL], [F.col(PRICE)], {"pool": F.col("_started")}, F.max, F.greatest)
    return found.select(CHANNEL, PRICE, "bids", "wins", F.col("pool.share").alias("win_probability"))
