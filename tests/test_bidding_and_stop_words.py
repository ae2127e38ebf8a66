"""Win probabilities against a plain search, and profiles under a growing stop-word table."""

import random
from collections import defaultdict
from fractions import Fraction

import duckdb
import pytest

import brute
from adlens.operators.bidding import win_probability
from adlens.plans import reports
from conftest import data_folder

FOLDERS = ["sf0.01", "odd"]
BID_COLUMNS = ("adplatformproviderid int, bidprice double, iseffective int, isbilling int, isbid int, iswin int, adorderid int, "
               "requestmode int, processnode int")


def rising_shares(points):
    """The value at i is the greatest, over starts up to i, of the least share of wins from there to any end from i on."""
    out = []
    for i in range(len(points)):
        best = Fraction(0)
        for a in range(i + 1):
            bids, wins = (sum(p[k] for p in points[a:i]) for k in (1, 2))
            least = None
            for _, b, w in points[i:]:
                bids, wins = bids + b, wins + w
                least = min(Fraction(wins, bids), least) if least is not None else Fraction(wins, bids)
            best = max(best, least)
        out.append(float(best))
    return out


def expected(bids):
    """Rows by channel and price from (channel, price, won)."""
    counts = defaultdict(lambda: [0, 0])
    for channel, price, won in bids:
        counts[channel, price + 0.0][0] += 1
        counts[channel, price + 0.0][1] += won
    channels = defaultdict(list)
    for (channel, price), (n, w) in sorted(counts.items()):
        channels[channel].append((price, n, w))
    return {(c, p): (n, w, share) for c, points in channels.items() for (p, n, w), share in zip(points, rising_shares(points))}


def assert_same(rows, want):
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, (bids, wins, share) in want.items():
        assert got[key][:2] == (bids, wins) and got[key][2] == pytest.approx(share, abs=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_win_probability_rises_with_the_price(spark, folder):
    data_dir = data_folder(folder)
    bids = [(e["adplatformproviderid"], e["bidprice"], e["iswin"] == 1) for e in brute.events(data_dir)
            if e["adplatformproviderid"] >= 100000 and e["iseffective"] == e["isbilling"] == e["isbid"] == 1 and e["adorderid"] != 0]
    assert_same(reports.win_probability_by_bid(spark, data_dir).collect(), expected(bids))


def test_one_channel_with_most_bids_and_odd_prices(spark):
    rng = random.Random(1)
    bids = [(100000 + (i % 20 == 0), rng.choice([-0.0, 0.0, float("inf"), *range(60)]), rng.random() < 0.4) for i in range(2000)]
    rows = [(c, float(p), 1, 1, 1, int(w), 5, 0, 0) for c, p, w in bids]
    rows += [(100000, float("nan"), 1, 1, 1, 1, 5, 0, 0), (100000, None, 1, 1, 1, 1, 5, 0, 0), (7, 1.0, 1, 1, 1, 1, 5, 0, 0)]
    log = spark.createDataFrame(rows, BID_COLUMNS)
    assert_same(win_probability(log).collect(), expected(bids))
    assert win_probability(log.limit(0)).collect() == []
