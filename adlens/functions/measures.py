"""The eleven ad-serving measures as aggregate expressions.

Two rule sets exist. `independent` tests each measure's own condition, which
is the real funnel. `first_match` reproduces the legacy per-row if/else
chains: the request chain stops at `processnode >= 1`, so valid and ad
requests are always 0; a winning qualified bid counts as a bid only; any
other win also counts as a bid; and a click also counts as an impression.

Counts are BIGINT and a group with no qualifying row shows 0. The two money
columns sum `winprice / 1000` and `adpayment / 1000` over winning rows, so a
NaN price propagates into its group's total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import BIDDING_CHANNEL_MIN

MEASURES = ["ysqq", "yxqq", "ggqq", "cyjjs", "jjcgs", "zss", "djs", "mjzss", "mjdjs", "xiaofei", "chengben"]
COUNT_MEASURES = MEASURES[:9]
MONEY_MEASURES = MEASURES[9:]
# Columns the measures read; everything else can be pruned from the scan.
MEASURE_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adplatformproviderid", "adorderid", "winprice", "adpayment",
]

RULES = ("independent", "first_match")


def _conditions():
    m, n = F.col("requestmode"), F.col("processnode")
    eff = F.col("iseffective") == 1
    bill = eff & (F.col("isbilling") == 1)
    bidding = F.col("adplatformproviderid") >= BIDDING_CHANNEL_MIN
    bid = bidding & bill & (F.col("isbid") == 1) & (F.col("adorderid") != 0)
    win = bidding & bill & (F.col("iswin") == 1)
    return m, n, eff, bill, bid, win


def measure_conditions(rules: str = "independent") -> dict[str, Column | None]:
    """Row condition of each count measure; None means the measure is always 0."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    m, n, eff, bill, bid, win = _conditions()
    if rules == "independent":
        return {
            "ysqq": (m == 1) & (n >= 1),
            "yxqq": (m == 1) & (n >= 2),
            "ggqq": (m == 1) & (n == 3),
            "cyjjs": bid,
            "jjcgs": win,
            "zss": (m == 2) & eff,
            "djs": (m == 3) & eff,
            "mjzss": (m == 2) & bill,
            "mjdjs": (m == 3) & bill,
        }
    return {
        "ysqq": (m == 1) & (n >= 1),
        "yxqq": None,
        "ggqq": None,
        "cyjjs": bid | win,
        "jjcgs": win & ~bid,
        "zss": m.isin(2, 3) & eff,
        "djs": (m == 3) & eff,
        "mjzss": m.isin(2, 3) & bill,
        "mjdjs": (m == 3) & bill,
    }


def win_condition() -> Column:
    return _conditions()[5]


def measure_aggregates(rules: str = "independent", measures: list[str] | None = None) -> list[Column]:
    """Aggregate expressions for the requested measures (all eleven by default)."""
    wanted = measures or MEASURES
    conds = measure_conditions(rules)
    win = win_condition()
    out = []
    for name in wanted:
        if name in conds:
            cond = conds[name]
            expr = F.lit(0).cast("bigint") if cond is None else F.count_if(F.coalesce(cond, F.lit(False)))
        elif name == "xiaofei":
            expr = F.sum(F.when(win, F.col("winprice") / 1000.0).otherwise(0.0))
        elif name == "chengben":
            expr = F.sum(F.when(win, F.col("adpayment") / 1000.0).otherwise(0.0))
        else:
            raise ValueError(f"unknown measure {name!r}")
        out.append(expr.alias(name))
    return out


def merged_measures(measures: list[str] | None = None) -> list[Column]:
    """The measures of a group from those of its parts."""
    return [F.sum(name).alias(name) for name in measures or MEASURES]
