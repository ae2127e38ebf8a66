"""Device identifiers: which events are identified, and by which key.

An identifier is present when it is neither NULL nor ''. Present identifiers
become `PREFIX:` plus the upper-cased value (not trimmed), in the priority
order of `DEVICE_ID_PREFIXES`. The user key of an event is the first of them.
Identifiers are never linked across events here; see
`adlens.operators.identity_graph` for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import DEVICE_ID_PREFIXES


def present(c: Column) -> Column:
    """True when a text column holds a value: neither NULL nor ''."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def _prefixed(column: str, prefix: str) -> Column:
    c = F.col(column)
    return F.when(present(c), F.concat(F.lit(prefix), F.upper(c)))


def has_device_id(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """Filter condition: the event carries at least one identifier.

    An OR of plain `c != ''` comparisons, which Spark pushes into the Parquet
    scan. A NULL identifier makes its comparison NULL, which a filter treats
    as false, so NULL counts as absent; the result is meant for `where`.
    """
    return reduce(lambda a, b: a | b, [F.col(c) != F.lit("") for c, _ in prefixes])


def device_ids(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """All present identifiers of the event, prefixed, in priority order."""
    return F.filter(F.array(*[_prefixed(c, p) for c, p in prefixes]), lambda x: x.isNotNull())


def user_key(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """The event's highest-priority present identifier, prefixed; NULL if none.

    The first present (prefix, value) pair is chosen, then prefixed and
    upper-cased once, which keeps the generated code small.
    """
    first = F.coalesce(*[F.when(F.col(c) != F.lit(""), F.struct(F.lit(p).alias("p"), F.col(c).alias("v")))
                         for c, p in prefixes])
    return F.concat(first["p"], F.upper(first["v"]))


DEVICE_ID_INPUTS = [c for c, _ in DEVICE_ID_PREFIXES]
