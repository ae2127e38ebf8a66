"""Compare the members of hash buckets with each other, however large a bucket is.

Table rows and probe rows meet by bucket. A bucket with many table rows is
dealt into a square of blocks: each table row goes to one line of the square,
each probe to one column, so every pair meets once and no task holds a bucket
whole. Within a task the buckets lie one
after the other, and all of them are compared together, column by column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored

# Table rows of one block of a bucket.
BLOCK_ROWS = 1024
# Rows of one block that are compared at a time.
PART_ROWS = 1 << 18
# Pairs that are held before they are handed on.
PAIRS_HELD = 1 << 20

Pairs = tuple[dict[str, np.ndarray], dict[str, np.ndarray]]


def column(values: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column as numpy; binary values become the rows of a matrix of bytes, padded with zeros."""
    array = values.combine_chunks()
    if pa.types.is_binary(array.type):
        raw = array.to_pylist()
        width = max(map(len, raw))
        return np.frombuffer(b"".join([r.ljust(width, b"\0") for r in raw]), dtype=np.uint8).reshape(len(raw), width)
    return array.to_numpy(zero_copy_only=False)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of a partition, cut where a new block begins.

    A block with very many probes comes in several parts, each with all table
    rows of the block.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "block")]
        other = np.flatnonzero((keys[0] != keys[0][-1]) | (keys[1] != keys[1][-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if held and (cut or any(held[-1].column(c)[-1].as_py() != k[0] for c, k in zip(("bucket", "block"), keys))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        if sum(b.num_rows for b in held) > PART_ROWS:
            part = pa.Table.from_batches(held)
            yield part
            held = part.filter(pc.invert(part.column("probe"))).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(table: pa.Table, compare: Callable[[dict, dict], np.ndarray]) -> Iterator[Pairs]:
    """The (probe, table row) pairs of each block for which `compare` holds.

    Table rows lead each block. The probes of all blocks are held against the
    first table row of their block, then the second, and so on.
    """
    data = {name: column(table.column(name)) for name in table.column_names}
    n = table.num_rows
    new = np.ones(n, dtype=bool)
    new[1:] = (data["bucket"][1:] != data["bucket"][:-1]) | (data["block"][1:] != data["block"][:-1])
    starts = np.flatnonzero(new)
    entries = np.add.reduceat(~data["probe"], starts, dtype=np.int64)
    block = np.cumsum(new) - 1
    probes = np.flatnonzero(data["probe"])
    probes = probes[np.argsort(-entries[block[probes]], kind="stable")]
    counts, first = entries[block[probes]], starts[block[probes]]
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for step in range(int(counts.max(initial=0))):
        m = int(np.searchsorted(-counts, -step, side="left"))  # probes whose block has more than `step` table rows
        for at in range(0, m, 1 << 16):
            a, b = probes[at:min(m, at + (1 << 16))], first[at:min(m, at + (1 << 16))] + step
            ok = compare({k: v[a] for k, v in data.items()}, {k: v[b] for k, v in data.items()})
            if ok.any():
                held.append((a[ok], b[ok]))
                size += int(ok.sum())
        if size >= PAIRS_HELD:
            yield _taken(data, held)
            held, size = [], 0
    if held:
        yield _taken(data, held)


def _taken(data: dict[str, np.ndarray], held: list[tuple[np.ndarray, np.ndarray]]) -> Pairs:
    a, b = (np.concatenate(x) for x in zip(*held))
    return {k: v[a] for k, v in data.items()}, {k: v[b] for k, v in data.items()}


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links a-b that is not the smallest of its group, with that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        m = np.minimum(low[x], low[y])
        np.minimum.at(low, low[x], m)
        np.minimum.at(low, low[y], m)
        low = low[low]
        if np.array_equal(low, before):
            break
    linked = low != np.arange(len(nodes))
    return nodes[linked], nodes[low[linked]]


def spanning_links(name: str) -> Callable[[Pairs], pa.RecordBatch]:
    """Hands on (src, dst) links that keep the column's paired values connected."""
    def links(pairs: Pairs) -> pa.RecordBatch:
        src, dst = spanning_forest(pairs[0][name], pairs[1][name])
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    return links


def matched_buckets(table: DataFrame, probes: DataFrame, compare: Callable[[dict, dict], np.ndarray],
                    result: Callable[[Pairs], pa.RecordBatch], schema: str) -> DataFrame:
    """Compare each probe with the table rows of its bucket and hand on what `result` makes of the pairs.

    Both sides have the same columns, among them `bucket` and `probe` (False in the table).
    """
    large = stored(table.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
                   .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "large-buckets")
    rows = table.unionByName(probes).join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    payload = [c for c in table.columns if c not in ("bucket", "probe")]
    own, all_of_them = F.pmod(F.xxhash64(*payload), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (rows.withColumn("own", own).withColumn("other", F.explode(all_of_them))
             .withColumn("block", F.when(F.col("probe"), F.col("other") * F.col("blocks") + F.col("own"))
                         .otherwise(F.col("own") * F.col("blocks") + F.col("other")))
             .select("bucket", "block", "probe", *payload))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_blocks(batches):
            for pairs in block_pairs(part, compare):
                yield result(pairs)

    return dealt.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "probe").mapInArrow(match, schema)
