"""A trie of conversations: which turns they share from the start, and what that saves.

A node is one sequence of turns with which at least one conversation starts. It is known
by a 128-bit key: the exclusive or, over its turns, of hashes of place, role and text, so
the keys of all prefixes are running totals.

Totals over subtrees are found by passing them forward in time. Nodes are sorted by depth,
deepest first, and each sends its totals to its parent through a priority queue, where they
wait until the parent's turn comes. The queue keeps what exceeds its memory in a scratch
file that is gone when the task ends. Subtrees with few conversations are dealt over tasks
(shards); what their roots send is added up and passed through the few nodes above them.
Nodes of a single conversation need no search, as nothing joins them.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored, words
from adlens.session import checkpointed

KEY = ["k1", "k2"]
TOTALS = ["children", "leaves", "saved"]
# Shards for each shuffle partition; a node with more conversations than a shard's share lies above the shards.
SHARDS_EACH = 16
QUEUE_ROWS = 500_000
ROWS_OUT = 10_000
EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def running_totals(ranged: DataFrame, group: str, order: list[Column], values: dict[str, Column],
                   total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """`ranged` with a running total of each of `values` within each group.

    Rows are dealt by ranges of group and order, numbered `_part`, so that a large group is
    split; its totals in earlier parts are added. Only groups that span parts have such totals,
    at most one for each part.
    """
    part = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part", group).agg(*[total(v).alias(n) for n, v in values.items()])
    before = sums.select("_part", group, F.row_number().over(Window.partitionBy(group).orderBy("_part")).alias("_nth"),
                         *[total(F.col(n)).over(earlier).alias(f"_{n}") for n in values]).where("_nth > 1").drop("_nth")
    local = ranged.withColumns({n: total(v).over(part) for n, v in values.items()})
    joined = local.join(stored(before, "totals-before"), ["_part", group], "left")
    return joined.withColumns({n: F.when(F.col(f"_{n}").isNull(), F.col(n)).otherwise(add(F.col(n), F.col(f"_{n}")))
                               for n in values}).drop(*[f"_{n}" for n in values])


def in_ranges(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """`rows` dealt by ranges of group and order, with the number of the range in `_part`."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(rows.repartitionByRange(n, group, *order).withColumn("_part", F.spark_partition_id()))


def numbered_turns(turns: DataFrame, order: list[Column], id_col: str = "conv_id", out: str = "place") -> DataFrame:
    """`turns` with the place of each in its conversation, from 1."""
    places = running_totals(in_ranges(turns, id_col, order), id_col, order, {out: F.lit(1)}, F.sum, lambda a, b: a + b)
    return places.drop("_part")


def turn_keys(turns: DataFrame) -> DataFrame:
    """(conv, depth, k1, k2, p1, p2, words): the node that each turn ends, and that node's parent."""
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("h1"), F.col("h2")]
    places = running_totals(in_ranges(turns, "conv", order), "conv", order, {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)
    hashes = {"k1": F.xxhash64("depth", "h1", "h2"), "k2": F.xxhash64("h2", "depth", "h1")}
    keys = running_totals(places, "conv", order, hashes, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    parents = [F.col(k).bitwiseXOR(hashes[k]).alias(p) for k, p in zip(KEY, ("p1", "p2"))]
    return keys.select("conv", "depth", *KEY, *parents, "words")


class MessageQueue:
    """A priority queue of tuples; beyond `limit` of them it sorts them into a scratch file."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.heap, self.runs, self.count = limit, [], [], itertools.count()

    def push(self, message: tuple) -> None:
        if len(self.heap) >= self.limit:
            self._spill()
        heapq.heappush(self.heap, message)

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        self.heap.sort()
        for at in range(0, len(self.heap), 1000):
            pickle.dump(self.heap[at:at + 1000], file)
        file.seek(0)
        self.heap = []
        self._next_of(self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    block = pickle.load(file)
                except EOFError:
                    return
                yield from block

    def _next_of(self, run: Iterator[tuple]) -> None:
        message = next(run, None)
        if message is not None:
            heapq.heappush(self.runs, (message, next(self.count), run))

    def first(self) -> tuple | None:
        return min([*self.heap[:1], *(run[0] for run in self.runs[:1])], default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            message, _, run = heapq.heappop(self.runs)
            self._next_of(run)
            return message
        return heapq.heappop(self.heap)


def forward_totals(rows: Iterator[tuple], queue_rows: int = QUEUE_ROWS) -> Iterator[tuple]:
    """Totals of nodes, and what the nodes send to parents that are not among them.

    `rows` are (depth, k1, k2, p1, p2, own, children, leaves, saved, is_node), deepest first, then by
    key; what a node got from elsewhere comes before it. Yields (is_node, depth, k1, k2, children, leaves, saved).
    """
    queue = MessageQueue(queue_rows)

    def received(at: tuple) -> tuple[int, int, int]:
        children = leaves = saved = 0
        while (message := queue.first()) is not None and message[:3] == at:
            _, _, _, c, n, s = queue.pop()
            children, leaves, saved = children + c, leaves + n, saved + s
        return children, leaves, saved

    def outward(until: tuple | None) -> Iterator[tuple]:
        while (message := queue.first()) is not None and (until is None or message[:3] < until):
            yield False, -message[0], message[1], message[2], *received(message[:3])

    for depth, k1, k2, p1, p2, own, children, leaves, saved, is_node in rows:
        at = (-depth, k1, k2)
        if not is_node:
            queue.push((*at, children, leaves, saved))
            continue
        yield from outward(at)
        children, leaves, saved = received(at)
        leaves, saved = max(leaves, 1), saved + own
        yield True, depth, k1, k2, children, leaves, saved
        if depth:
            queue.push((1 - depth, p1, p2, 1, leaves, saved))
    yield from outward(None)


def _passed_forward(nodes: DataFrame, messages: DataFrame, shard: list[str]) -> DataFrame:
    """Totals of `nodes` and what they send outward; rows with equal `shard` columns share a task."""
    columns = ["depth", *KEY, "p1", "p2", "own", *TOTALS, "is_node"]
    zero = F.lit(0).cast("long")
    rows = (nodes.withColumns({**{t: zero for t in TOTALS}, "is_node": F.lit(True)})
            .unionByName(messages.withColumns({**{c: zero for c in ("p1", "p2", "own")}, "is_node": F.lit(False)})))
    dealt = rows.repartition(*shard) if shard else rows.repartition(1)

    def pass_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = forward_totals(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while block := list(itertools.islice(out, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*block)], names=["is_node", "depth", *KEY, *TOTALS])

    ordered = dealt.sortWithinPartitions(F.desc("depth"), *KEY, "is_node").select(*columns)
    return ordered.mapInArrow(pass_totals, "is_node boolean, " + ", ".join(f"{c} long" for c in ["depth", *KEY, *TOTALS]))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): the hash of the sorted IDs of conversations that end at each node.

    Sorted ranges of IDs are joined to texts first, so that the one task that hashes a large
    group reads few rows.
    """
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from itertools.groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[:2])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, group in grouped([batch]):
                ids = [r[2] for r in group]
                rows.append((*key, ids[0], ",".join(map(str, ids))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*KEY, "first", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def hashes() -> Iterator[tuple]:
            for key, group in itertools.groupby(rows, key=lambda r: r[:2]):
                digest = hashlib.sha256(next(group)[3].encode())
                for row in group:
                    digest.update(b"," + row[3].encode())
                yield *key, digest.hexdigest()

        out = hashes()
        while block := list(itertools.islice(out, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*block)], names=[*KEY, "ends_sha256"])

    ranges = ends.repartitionByRange(n, *KEY, "conv").sortWithinPartitions(*KEY, "conv").select(*KEY, "conv")
    texts = ranges.mapInArrow(join_ids, "k1 long, k2 long, first long, ids string")
    return (texts.repartition(*KEY).sortWithinPartitions(*KEY, "first")
            .mapInArrow(hash_ids, "k1 long, k2 long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0).

    Columns: `conv_id`, the smallest conversation that starts so; `depth`; `parent_conv_id`, the `conv_id` of
    the parent; `n_convs`; `n_children`; `n_leaves`, the ends below it, itself included; `saved_tokens`, the
    words of shared turns that need no second computation, over the subtree; `ends_sha256` of the sorted IDs
    of the conversations that end there.

    Turns are ordered by number, NULL first, then by role and a hash of the text; NULL role or text counts as
    empty, and repeated rows are turns of their own. Turns without a conversation ID are left out. `conversations`
    may name further IDs, of conversations without turns. No conversation gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    slim = stored(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role, F.lit(1)).alias("h2"),
        F.size(words(text)).cast("long").alias("words")), "turns")
    ids = slim.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv is not null"))
    ids = ids.distinct()
    steps = stored(turn_keys(slim), "turn-keys")
    nodes = stored(steps.groupBy(*KEY).agg(
        F.max("depth").alias("depth"), F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.max("words").alias("words")), "nodes")
    shared = nodes.where("n_convs > 1")

    # Each conversation's last node, its deepest shared one, and the top of its shard.
    everyone = ids.count()
    n_shards = SHARDS_EACH * int(slim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, everyone // n_shards)
    key, with_others = F.struct(*KEY), F.col("n_convs").isNotNull()
    paths = steps.join(shared.select(*KEY, "n_convs"), KEY, "left").groupBy("conv").agg(
        F.max("depth").alias("length"), F.max_by(key, "depth").alias("end"),
        F.max(F.when(with_others, F.col("depth"))).alias("depth"),
        F.max_by(F.when(with_others, key), F.when(with_others, F.col("depth"))).alias("stop"),
        F.min_by(F.when(with_others, key), F.when(F.col("n_convs") <= share, F.col("depth"))).alias("top"))
    root = F.struct(*[F.lit(0).cast("long").alias(k) for k in KEY])
    convs = stored(ids.join(paths, "conv", "left").select(
        "conv", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("end", root).alias("end"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("stop", root).alias("stop"), "top"), "conversations")

    # A conversation that goes on alone is one child and one leaf of its deepest shared node.
    alone = convs.where("length > depth").groupBy("stop").agg(
        F.max("depth").cast("long").alias("depth"), F.max("top").alias("top"), F.count(F.lit(1)).alias("children"))
    alone = alone.select("stop.*", "depth", "top", "children", F.col("children").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    smallest = ids.agg(F.min("conv")).first()[0]
    if smallest is None:
        top_node = nodes
    else:
        top_node = slim.sparkSession.createDataFrame([(0, 0, 0, smallest, everyone, 0, 0, 0)],
                                                     "k1 long, k2 long, depth long, conv_id long, n_convs long, p1 long, p2 long, words long")
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("own")
    columns = [F.col("depth").cast("long").alias("depth"), *KEY, "p1", "p2", own]
    below = shared.where(F.col("n_convs") <= share).join(convs.select(F.col("conv").alias("conv_id"), "top"), "conv_id")
    sharded = stored(_passed_forward(below.select("top", *columns), alone.where("top is not null"), ["top"]), "shard-totals")
    sent = sharded.where("not is_node").drop("is_node").unionByName(alone.where("top is null").drop("top"))
    sent = sent.groupBy("depth", *KEY).agg(*[F.sum(t).alias(t) for t in TOTALS])
    above = shared.where(F.col("n_convs") > share).select(*columns).unionByName(top_node.select(*columns))
    totals = sharded.unionByName(_passed_forward(above, sent, [])).where("is_node").select(*KEY, *TOTALS)

    hashes = _id_hashes(convs.select("end.*", "conv"))
    parents = shared.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("_parent"))
    every = nodes if smallest is None else nodes.unionByName(top_node, allowMissingColumns=True)
    found = every.join(parents, ["p1", "p2"], "left").join(totals, KEY, "left").join(hashes, KEY, "left")
    ended = F.when(F.col("ends_sha256").isNull(), 1).otherwise(0)
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == 1, F.lit(smallest)).when(F.col("depth") > 1, F.coalesce("_parent", "conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("children", ended).cast("long").alias("n_children"), F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_HASH)).alias("ends_sha256"))
