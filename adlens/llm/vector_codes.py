"""Short codes for vectors: each part of a vector becomes its nearest codebook entry.

The codebooks come from k-means in whole numbers, so results are exact and do not
depend on the order or the number of tasks. Rounds search by balls. The vectors
assigned to an entry form a ball around it, whose radius tells which other entries
are near enough to take any of them (its neighbours):

* a vector nearer to its entry than half the way to the closest neighbour lies in
  the ball's stable core and stays without a search;
* any other vector lies in a ring, and only neighbours within twice its own distance
  can be nearer;
* a ball stays as a whole when neither its entry nor a neighbour has moved.

Each task measures the balls of its own vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adlens.llm.common import stored

SCALE = 4096
# Components beyond this count as this, so that all squared distances fit in 64 bits.
LARGEST = 1 << 28


class Codebooks(NamedTuple):
    """Entries of every part (parts x entries x width), and which moved since the last assignment."""

    entries: np.ndarray
    moved: np.ndarray

    def text(self) -> str:
        return ",".join(map(str, self.entries.ravel().tolist()))


def whole_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Which vectors hold finite numbers only, and those as packed whole numbers floor(4096 x)."""
    rows = pc.list_parent_indices(vectors).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    good = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    good[rows[~np.isfinite(values)]] = False
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.nan_to_num(np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)).astype("<i4")
    ends = np.cumsum(np.bincount(rows, minlength=len(vectors)))
    return good, [whole[a:b].tobytes() for a, b, ok in zip([0, *ends], ends, good) if ok]


def nearest_entries(x: np.ndarray, own: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of `x` and its squared distance; the lower index wins ties.

    `own` is the entry of each row before, the nearest one but for the entries in `moved`.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    np.fill_diagonal(between, -1)
    order = np.argsort(between, axis=1, kind="stable")[:, 1:]  # other entries, closest first
    gaps = np.take_along_axis(between, order, 1)
    best, distance = own.copy(), ((x - entries[own]) ** 2).sum(1)
    reach = 4 * distance
    radius = np.zeros(len(entries), dtype=np.int64)
    np.maximum.at(radius, own, reach)
    neighbours = gaps <= radius[:, None]
    settled = ~moved & ~(neighbours & moved[order]).any(1)
    rows = np.flatnonzero(~settled[own])
    for ring in range(order.shape[1]):
        rows = rows[gaps[own[rows], ring] <= reach[rows]]
        if not len(rows):
            break
        other = order[own[rows], ring]
        d = ((x[rows] - entries[other]) ** 2).sum(1)
        nearer = (d < distance[rows]) | ((d == distance[rows]) & (other < best[rows]))
        best[rows[nearer]], distance[rows[nearer]] = other[nearer], d[nearer]
    return best, distance


def _matrix(packed: list[bytes], parts: int, width: int) -> np.ndarray:
    """Packed vectors as rows x parts x width; shorter ones count as followed by zeros."""
    size = 4 * parts * width
    flat = b"".join([v if len(v) == size else v.ljust(size, b"\0") for v in packed])
    return np.frombuffer(flat, dtype="<i4").astype(np.int64).reshape(-1, parts, width)


def _assign(state: DataFrame, books: Codebooks) -> DataFrame:
    """`state` with every part assigned to its nearest entry.

    Each task adds one row that holds, for each part and entry, the number of
    vectors and the sum of each component.
    """
    parts, entries, width = books.entries.shape
    names = state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + width), dtype=np.int64)
        schema = None
        for batch in batches:
            schema = batch.schema
            batch = batch.filter(batch.column("vector").is_valid())
            x = _matrix(batch.column("vector").to_pylist(), parts, width)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(-1, parts).astype(np.int64)
            error = np.zeros(len(x), dtype=np.int64)
            for p in range(parts):
                codes[:, p], distance = nearest_entries(x[:, p], codes[:, p], books.entries[p], books.moved[p])
                error += distance
                np.add.at(totals[p, :, 0], codes[:, p], 1)
                np.add.at(totals[p, :, 1:], codes[:, p], x[:, p])
            packed = [row.tobytes() for row in codes.astype(np.uint8)]
            columns = {"codes": pa.array(packed, pa.binary()), "error": pa.array(error)}
            yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in names], schema=schema)
        if schema is not None:
            last = {"totals": pa.array([totals.ravel().tolist()], schema.field("totals").type)}
            yield pa.RecordBatch.from_arrays([last.get(f.name, pa.nulls(1, f.type)) for f in schema], schema=schema)

    return state.mapInArrow(assign, StructType([StructField(f.name, f.dataType) for f in state.schema]))


def _moved_entries(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    sums = (assigned.where(F.col("totals").isNotNull()).select(F.posexplode("totals").alias("at", "n"))
            .groupBy("at").agg(F.sum("n").alias("n")).collect())  # one row per number in the codebooks
    parts, entries, width = books.entries.shape
    totals = np.zeros(parts * entries * (1 + width), dtype=np.int64)
    for row in sums:
        totals[row["at"]] = row["n"]
    totals = totals.reshape(parts, entries, 1 + width)
    count = totals[:, :, :1]
    moved = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), books.entries)
    return Codebooks(moved, (moved != books.entries).any(2))


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, Codebooks]:
    """(id, label, code, error) of every usable vector, and the codebooks.

    `code` holds one byte per part, the index of its entry; `error` is the squared distance
    to the entries over all parts. Vectors that are NULL or hold NULL or non-finite components
    are left out. Components are scaled by 4096 and rounded down; beyond 65,536 they count as
    65,536. The vectors with the smallest IDs (NULL last, then by content) give the first entries,
    fewer than `entries` if there are fewer. Of unequal vectors, the shorter ones count as followed
    by zeros, up to the longest and a whole number per part. An empty table gives no rows.

    Rounds keep their vectors in the executors' memory and disk; what a lost executor held is
    computed again from the table. Only the codebooks reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, packed = whole_vectors(batch.column("vector"))
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), pa.array(packed, pa.binary())],
                                             names=["id", "label", "vector"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    schema = rows.withColumn("vector", F.lit(b"")).schema
    whole = rows.mapInArrow(prepare, schema).persist(StorageLevel.MEMORY_AND_DISK)
    longest = (whole.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 4
    width = max(1, -(-longest // parts))
    first = _matrix([r["vector"] for r in whole.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()], parts, width)
    books = Codebooks(first.transpose(1, 0, 2), np.ones((parts, len(first)), dtype=bool))
    state = whole.select("*", F.lit(bytes(parts)).alias("codes"), F.lit(None).cast("long").alias("error"),
                         F.lit(None).cast("array<long>").alias("totals"))
    held = whole
    for _ in range(rounds if len(first) else 0):
        state = _assign(state, books).persist(StorageLevel.MEMORY_AND_DISK)
        books = _moved_entries(state, books)
        held.unpersist()
        held = state
        if not books.moved.any():
            break
    if len(first):
        state = _assign(state, books)
    codes = stored(state.where(F.col("vector").isNotNull()).select("id", "label", F.col("codes").alias("code"), "error"), "vector-codes")
    held.unpersist()
    return codes.withColumnsRenamed({"id": id_col, "label": label_col}), books


def label_errors(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, label_error): errors added up over equal labels, NULLs together; NULL if beyond 64 bits."""
    return codes.groupBy(label_col).agg(F.try_sum("error").alias("label_error"))


def codebooks_hash(books: Codebooks) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(books.text().encode()).hexdigest()
