"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes make up one hash
code per table. Vectors whose codes agree in some table are compared by their
exact cosine, and close ones are linked. More rows get longer codes and, for
the same chance to meet, more tables, so that buckets stay small at any size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.links import Pairs, matched_buckets, spanning_forest
from adlens.operators.identity_graph import connected_components

SEED = 42


def hash_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(bits per code, tables) for so many rows.

    A code has about as many values as there are rows to tell apart; there
    are enough tables for a pair right at the threshold to meet with
    probability `recall`. Closer pairs meet more often.
    """
    bits = min(31, max(6, round(math.log2(max(rows, 1))) - 5))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def hash_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A row of `tables` codes for each vector."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs @ (1 << np.arange(bits, dtype=np.int64))).astype("<i4")


def usable_vector(values: list | None) -> np.ndarray | None:
    """The vector, or None if it is NULL, empty, zero or has a missing or non-finite component."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    return vector if np.isfinite(vector).all() and vector.any() else None


def hashed_vectors(rows: DataFrame, vector_col: str, bits: int, tables: int) -> DataFrame:
    """(vec_id, label, identity, vector, codes); the last three are NULL for unusable vectors.

    `identity` is equal for equal vectors with equal labels, `vector` holds
    doubles of unit length.
    """
    def hashing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [usable_vector(v) for v in batch.column(2).to_pylist()]
            labels = batch.column(1).to_pylist()
            out: list[list] = [[None] * len(vectors) for _ in range(3)]
            for size in {len(v) for v in vectors if v is not None}:
                at = [i for i, v in enumerate(vectors) if v is not None and len(v) == size and labels[i] is not None]
                if not at:
                    continue
                matrix = np.stack([vectors[i] for i in at])
                scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                codes = hash_codes(unit, bits, tables)
                for k, i in enumerate(at):
                    key = hashlib.md5(repr(labels[i]).encode() + b":" + (matrix[k] + 0.0).tobytes()).digest()
                    out[0][i], out[1][i], out[2][i] = key, unit[k].tobytes(), codes[k].tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array(c, pa.binary()) for c in out]],
                                             names=["vec_id", "label", "identity", "vector", "codes"])

    label_type = rows.schema["label"].dataType.simpleString()
    return rows.select(F.col("vec_id").cast("long"), "label", vector_col).mapInArrow(
        hashing, f"vec_id long, label {label_type}, identity binary, vector binary, codes binary")


def link_vectors(rows: DataFrame, cosine: float = 0.93, recall: float = 0.995, vector_col: str = "embedding",
                 id_col: str = "vec_id", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors with equal labels and a cosine of at least `cosine` are linked;
    `n_links` counts the other rows linked directly, and a component is named
    after its smallest ID, whose row is kept. NULL labels and unusable vectors
    (NULL, empty, zero, or with missing or non-finite components) link with
    nothing, and vectors of different lengths never link. Repeated rows are
    linked like any equal vectors.
    """
    bits, tables = hash_plan(rows.count(), cosine, recall)
    renamed = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    hashed = stored(hashed_vectors(renamed, "vector", bits, tables), "vector-codes")
    # Equal vectors are compared once, and count as often as they occur.
    distinct = stored(hashed.where(F.col("identity").isNotNull()).groupBy("identity").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"), F.first("codes").alias("codes")), "vectors")
    code = F.substring("codes", F.col("t") * 4 + 1, F.lit(4))
    entries = distinct.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))).select(
        F.xxhash64("t", "label", F.length("vector"), code).alias("bucket"), F.lit(False).alias("probe"),
        F.col("t").cast("int").alias("t"), "node", "copies", "vector", "codes")

    def close(probe: dict, entry: dict) -> np.ndarray:
        """Close pairs, each once: from the larger ID, in the first table where the codes agree."""
        ok = probe["node"] > entry["node"]
        a, b = probe["vector"][ok].view(np.float64), entry["vector"][ok].view(np.float64)
        near = np.einsum("ij,ij->i", a, b) >= cosine
        ok[ok] = near
        agree = probe["codes"][ok].view("<i4") == entry["codes"][ok].view("<i4")
        ok[ok] = agree.argmax(axis=1) == probe["t"][ok]
        return ok

    def links(pairs: Pairs) -> pa.RecordBatch:
        """Per vector how many rows it links with here, and a link that keeps the group connected."""
        probe, entry = pairs
        nodes, at = np.unique(np.concatenate([probe["node"], entry["node"]]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([entry["copies"], probe["copies"]])).astype(np.int64)
        low = nodes.copy()
        src, dst = spanning_forest(probe["node"], entry["node"])
        low[np.searchsorted(nodes, src)] = dst
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts), pa.array(low)], names=["node", "links", "low"])

    found = stored(matched_buckets(entries, entries.withColumn("probe", F.lit(True)), close, links,
                                   "node long, links long, low long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("low").alias("dst")))
    links_of = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_identity = (distinct.select("identity", "node", "copies").join(links_of, "node", "left").join(groups, "node", "left")
                   .select("identity", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                           F.coalesce("component", "node").alias("component")))
    out = hashed.select("vec_id", "identity").join(by_identity, "identity", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
