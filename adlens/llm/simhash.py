"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint bit is the majority of that bit over the hashes of a text's
word shingles, so texts that share most shingles differ in few bits. A
fingerprint is cut into segments; two fingerprints within the distance agree
on some segment but for a few bits. So each fingerprint looks up, in a table
of the segment values of all, the small Hamming ball around its own values,
and the fingerprints found are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.links import matched_buckets, spanning_links
from adlens.operators.identity_graph import connected_components

SEED = 42


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    if len(found) <= shingle:
        spans = [(0, len(joined))]
    else:
        spans = [(s, e - 1) for s, e in zip(starts, ends[shingle - 1:])]
    hashed = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashed), 1 << 14):
        part = hashed[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, content, fingerprint) of every row: a hash of the text, and its SimHash as a signed 64-bit number."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "content", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("content"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, content long, fingerprint long")


def ball_masks(segments: int, distance: int) -> list[tuple[int, int, int, int]]:
    """(segment, its bits, flipped bits, highest flipped bit) for every small ball.

    Two fingerprints within `distance` differ in at most `distance // segments`
    bits of some segment.
    """
    bounds = [64 * i // segments for i in range(segments + 1)]
    out = []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        whole = (1 << high) - (1 << low)
        for flips in range(distance // segments + 1):
            for bits in combinations(range(low, high), flips):
                out.append((i, whole, sum(1 << b for b in bits), 1 << bits[-1] if bits else 0))
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within `distance` bits.

    Groups come out connected exactly as by all their pairs, but with fewer
    links than members from each task. More segments mean smaller balls, fewer
    segments shorter candidate lists: 3 suits up to some hundred million texts, 2 more.
    """
    fields = ("segment", "bits", "flips", "top")
    masks = F.array(*[F.struct(*[F.lit(_signed(v)).cast("long").alias(k) for k, v in zip(fields, m)])
                      for m in ball_masks(segments, distance)])
    balls = fingerprints.select("fingerprint", F.explode(masks).alias("m"))
    # Of two values that differ, only the one with a zero at the highest differing bit looks the other up.
    probes = balls.where(F.col("fingerprint").bitwiseAND(F.col("m.top")) == 0)
    value = F.col("fingerprint").bitwiseAND(F.col("m.bits")).bitwiseXOR(F.col("m.flips"))
    table = balls.where(F.col("m.flips") == 0)
    rows = [side.select(F.xxhash64(value, "m.segment").alias("bucket"), F.lit(probe).alias("probe"), F.col("fingerprint"))
            for side, probe in ((table, False), (probes, True))]

    def compare(probes: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.bitwise_count(probes["fingerprint"].view(np.uint64) ^ entries["fingerprint"].view(np.uint64)) <= distance

    return matched_buckets(rows[0], rows[1], compare, spanning_links("fingerprint"), "src long, dst long").distinct()


def _grouped(docs: DataFrame, shingle: int, distance: int, text_col: str, id_col: str) -> DataFrame:
    """(fingerprint, doc_id, content, component, component_id) for every row of `docs`."""
    prints = stored(with_fingerprints(docs, shingle, text_col, id_col), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = stored(named.join(names, "component").select("fingerprint", "component", "component_id"), "simhash-groups")
    return prints.join(by_print, "fingerprint")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    Rows whose fingerprints differ in at most `distance` bits are linked, and a
    component is named after its smallest ID. Texts without words have
    fingerprint 0 and are linked like any other; repeated rows share a component;
    NULL IDs never name one, unless a component has no other.
    """
    return _grouped(docs, shingle, distance, text_col, id_col).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one row left of each group: the one with the smallest ID.

    Rows without an ID stand last, and of rows with equal IDs the one with the
    smallest hash of its text stays, so documents that share an ID or have none
    are only dropped as near copies.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    first = (_grouped(docs, shingle, distance, "text", "doc_id").groupBy("component").agg(F.min(place).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.content").alias("first_content")))
    # Rows are carried whole, so that no name of theirs meets another.
    texts = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("first_content"))
    return texts.join(first, same, "left_semi").dropDuplicates(["doc_id", "content"]).select("row.*")
