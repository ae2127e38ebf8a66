"""Remove passages that also occur earlier in the corpus.

A text is a row of units, bytes or words. A unit goes when it is covered by a
window of so many units that also starts earlier: in a document with a smaller
ID, or earlier in the same document. Different texts with one ID are documents of
their own, in the order of a hash of the text.

Of each window the unit group with the smallest hash is its anchor. Equal
windows have equal anchors, so only windows whose anchor occurs elsewhere can
repeat. Neighbouring windows mostly share an anchor and travel as one region.
Regions with a common anchor meet in a shard, which finds the windows that
occur earlier: for bytes by a suffix array, for words by a suffix automaton.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.suffix_array import common_prefixes, suffix_array
from adlens.llm.suffix_automaton import SuffixAutomaton

# Windows compared at a time; positions within them fit the low bits of a hash.
PART_BITS = 20
# Bytes of region text that a shard handles at a time.
SHARD_BYTES = 4 << 20
NO_ID = -(1 << 63)

# A document: its ID and the hash of its text.
Document = tuple[int, int]
# A region of a shard: document, first window, number of windows, text.
Region = tuple[Document, int, int, bytes]
Span = tuple[Document, int, int]


def select_anchors(units: np.ndarray, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, anchor hash) of each region of a row of unit hashes."""
    parts: list[tuple[np.ndarray, ...]] = []
    step = (1 << PART_BITS) - window
    for at in range(0, len(units) - window + 1, step):
        starts, counts, anchors = _part_anchors(units[at:at + step + window - 1], window, group)
        parts.append((starts + at, counts, anchors))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _part_anchors(units: np.ndarray, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashed = units.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    hashed ^= hashed >> np.uint64(31)
    base, size, total, whole = 0xD6E8FEB86659FD93, 1, 0, None
    block = hashed
    while size <= group:  # hashes of `size` units, doubled, make up those of the group
        if group & size:
            if whole is None:
                whole = block
            else:
                n = len(units) - total - size + 1
                whole = whole[:n] * np.uint64(pow(base, size, 1 << 64)) + block[total:total + n]
            total += size
        if 2 * size <= group:
            block = block[:-size] * np.uint64(pow(base, size, 1 << 64)) + block[size:]
        size *= 2
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    whole ^= whole >> np.uint64(29)
    low = np.uint64((1 << PART_BITS) - 1)
    smallest = (whole & ~low) | np.arange(len(whole), dtype=np.uint64)
    span, size, n = window - group + 1, 1, len(units) - window + 1
    while 2 * size <= span:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    smallest = np.minimum(smallest[:n], smallest[span - size:span - size + n]) & low
    starts = np.flatnonzero(np.diff(smallest.astype(np.int64), prepend=-1))
    return starts, np.diff(starts, append=n), whole[smallest[starts]].view(np.int64)


@dataclass(frozen=True)
class Units:
    """How a text is cut into units, and how a shard finds windows that occur earlier."""

    window: int
    group: int
    split: Callable[[bytes], list | np.ndarray]
    hashes: Callable[[list | np.ndarray], np.ndarray]
    join: Callable[[list | np.ndarray], bytes]
    earlier: Callable[[list[list[Region]], int], Iterator[Span]]


def repeats_by_suffix_array(groups: list[list[Region]], window: int) -> Iterator[Span]:
    """Windows that start earlier, from the suffix array of all regions in a row."""
    regions = [r for group in groups for r in group]
    data = np.frombuffer(b"".join(r[3] for r in regions), dtype=np.uint8)
    counts = np.array([r[2] for r in regions], dtype=np.int64)
    begins = np.cumsum([0, *[len(r[3]) for r in regions[:-1]]])
    starts = np.zeros(len(data), dtype=bool)
    at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    starts[at] = True
    order = suffix_array(data, window)
    order = order[starts[order]]
    # Equal windows stand together; regions stand in order of place, so the first of them is the earliest.
    new = np.concatenate([[True], common_prefixes(data, order, window)[order[1:]] < window])
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    later = np.zeros(len(data), dtype=bool)
    later[order] = order != first[np.cumsum(new) - 1]
    flags = later[at]
    for region, flag in zip(regions, np.split(flags, np.cumsum(counts)[:-1])):
        yield from _runs(region, flag, window)


def repeats_by_automaton(groups: list[list[Region]], window: int) -> Iterator[Span]:
    """Windows that start earlier, from matching statistics against the regions before."""
    for group in groups:
        automaton = SuffixAutomaton()
        for region in group:
            found = region[3].split()
            flag = np.array(automaton.matching(found)[window - 1:]) >= window
            yield from _runs(region, flag, window)
            if not flag.all():
                automaton.add(found)


def _runs(region: Region, flags: np.ndarray, window: int) -> Iterator[Span]:
    """The units covered by the flagged windows of a region."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield region[0], region[1] + a, region[1] + b - 1 + window


def byte_units(window: int = 100) -> Units:
    return Units(window, 32, lambda t: np.frombuffer(t, dtype=np.uint8), lambda u: u, lambda u: u.tobytes(), repeats_by_suffix_array)


def word_units(window: int = 20) -> Units:
    return Units(window, 7, bytes.split, lambda u: np.array([xxhash.xxh64_intdigest(w) for w in u], dtype=np.uint64),
                 b" ".join, repeats_by_automaton)


def repeated_regions(texts: DataFrame, units: Units) -> DataFrame:
    """(doc, content, start, count, anchor) of regions whose anchor occurs more than once.

    An anchor that repeats within a batch of texts needs no comparison with others.
    It is sent only once from there, so a frequent anchor never gathers its regions in one task.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for place, text in enumerate(batch.column("text")):
                starts, counts, hashes = select_anchors(units.hashes(units.split(text.as_py())), units.window, units.group)
                places.append(np.full(len(starts), place, dtype=np.int64))
                found.append((starts, counts, hashes))
            starts, counts, hashes = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            doc, content = (batch.column(c).to_numpy(zero_copy_only=False)[np.concatenate(places)] for c in ("doc", "content"))
            distinct, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            known = n[at] > 1
            sign = distinct[n > 1]
            none = np.zeros(len(sign), dtype=np.int64)
            # Regions known to repeat are dealt evenly; `count` 0 marks the one sign of their anchor.
            key = np.where(known, hashes ^ ((doc + content) * 0x9E3779B1 + starts), hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in ((key, sign), (doc, none), (content, none), (starts, none), (counts, none), (hashes, sign))]
                + [pa.array(np.concatenate([known, none.astype(bool)]))],
                names=["key", "doc", "content", "start", "count", "anchor", "known"])

    rows = texts.mapInArrow(anchors, "key long, doc long, content long, start long, count long, anchor long, known boolean")
    seen = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return (rows.withColumn("seen", seen).where((F.col("count") > 0) & (F.col("known") | (F.col("seen") > 1)))
            .select("doc", "content", "start", "count", "anchor"))


def _span_batch(spans: list[Span]) -> pa.RecordBatch:
    columns = np.array([(*doc, begin, end) for doc, begin, end in spans], dtype=np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "content", "begin", "end"])


def repeated_spans(texts: DataFrame, units: Units) -> DataFrame:
    """(doc, content, begin, end) of units that occur earlier; spans may overlap."""
    regions = stored(repeated_regions(texts, units).groupBy("doc", "content").agg(
        F.collect_list(F.struct("anchor", "start", "count")).alias("regions")), "regions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The regions' texts. Of equal regions in a batch the earliest goes on, the others are repeats."""
        for batch in batches:
            rows: dict[tuple[int, bytes], tuple[Document, int, int]] = {}
            repeats: dict[Document, list[tuple[int, int]]] = {}
            docs = list(zip(batch.column("doc").to_pylist(), batch.column("content").to_pylist()))
            for i in sorted(range(len(docs)), key=docs.__getitem__):
                doc, parts = docs[i], units.split(batch.column("text")[i].as_py())
                found = batch.column("regions").slice(i, 1).flatten().flatten()
                for anchor, start, count in sorted(zip(*(f.to_pylist() for f in found)), key=lambda r: r[1]):
                    end = start + count - 1 + units.window
                    first = rows.setdefault((anchor, units.join(parts[start:end])), (doc, start, count))
                    if first[:2] != (doc, start):
                        repeats.setdefault(doc, []).append((start, end))
            table = [(a, *doc, start, count, text) for (a, text), (doc, start, count) in rows.items()]
            table += [(xxhash.xxh32_intdigest(b"%d" % (sum(doc) + begin)), *doc, begin, end, None)
                      for doc, spans in repeats.items() for begin, end in merged_spans(spans)]
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*table), types)] if table else
                                             [pa.array([], t) for t in types], names=["anchor", "doc", "content", "start", "count", "text"])

    placed = (texts.join(regions, ["doc", "content"]).select("doc", "content", "text", "regions")
              .mapInArrow(cut, "anchor long, doc long, content long, start long, count long, text binary"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[Span] = []
        for groups in _anchor_groups(batches, spans, units.window):
            yield _span_batch([*spans, *units.earlier(groups, units.window)])
            spans.clear()
        yield _span_batch(spans)

    return placed.repartition("anchor").sortWithinPartitions("anchor", "doc", "content", "start").mapInArrow(
        shard, "doc long, content long, begin long, end long")


def _anchor_groups(batches: Iterator[pa.RecordBatch], spans: list[Span], window: int) -> Iterator[list[list[Region]]]:
    """Groups of different regions with a common anchor, some megabytes at a time.

    Known repeats, and regions equal to an earlier one, go to `spans` at once.
    """
    groups: list[list[Region]] = []
    group: list[Region] = []
    places: dict[bytes, tuple[Document, int]] = {}
    last, size = None, 0
    for batch in batches:
        for anchor, number, content, start, count, text in zip(*(c.to_pylist() for c in batch.columns)):
            doc = number, content
            if text is None:
                spans.append((doc, start, count))
                continue
            if anchor != last:
                if len(group) > 1:
                    groups.append(group)
                    size += sum(len(r[3]) for r in group)
                group, places, last = [], {}, anchor
                if size >= SHARD_BYTES:
                    yield groups
                    groups, size = [], 0
            place = places.setdefault(text, (doc, start))
            if place != (doc, start):
                spans.append((doc, start, start + count - 1 + window))
            elif not group or group[-1][:2] != place:
                group.append((doc, start, count, text))
    if len(group) > 1:
        groups.append(group)
    if groups:
        yield groups


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif begin < end:
            out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, units: Units, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept) for every row of `docs`.

    `kept` is the text left as bytes (cut bytes need not be valid UTF-8; kept words
    are joined by one space). Windows are judged on the input, not on what is left. A
    NULL text is empty, a NULL ID comes before all others. Repeated rows count as one
    document and give equal results; rows that share an ID, or have none, but differ in
    their texts are different documents.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("content"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    spans = stored(repeated_spans(texts, units).groupBy("doc", "content").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                parts = units.split(text.as_py())
                runs = merged_spans([(s["begin"], s["end"]) for s in found or ()])
                keep = np.ones(len(parts), dtype=bool)
                for begin, end in runs:
                    keep[begin:end] = False
                left = parts[keep] if isinstance(parts, np.ndarray) else [p for p, k in zip(parts, keep.tolist()) if k]
                out.append((doc, len(parts), len(parts) - int(keep.sum()), len(runs), units.join(left)))
            names = ["doc", "n_units", "n_removed", "n_spans", "kept"]
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    result = (texts.join(spans, ["doc", "content"], "left").select("doc", "text", "spans")
              .mapInArrow(cut, "doc long, n_units long, n_removed long, n_spans long, kept binary"))
    return result.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_units", "n_removed", "n_spans", "kept")
