"""Pack token sequences of documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence. Only how many pieces
have each length decides the packing: lengths are placed longest first into
the emptiest pattern of lengths so far, whole groups of equal patterns at a
time. The patterns are then joined back to the pieces: the n-th piece of a
length takes the n-th place for that length.
"""

from __future__ import annotations

import heapq
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.common import stored

CAPACITY = 4096
# Words remembered by a task, so that frequent ones are tokenized once.
REMEMBERED = 1_000_000
# Groups that the pieces of one length are numbered in.
RANGES = 1024


def byte_letters() -> dict[int, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token IDs of whole texts under a lower-case byte-level tokenizer that drops white space.

    No token of such a tokenizer spans two words, so words seen before are looked
    up. The IDs are those that the tokenizer itself gives for the whole text.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    LETTERS = byte_letters()

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        # Special tokens, invisible characters and letters whose small form depends on their place.
        if "<|" in word or not word.isprintable() or "\u03a3" in word or "\u0130" in word:
            return self._whole(word)
        small = (word if word.isascii() else unicodedata.normalize("NFC", word)).lower()
        return b"".join([self._part(part) for part in self.PARTS.findall(small)])

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.LETTERS)
            ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The text's IDs as little-endian unsigned 32-bit numbers."""
        split = text.replace("\n", " ").split(" ")
        found = list(map(self.words.get, split))
        if None in found:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.words[split[i]] = self._word(split[i])
        return b"".join(found)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY,
                 text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) of every piece of every document.

    A document is its token IDs and `end_id`, cut after every `capacity` IDs; `ids`
    holds little-endian unsigned 32-bit numbers. A NULL or empty text is the end
    ID alone. Repeated rows give repeated pieces. Every executor reads the tokenizer
    from `tokenizer_path`.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = tokenizer.encode(text or "") + end
                n = len(ids) // 4
                rows += [(doc, at, min(capacity, n - at), n, ids[4 * at:4 * (at + capacity)]) for at in range(0, n, capacity)]
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def packing_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with how many sequences are filled that way.

    The lengths are placed longest first, each into the pattern with the most room.
    """
    room: list[tuple[int, int]] = []  # (-free, number of the pattern)
    patterns: list[tuple[tuple[int, ...], int]] = []

    def add(lengths: tuple[int, ...], count: int, free: int) -> None:
        patterns.append((lengths, count))
        heapq.heappush(room, (-free, len(patterns) - 1))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not room or -room[0][0] < length:
                # As many new sequences as the rest needs when each takes one piece now.
                add((length,), left, capacity - length)
                break
            free, number = heapq.heappop(room)
            lengths, count = patterns[number]
            fits = min(left, count)
            patterns[number] = (lengths, 0)
            if count > fits:
                add(lengths, count - fits, -free)
            add((*lengths, length), fits, -free - length)
            left -= fits
    return [p for p in patterns if p[1]]


def pattern_places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Places for pieces as rows (length, first rank, first sequence, offset), in order.

    Pieces of a length take the places in rank order; each row stands for
    consecutive sequences, until the next row's first rank.
    """
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with the `sequence_id` and `offset` of each.

    `pieces` holds `doc_id`, `start`, `length` (at most `capacity`) and any
    further columns. Only one count per length reaches the driver, `capacity`
    at most. An empty table gives an empty result.
    """
    rows = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    places = rows.sparkSession.sparkContext.broadcast(pattern_places(packing_patterns(histogram, capacity)))
    # The rank of a piece among those of its length: counts of the groups before, then its place in its group.
    numbered = rows.withColumn("_range", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANGES)).cast("int"))
    groups = numbered.groupBy("length", "_range").count()
    before = Window.partitionBy("length").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(groups.select("length", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")), "ranks")
    within = F.row_number().over(Window.partitionBy("length", "_range").orderBy("doc_id", "start"))
    ranked = (numbered.withColumn("_nth", within).join(offsets, ["length", "_range"])
              .select(*pieces.columns, (F.col("_before") + F.col("_nth") - 1).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        order = np.array(list(zip(table[:, 0], table[:, 1])), dtype=[("length", "i8"), ("rank", "i8")])
        keys = order["length"] * (1 << 44) + order["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            row = table[np.searchsorted(keys, length * (1 << 44) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("_rank").withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.mapInArrow(place, schema)
