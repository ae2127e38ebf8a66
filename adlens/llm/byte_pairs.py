"""Byte-pair encoding and decoding of whole texts, cut where no token can cross.

Some pairs of neighbouring bytes occur inside no token of the vocabulary. No
merge can ever join them, so a word may be cut between such a pair and its
fragments encoded one by one: joined together, their tokens are exactly those of
the whole word. Fragments and words repeat far more often than texts do, so each
task remembers the ones it has seen.
"""

from __future__ import annotations

import json
import operator
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Words and fragments remembered by a task, and the longest word worth remembering.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 100
ROWS_AT_ONCE = 500


class Memory:
    """Token IDs by text. When it is full, what has not been used since it last was is forgotten."""

    def __init__(self):
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def get(self, text: str) -> bytes | None:
        ids = self.recent.get(text)
        if ids is None:
            ids = self.older.get(text)
            if ids is not None:
                self.put(text, ids)
        return ids

    def put(self, text: str, ids: bytes) -> None:
        if len(text) <= LONGEST_REMEMBERED:
            if len(self.recent) >= REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[text] = ids


class PairEncoder:
    """Token IDs under a byte-level vocabulary whose tokens never hold white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The same merges without the mark that ends a word, for fragments before the last.
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.final = self.tokenizer.model
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {content: array("I", [i]).tobytes() for content, i in added.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split
        self.joined = {token[i:i + 2] for token in map(self.letters, model["vocab"]) for i in range(len(token) - 1)}
        self.plain = self._plain_pieces(config)
        self.words, self.fragments, self.endings = Memory(), Memory(), Memory()

    @staticmethod
    def _plain_pieces(config: dict):
        """The pieces of a printable ASCII text, if the tokenizer finds them with one pattern after lower-casing."""
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        split = ((config["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        if steps == ["NFC", "Replace", "Lowercase"] and split.get("invert") and split.get("behavior") == "Removed":
            return regex.compile(split["pattern"]["Regex"]).findall
        return None

    def letters(self, token: str) -> str:
        """The bytes of a token, one letter each, without the mark that ends a word."""
        return token.removesuffix(self.suffix)

    def cut(self, piece: str) -> list[str]:
        """The fragments of a word between the pairs that occur in no token."""
        pairs = list(map(operator.add, piece, piece[1:]))
        if self.joined.issuperset(pairs):
            return [piece]
        at = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self.joined), len(piece)]
        return [piece[a:b] for a, b in zip(at, at[1:])]

    def piece(self, letters: str) -> bytes:
        """The IDs of a word that the tokenizer does not split, joined from its fragments."""
        *inner, last = self.cut(letters)
        out = []
        for fragment, model, memory in [*[(f, self.inner, self.fragments) for f in inner], (last, self.final, self.endings)]:
            ids = memory.get(fragment)
            if ids is None:
                ids = array("I", [t.id for t in model.tokenize(fragment)]).tobytes()
                memory.put(fragment, ids)
            out.append(ids)
        return b"".join(out)

    def word(self, text: str) -> bytes:
        """The IDs of a text without spaces, or of any other text between two spaces."""
        if self.plain and text.isascii() and text.isprintable() and "<" not in text:
            return b"".join(map(self.piece, self.plain(text.lower())))
        out = []
        for i, part in enumerate(self.split_special(text) if self.special else [text]):
            if i % 2:
                out.append(self.special[part])
            elif part:
                small = self.tokenizer.normalizer.normalize_str(part)
                out += [self.piece(letters) for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(small)]
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's IDs as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.words.recent.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    ids = self.words.get(words[i])
                    if ids is None:
                        ids = self.word(words[i])
                        self.words.put(words[i], ids)
                    found[i] = ids
        return b"".join(found)


class PairDecoder:
    """The text of token IDs, as the tokenizer decodes them with its added tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokens = None
        if self.tokenizer.decoder is None:  # Then a text is its tokens with a space between each two.
            size = self.tokenizer.get_vocab_size()
            self.tokens = np.array([self.tokenizer.id_to_token(i) for i in range(size)], dtype=object)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4")
        if self.tokens is None:
            return self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False)
        return " ".join(self.tokens[numbers].tolist())


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that a task holds few texts at a time."""
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                 decoded: str | None = None) -> DataFrame:
    """(`id_col`, ids) of every row: the token IDs of its whole text, without added tokens.

    `ids` holds little-endian unsigned 32-bit numbers. A NULL or empty text has none;
    repeated rows and NULL IDs stay. Every executor reads the tokenizer from `tokenizer_path`.
    A name in `decoded` adds a column with the text that the IDs decode to, found in the same pass.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = rows.select("id", F.lit(b"").alias("ids"), F.lit("").alias("decoded"))
    if decoded is None:
        encoded = encoded.drop("decoded")
    names = encoded.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(tokenizer_path)
        decoder = PairDecoder(tokenizer_path) if decoded is not None else None
        for part in small_parts(batches):
            ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
            columns = [part.column(0), pa.array(ids, pa.binary())]
            if decoder:
                columns.append(pa.array(map(decoder.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(encode, encoded.schema).withColumnsRenamed({"id": id_col, "decoded": decoded or "decoded"})


def decode_texts(encoded: DataFrame, tokenizer_path: str, out: str = "decoded") -> DataFrame:
    """`encoded` with the text `out` of each row's `ids`; NULL or empty `ids` give an empty text."""
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PairDecoder(tokenizer_path)
        for part in small_parts(batches):
            texts = pa.array([decoder.decode(ids or b"") for ids in part.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, out])

    return encoded.mapInArrow(decode, encoded.withColumn(out, F.lit("")).schema)
