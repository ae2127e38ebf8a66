"""Byte-pair encoding against the tokenizer itself, and back again."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlens.llm.byte_pairs import PairEncoder, decode_texts, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="no vocabulary in TOKENIZER_DIR")

# Texts made up for these tests.
ODD = ["", " ", "\n\t", "one", "Hello, Wörld's  naïve café!!", "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <| x |>", "ΣΑΣ ΟΔΟΣ. İstanbul",
       "é ́x ̸= ≠", "日本語のテキスト 한국어 ไทย", "😀😀 👩‍👩‍👧 x​y", "a" * 5000, "aé" * 3000, "\x00\x01\x7f \x85 z", "don't WE'LL they're",
       "1234567890 3.14159e-10", "---===###***", "﻿bom �"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    ranges = [(32, 127), (32, 127), (160, 600), (0x300, 0x36F), (0x370, 0x500), (0x1E00, 0x2100), (0x3040, 0x30FF), (0x4E00, 0x4F00),
              (0xAC00, 0xAD00), (0x1F600, 0x1F640), (0, 32)]
    return ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_fragments_give_the_tokens_of_whole_texts():
    encoder, plain = PairEncoder(PATH), Tokenizer.from_file(PATH)
    for text in [*ODD, *random_texts(5000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_are_cut_between_pairs_of_no_token():
    encoder = PairEncoder(PATH)
    assert encoder.cut("hello") == ["hello"] and len(encoder.cut("qxqzjq")) > 1
    assert all("".join(encoder.cut(w)) == w for w in ["a", "zqxv", "hello"])


def test_tables_are_encoded_and_decoded(spark):
    plain = Tokenizer.from_file(PATH)
    # An ID given twice, a missing one, a missing text and extra columns with the names that the jobs use.
    rows = [*[(i, t, "x", "y") for i, t in enumerate(ODD)], (3, "one", "x", "y"), (None, "one two", "x", "y"), (99, None, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    got = decode_texts(encode_texts(docs, PATH), PATH)
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted(map(repr, encode_texts(docs, PATH, decoded="decoded").collect())) == sorted(map(repr, got.collect()))
    expected = []
    for doc, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc), ids, plain.decode(ids, skip_special_tokens=False)))
    assert sorted((str(r[0]), np.frombuffer(r[1], "<u4").tolist(), r[2]) for r in got.collect()) == sorted(expected)
    assert decode_texts(encode_texts(docs.limit(0), PATH), PATH).collect() == []
