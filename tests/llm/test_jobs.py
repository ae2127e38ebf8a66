"""The jobs over stored tables, and the pipeline from raw documents to packed sequences."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adlens.llm import jobs

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="no vocabulary in TOKENIZER_DIR")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrstdm", k=rng.randrange(2, 9))) for _ in range(n))


# Texts and credentials made up for these tests.
SECRET = "password=hunter2222"
TEXTS = {1: prose(1), 2: prose(2) + " " + SECRET, 3: prose(1), 4: prose(1) + " more", 5: "", 6: None, 7: "too short", 8: prose(8, 9000),
         9: "spam spam spam spam spam " * 30, 10: prose(10) + "\nhome | news | sport | about | help"}


def stored_documents(spark, folder, texts) -> str:
    rows = [(i, t, "en", "a", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_hashes_and_checksums_of_the_jobs(spark, tmp_path):
    data_dir, plain = stored_documents(spark, tmp_path, TEXTS.items()), Tokenizer.from_file(PATH)
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4") for i, t in TEXTS.items()}

    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, data_dir).collect()}
    at = TEXTS[2].index(SECRET)
    span = f"assign:{at}:{at + len(SECRET)}"
    assert (found[2]["n_assign"], found[2]["base_sha256"], found[2]["spans"]) == (1, sha256(span.encode()), span)
    assert all(found[i]["base_sha256"] == sha256(b"") for i in TEXTS if i != 2)

    tokens = {r["doc_id"]: r for r in jobs.document_tokens(spark, data_dir).collect()}
    assert {i: (r["n_tokens"], r["ids_sha256"]) for i, r in tokens.items()} == {i: (len(x), sha256(x.tobytes())) for i, x in ids.items()}

    pieces = jobs.packed_documents(spark, data_dir).collect()
    for r in pieces:
        whole = np.append(ids[r["doc_id"]], 2).astype("<u4")
        assert r["doc_tokens"] == len(whole)
        assert r["ids_crc32"] == zlib.crc32(whole[r["start"]:r["start"] + r["length"]].tobytes())
    assert len({r["sequence_id"] for r in pieces if r["doc_id"] == 8}) > 1

    words = {i: (t or "").split() for i, t in TEXTS.items()}
    kept = {r["doc_id"]: r for r in jobs.documents_without_repeated_words(spark, data_dir).collect()}
    left = words | {3: [], 4: ["more"]}
    for i in set(TEXTS) - {9}:
        assert (kept[i]["n_removed"], kept[i]["kept_sha256"]) == (len(words[i]) - len(left[i]), sha256(" ".join(left[i]).encode()))
    cut = {r["doc_id"]: r for r in jobs.documents_without_repeated_bytes(spark, data_dir).collect()}
    assert (cut[3]["n_bytes"], cut[3]["n_removed"], cut[3]["n_spans"], cut[3]["kept_sha256"]) == (len(TEXTS[1]), len(TEXTS[1]), 1, sha256(b""))
    assert cut[4]["kept_sha256"] == sha256(b" more") and cut[8]["kept_sha256"] == sha256(TEXTS[8].encode())

    prints = {r["doc_id"]: r for r in jobs.near_copies_of_documents(spark, data_dir).collect()}
    assert all(len(r["fingerprint"]) == 16 for r in prints.values()) and prints[5]["fingerprint"] == "0" * 16
    assert {i: prints[i]["component_id"] for i in (1, 2, 3, 5, 6)} == {1: 1, 2: 2, 3: 1, 5: 5, 6: 5}


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rows = [*TEXTS.items(), (2, TEXTS[2]), (None, prose(11)), (None, prose(12)), (None, None)]
    packed = corpus_pipeline.run(spark, stored_documents(spark, tmp_path, rows)).collect()
    plain = Tokenizer.from_file(PATH)
    # Rejected are texts that are empty, short or repetitive; of copies the first stays; documents without an ID are no copies.
    assert {r["doc_id"] for r in packed} == {1, 2, 8, 10, None}
    texts = {}
    for r in sorted(packed, key=lambda r: r["start"]):
        texts.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert all(2 in ids for ids in texts.values())
    read = {doc: plain.decode(ids) for doc, ids in texts.items()}
    assert "secret" in read[2].replace(" ", "").replace("</w>", "") and "hunter" not in read[2].replace(" ", "")
    assert "sport" not in read[10]
    filled = {}
    for r in packed:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= 4096


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored_documents(spark, tmp_path, [])).collect() == []
