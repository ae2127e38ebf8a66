"""Jobs over the stored tables: each applies one operator to a whole table.

They report compact columns (counts, hashes, places) derived from the
operators' full results, for comparison between runs and for audits.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import byte_pairs, html_text, mixing, packing, passages, quality, secrets, simhash, url_filter, vector_codes, vectors
from adlens.llm.common import stored
from adlens.sources.tables import read_table

SITE_RULES = [url_filter.site_rule("org/", "allow"), url_filter.site_rule("example.org/es/", "block"),
              url_filter.site_rule("example.org/en/1", "block"), url_filter.site_rule("com/fr/", "allow"),
              url_filter.site_rule("com/de/", "block")]


def tokenizer_path() -> str:
    """The lower-case 49k vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of close vectors with its label, and its group."""
    return vectors.link_vectors(read_table(spark, data_dir, "embeddings"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and its group of near copies."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the site rule that decides."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, [*SITE_RULES, *url_filter.SPAM_RULES]).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and places of secrets."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base_spans = joined(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *map(count, base), F.sha2(base_spans.cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document occur earlier, and a hash of the rest."""
    cut = passages.remove_repeats(read_table(spark, data_dir, "documents"), passages.byte_units(100))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur earlier, and a hash of the rest."""
    cut = passages.remove_repeats(read_table(spark, data_dir, "documents"), passages.word_units(20))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, with hashes of their IDs and of the text they decode to."""
    encoded = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path(), decoded="decoded")
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code in hexadecimal, its error, that of its label, and a hash of the codebooks."""
    codes, books = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"))
    labels = stored(vector_codes.label_errors(codes).withColumnRenamed("label", "_label"), "label-errors")
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_hash(books)).alias("codebooks_sha256"))
