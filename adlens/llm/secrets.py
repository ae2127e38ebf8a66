"""Secret scanning with a ledger of what has been scanned.

A text is stored under the hash of its content, whatever documents or older
versions hold it. The ledger keeps the findings of every (content, rule
version) pair. A scan looks only at pairs that the ledger lacks, adds them,
and joins the findings back to every row that holds the content. Changed
rules make a new version, so everything is scanned again under them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import run_dir


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, the group that holds the value, and the value's least length.

    Matches are sought from left to right without overlap; one whose value is
    too short is dropped after it has been matched.
    """

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = [
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24),
]
# Keys that can be told by their form alone.
MORE_RULES = [
    # Up to the END line, with headers and with line breaks written as \n; without one, as far as the key's letters go.
    SecretRule("private_key", r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----([^-]*+(?:-(?!----)[^-]*+){0,64}+"
                              r"-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----|[A-Za-z0-9+/=\s\\]+)", 1, 60),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
]
RULES = [*BASE_RULES, *MORE_RULES]
# What a text must hold for the open-ended hex pattern to be worth running.
LONG_HEX = r"[0-9a-f]{24}"

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def rule_version(rules: list[SecretRule]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The spans of a rule's findings in code points, as an array of `SPAN`.

    The text between the matches gives their places: a match starts after all
    pieces and matches before it.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length) if rule.group else found
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["value"] >= rule.least, F.array_append(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    matches = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("size"), value.alias("value"))
    return F.aggregate(matches, start, add, lambda acc: acc["spans"])


def _may_match(text: Column, rule: SecretRule) -> Column:
    """A cheap test that every text with a finding of the rule passes."""
    return text.rlike(LONG_HEX if rule.pattern == r"[0-9a-f]+" and rule.least >= 24 else rule.pattern)


def scan_text(text: Column, rules: list[SecretRule]) -> Column:
    """All findings in a text by start, then in the order of the rules."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.sort_array(F.concat(*[F.when(_may_match(text, r), rule_spans(text, r, i)).otherwise(none)
                                   for i, r in enumerate(rules)]))


def scan_secrets(docs: DataFrame, ledger: str | None = None, rules: list[SecretRule] | None = None,
                 text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, content, spans) for every row of `docs`.

    `ledger` is the folder that keeps findings between scans; without one the
    scan starts a ledger of its own in the session's shared folder. A NULL text
    counts as empty and has no findings. Repeated rows, and rows with equal
    texts, share one scan.
    """
    spark, rules = docs.sparkSession, RULES if rules is None else rules
    version = rule_version(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("content"))
    schema = f"content string, rules string, spans array<{SPAN}>"
    blobs = versions.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    path = ledger or run_dir(spark, "secret-ledger")
    if ledger and _exists(spark, ledger):
        seen = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
        blobs = blobs.join(seen, "content", "left_anti")
    # Each unseen content is scanned in the row of its smallest ID.
    unseen = (versions.alias("v").join(blobs.alias("b"), F.col("v.doc_id").eqNullSafe(F.col("b.doc_id"))
                                       & (F.col("v.content") == F.col("b.content")), "left_semi"))
    scanned = unseen.select("content", F.lit(version).alias("rules"), scan_text(F.col("text"), rules).alias("spans"))
    scanned.write.mode("append").parquet(path)
    known = spark.read.schema(schema).parquet(path).where((F.col("rules") == version) & (F.size("spans") > 0))
    # Repeated rows may have written a content twice, with the same findings.
    findings = known.groupBy("content").agg(F.max("spans").alias("spans"))
    return (versions.select("doc_id", "content").join(findings, "content", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))))


def _exists(spark, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", ledger: str | None = None) -> DataFrame:
    """`docs` with every finding in `text` replaced by `mark`; overlapping findings become one mark."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (scan_secrets(docs, ledger).where(F.size("spans") > 0)
             .select(F.col("content").alias("_content"), F.col("spans").alias("_spans")).distinct())
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    # Other columns are carried together, so that no name of theirs meets another.
    marked = (docs.select(F.struct(*(others or [F.lit(0)])).alias("row"), "text", F.sha2(text.cast("binary"), 256).alias("_key"))
              .join(found, F.col("_key") == F.col("_content"), "left"))

    def add(acc: Column, s: Column) -> Column:
        piece = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        new = F.when(s["start"] >= acc["at"], F.concat(acc["out"], piece, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), new.alias("out"))

    def rest(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    redacted = F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", start, add, rest)).otherwise(F.col("text"))
    out = marked.select("row", redacted.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
