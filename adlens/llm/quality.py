"""Quality rules: clean documents line by line, then judge what is left.

Every line is held against punctuation, navigation and boilerplate rules.
Failing lines are removed, and a document that loses too much of its text
that way is rejected, as is one that is too short or repeats itself. All
measures are array expressions inside one scan: nothing is shuffled, and
nothing leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.arrays import explode_rows
from adlens.llm.common import words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected when failing lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5

SYMBOLS = r"[#*$%&|<>]"

# A line fails when it holds this many of a kind of mark, and one for every WORDS_PER_MARK of its words at least.
WORDS_PER_MARK = 10
MARKS = [
    (r"[#*$%&<>]{2,}", 5),  # punctuation: words drowned in symbols
    (r"!!+", 5),  # punctuation: shouting
]
# Navigation: a row of entries between bars or arrows. Neighbouring lines with equally many are rows of a table.
ENTRIES = (r"\s[|>»•](?=\s|$)", 4)
# Boilerplate: phrases of site notices. A line fails when they make up half of it; prose may mention them.
NOTICES = ["all rights reserved", "accept cookies", "accept all cookies", "uses cookies", "enable javascript", "terms of use",
           "terms of service", "privacy policy", "subscribe to our newsletter", "click here to", "skip to content",
           "skip to main content"]


def _has_any(text: Column, phrases: list[str]) -> Column:
    return reduce(or_, [F.contains(text, F.lit(p)) for p in phrases])


def may_have_failing_lines(text: Column) -> Column:
    """A cheap test that every text with a failing line passes."""
    return text.rlike(r"!!|[#*$%&<>]{2}|\s[|>»•]") | _has_any(F.lower(text), NOTICES)


def _count(line: Column, mark: str) -> Column:
    return F.size(F.split(line, mark)) - 1


def line_fails(line: Column, before: Column, after: Column) -> Column:
    """True for a line that breaks a punctuation, navigation or boilerplate rule, given its neighbours (NULL: none)."""
    notices = F.length(line) - F.length(F.regexp_replace(F.lower(line), "|".join(NOTICES), ""))
    fails = _has_any(F.lower(line), NOTICES) & (2 * notices >= F.length(F.trim(line)))
    for mark, most in [*MARKS, ENTRIES]:
        found = _count(line, mark)
        broken = (found >= most) & (WORDS_PER_MARK * found >= F.size(words(line)))
        if (mark, most) == ENTRIES:
            in_table = [F.coalesce(_count(other, mark) == found, F.lit(False)) for other in (before, after)]
            broken = broken & ~in_table[0] & ~in_table[1]
        fails = fails | broken
    return fails


def _repeat_positions(windows: Column) -> Column:
    """Window positions whose window occurs more than once, ascending.

    `windows` holds (h, i) structs, hash and position, in hash order, so equal
    windows are neighbours; each is held against the one before and after it.
    """
    hashes = windows["h"]
    before = F.concat(F.array(F.lit(None).cast("long")), hashes)
    after = F.slice(hashes, F.lit(2), F.size(hashes))
    lined_up = F.slice(F.arrays_zip(windows["i"].alias("i"), hashes.alias("h"), before.alias("before"), after.alias("after")),
                       F.lit(1), F.size(hashes))
    same = F.filter(lined_up, lambda x: (x["h"] == x["before"]) | (x["h"] == x["after"]))
    return F.sort_array(same["i"])


def _covered(positions: Column) -> Column:
    """Number of words covered by windows at the ascending `positions`."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(acc: Column, at: Column) -> Column:
        return F.struct((acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"), (at + WINDOW).alias("end"))

    return F.aggregate(positions, start, add, lambda acc: acc["n"])


def assess_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with its quality measures, cleaned text and verdict.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed`, `clean_text` and `kept` (columns of
    these names are replaced). A NULL or empty text has no words, so it
    fails; its clean text is NULL or empty. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [c for c in docs.columns if c not in {
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"}]
    # Each step is a projection of its own, so that arrays used several times are computed once.
    split = docs.select(F.struct(*names).alias("row"), text.alias("text"), words(text).alias("w"),
                        F.split(text, "\n").alias("lines"))
    windows = F.arrays_zip(*[F.slice("w", i + 1, F.size("w") - (WINDOW - 1)).alias(f"w{i}") for i in range(WINDOW)])
    hashed = split.select(
        "row", "text", "lines", F.size("w").alias("n"), F.length(F.array_join("w", "")).alias("word_chars"),
        F.when(F.size("w") >= WINDOW, F.transform(windows, lambda x: F.xxhash64(x))).alias("h"),
        F.when(F.size(F.array_distinct("lines")) < F.size("lines"),
               F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).alias("full"),
        F.when(may_have_failing_lines(F.col("text")), F.filter("lines", lambda x, i: ~line_fails(
            x, F.get("lines", i - 1), F.get("lines", i + 1)))).alias("good"))
    ordered = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("h")) < F.size("h"),
        F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    measured = ordered.select(
        "row", F.col("n").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.coalesce(F.size("full") - F.size(F.array_distinct("full")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(_repeat_positions(F.col("windows"))), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length("text").alias("chars"),
        F.when(F.size("good") < F.size("lines"), F.array_join("good", "\n")).otherwise(F.col("text")).alias("clean"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.col("chars") - F.length("clean")
    return measured.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(F.col(f"row.{text_col}").isNotNull(), F.col("clean")).alias("clean_text"),
        (~failed & (lost <= MAX_LOST_SHARE * F.col("chars"))).alias("kept"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their clean text, in the columns of `docs`."""
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    # Other columns are carried together, so that none is replaced by a measure.
    others = [c for c in docs.columns if c not in new] or [F.lit(0)]
    assessed = assess_quality(docs.select("text", F.struct(*others).alias("others")))
    row = F.struct(*[(new[c] if c in new else F.col("others")[c]).alias(c) for c in docs.columns])
    # A generator, because a filter would be moved below the measures and compute them twice.
    return explode_rows(assessed, F.when(F.col("kept"), F.array(row)), "kept_row").select("kept_row.*")
