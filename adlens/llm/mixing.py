"""Mix sources to target weights by words.

Every document gets a random key from a hash. Within its source the
documents stand in key order, a running total of their words is taken, and
the source is cut where the total reaches its target. A target above the
source's size repeats the whole source first. Only one row per document
(sizes and keys) and one row per range of keys are moved; texts stay where
they are and are matched against one cut per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored, words

# Ranges of keys per source: the running total is first taken over the
# ranges, then inside the one range that the cut falls into.
RANGES = 4096


def mix_key(docs: DataFrame, text_col: str, seed: int) -> Column:
    """A random but repeatable 64-bit key for each document."""
    return F.xxhash64(F.lit(seed), *[docs[c] for c in ("doc_id", text_col) if c in docs.columns])


def _range(key: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 40), F.lit(RANGES)).cast("int")


def _place(key: Column) -> Column:
    """Order of the keys: by range, then within it."""
    return F.struct(_range(key), key)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, target) from one row per source with its size.

    Sources are taken in code-point order, NULL last, and weigh `weights`
    in turn. Targets add up to `share` of all words; none exceeds
    `max_epochs` times its source, and what a full source leaves goes to the
    others by weight. With the level `t` per unit of weight at which all
    shares add up, a target is the lesser of `weight * t` and its limit, so
    the sources fill up in the order of limit per weight. The table holds a
    row per source and is small enough for one ordered window.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    limits = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("limit", F.col("source_size") * float(max_epochs)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = limits.select(
        "source", "source_size", "weight", "limit",
        F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"))
    # The level at which the rest would be shared if exactly the sources before this one were full.
    level = filling.withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    reached = level.withColumn("t", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                 F.struct(F.col("full"), F.col("level")))).over(everything)["level"])
    return reached.select("source", "source_size",
                          F.coalesce(F.least(F.col("weight") * F.col("t"), F.col("limit")), F.col("limit")).alias("target"))


def source_cuts(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float,
                text_col: str, seed: int) -> DataFrame:
    """One row per source: its target, whole epochs, and the key where the last epoch is cut."""
    rows = stored(docs.select(F.col("source"), F.size(words(F.col(text_col))).cast("long").alias("size"),
                              mix_key(docs, text_col, seed).alias("key"))
                  .withColumn("range", _range(F.col("key"))), "mix-sizes")
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    # Epochs and rest come from the same whole number of words, so the rest is always less than the source.
    goal = F.floor(F.col("target") + 0.5).cast("long")
    rest = F.when(F.col("source_size") > 0, goal % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.round((goal - rest) / F.col("source_size"))).otherwise(0).cast("long")
    budgets = stored(targets.withColumn("epochs", epochs).withColumn("rest", rest), "mix-budgets")
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    b, r = budgets.alias("b"), ranges.withColumn("before", before).alias("r")
    crossed = (r.join(b, F.col("r.source").eqNullSafe(F.col("b.source")))
               .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
               .select("r.source", "range", (F.col("rest") - F.col("before")).alias("rest")).alias("c"))
    # Equal keys are copies of one row; they are cut as one.
    inside = (rows.alias("d").join(crossed, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range")))
              .groupBy("d.source", "key", "rest").agg(F.sum("size").alias("size")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cut = (inside.withColumn("left", F.col("rest") - running + F.col("size"))
           .where((F.col("left") >= 0) & (F.col("left") < F.col("size")))
           .select("source", F.col("key").alias("cut_key"), (F.col("left") / F.col("size")).alias("cut_share")).alias("k"))
    return stored(b.join(cut, F.col("b.source").eqNullSafe(F.col("k.source")), "left")
                  .select("b.source", "source_size", "target", "epochs", "cut_key", "cut_share"), "mix-cuts")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                text_col: str = "text", seed: int = 42) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` and `taken` added.

    `taken` counts the words that the mix takes from a document, repeats
    included; the one document at the cut gives only the words that fit.
    A NULL text has size 0 and gives nothing; a NULL source is a source of
    its own; repeated rows are all counted. Columns named like an added one
    are replaced. Reruns give the same mix.
    """
    kept = [c for c in docs.columns if c not in {"size", "source_size", "target", "taken"}]
    cuts = source_cuts(docs, weights, share, max_epochs, text_col, seed)
    # Only "size" is added to the rows before the join, so no name of theirs meets another.
    sized = docs.select(*kept, F.struct(F.size(words(F.col(text_col))).cast("long").alias("words"),
                                        mix_key(docs, text_col, seed).alias("key")).alias("size")).alias("d")
    joined = sized.join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")), "left")
    size, key, cut = F.col("d.size.words"), F.col("d.size.key"), F.col("c.cut_key")
    last = (F.when(cut.isNull() | (_place(key) > _place(cut)), 0)
            .when(key == cut, F.round(size * F.col("c.cut_share")).cast("long")).otherwise(size))
    return joined.select(*[F.col(f"d.`{c}`") for c in kept], size.alias("size"), "c.source_size", "c.target",
                         (F.col("c.epochs") * size + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of `docs`.

    A document that is taken in part gives its first words, joined by one space.
    """
    read = [c for c in ("doc_id", "source", text_col) if c in docs.columns]
    others = [c for c in docs.columns if c not in read] or [F.lit(0)]
    mixed = mix_sources(docs.select(*read, F.struct(*others).alias("row")), text_col=text_col, **settings)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    part = F.when(F.col("size") > 0, F.pmod(F.col("taken"), F.col("size"))).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    taken = mixed.select(*read, "row", F.explode(copies).alias("part"))
    text = F.when(F.col("part") == 0, F.col(text_col)).otherwise(
        F.array_join(F.slice(words(F.col(text_col)), F.lit(1), F.col("part")), " "))
    new = {c: F.col(c) for c in read} | {text_col: text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return taken.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
