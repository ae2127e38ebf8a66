"""Raw ad-log text to typed events.

A log line is split on every comma: no quoting, no escaping, empty fields
kept (a field holding a quoted comma therefore shifts the later columns). A
line with fewer than 85 fields is not an event; it is quarantined by
`rejected_log_lines`. The first 85 fields of a kept line are named and typed
by `adlens.schema.LOG_FIELDS`; text is taken unchanged and a number that does
not parse becomes 0 (see `adlens.functions.parsing`).

The split happens once, in its own projection, and each column indexes into
that array, so the per-line cost is one split whatever the width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.parsing import (
    double_is_valid,
    double_or_null,
    int_is_valid,
    int_or_null,
    parse_double,
    parse_int,
)
from adlens.schema import DOUBLE, INT, LEGACY_COLUMN_NAMES, LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA, N_FIELDS, STRING


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _width(line: Column) -> Column:
    """Number of comma-separated fields."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def split_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines wide enough to be events, with `fields`: every field in order.

    Other columns of `lines` (file name, line number) are carried along.
    """
    keep = [c for c in lines.columns if c != line_col]
    # Counting commas tells the width; the kept lines are then split once.
    return lines.where(_width(F.col(line_col)) >= N_FIELDS).select(*keep, _fields(F.col(line_col)).alias("fields"))


def rejected_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines too short to be events, unchanged, with their field count."""
    return (lines.withColumn("n_fields", _width(F.col(line_col)))
            .where(F.col("n_fields") < N_FIELDS))


_INT_POSITIONS = [i for i, (_, kind) in enumerate(LOG_FIELDS) if kind == INT]
_DOUBLE_POSITIONS = [i for i, (_, kind) in enumerate(LOG_FIELDS) if kind == DOUBLE]


def _typed(field: Column, kind: str) -> Column:
    if kind == INT:
        return parse_int(field)
    if kind == DOUBLE:
        return parse_double(field)
    return field


def parse_log(split: DataFrame, fields_col: str = "fields", carry: list[str] | None = None,
              all_columns: bool = False) -> DataFrame:
    """Name and type the first 85 fields of each split line.

    By default each column is its own expression, so a query that reads a
    few columns parses only those (Catalyst prunes the rest). With
    `all_columns`, for jobs that keep every column (writing the typed log),
    the 25 INT and 12 DOUBLE fields are parsed by one `transform` per type:
    the parse rule then appears twice in the generated code instead of 37
    times, as one 85-column projection with every rule inline compiles to a
    method too large for the JVM's JIT. `carry` lists columns of `split` to
    keep in front of the event columns, such as the source file name.
    """
    arr = F.col(fields_col)
    if not all_columns:
        cols = [_typed(F.get(arr, i), kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)]
        return split.select(*(carry or []), *cols)
    staged = split.select(
        *(carry or []), arr,
        F.transform(F.array(*[F.get(arr, i) for i in _INT_POSITIONS]), parse_int).alias("_ints"),
        F.transform(F.array(*[F.get(arr, i) for i in _DOUBLE_POSITIONS]), parse_double).alias("_doubles"))
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind == INT:
            col = F.col("_ints")[_INT_POSITIONS.index(i)]
        elif kind == DOUBLE:
            col = F.col("_doubles")[_DOUBLE_POSITIONS.index(i)]
        else:
            col = F.get(arr, i)
        cols.append(col.alias(name))
    return staged.select(*(carry or []), *cols)


def ingest_log_lines(lines: DataFrame, line_col: str = "line", carry: list[str] | None = None,
                     all_columns: bool = False) -> DataFrame:
    """Raw lines to typed events: split, drop short lines, parse. Pass
    `all_columns` when every column will be kept (see `parse_log`)."""
    return parse_log(split_log_lines(lines, line_col), carry=carry, all_columns=all_columns)


# The strict loader keeps screen sizes as text and takes only whole rates and prices.
STRICT_KINDS = {"pw": STRING, "ph": STRING, "rate": INT, "cnywinprice": INT}


def _without_trailing_commas(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))


def parse_log_strict(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The strict loader: trailing empty fields are dropped before the width
    test, and a bad number fails the job instead of becoming 0.

    `refused_log_lines` tells beforehand which lines would fail. Spark only
    evaluates the columns a query uses, so only a full write checks every field.
    """
    fields = _fields(_without_trailing_commas(F.col(line_col)))
    split = lines.select(fields.alias("fields")).where(F.size("fields") >= N_FIELDS)
    cols = []
    for i, (name, stored_kind) in enumerate(LOG_FIELDS):
        field, kind = F.get("fields", F.lit(i)), STRICT_KINDS.get(name, stored_kind)
        if kind != STRING:
            value = int_or_null(field) if kind == INT else double_or_null(field)
            field = F.coalesce(value, F.raise_error(F.concat(F.lit(f"bad number in {name}: "), field)))
            if stored_kind == DOUBLE:
                field = field.cast("double")
        cols.append(field.alias(name))
    return split.select(*cols)


def refused_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that the strict loader does not take, with the first field at fault.

    Adds `n_fields`, without trailing empty fields, and `column_name` and `value`
    of the first number that does not parse; both are NULL for short lines.
    """
    keep = [c for c in lines.columns if c != line_col]
    # Each step's result is exploded from an array of one, so that Spark computes it once
    # instead of copying its expression into every field's check and into the filter.
    text = F.col("_text")
    trimmed = lines.select(*keep, (F.col(line_col) == "").alias("_empty"),
                           F.explode_outer(F.array(_without_trailing_commas(F.col(line_col)))).alias("_text"))
    width = F.when(F.col("_empty"), 1).when(text == "", 0).otherwise(_width(text))
    split = trimmed.select(*keep, width.alias("n_fields"),
                           F.explode_outer(F.array(F.when(width >= N_FIELDS, _fields(text)))).alias("_fields"))

    def broken(kind: str, is_valid) -> Column:
        numbers = [F.struct(F.lit(i).alias("at"), F.lit(name).alias("name"), F.get("_fields", F.lit(i)).alias("value"))
                   for i, (name, stored_kind) in enumerate(LOG_FIELDS) if STRICT_KINDS.get(name, stored_kind) == kind]
        return F.filter(F.array(*numbers), lambda x: ~is_valid(x["value"]))

    first = F.when(F.col("_fields").isNotNull(),
                   F.array_min(F.concat(broken(INT, int_is_valid), broken(DOUBLE, double_is_valid))))
    return (split.select(*keep, "n_fields", F.explode_outer(F.array(first)).alias("_first"))
            .where((F.col("n_fields") < N_FIELDS) | F.col("_first").isNotNull())
            .select(*keep, "n_fields", F.col("_first.name").alias("column_name"), F.col("_first.value").alias("value")))


def bad_number_flag(fields_col: str = "fields") -> Column:
    """True when any INT or DOUBLE field of a split line breaks the parse rules."""
    arr = F.col(fields_col)
    broken = []
    for i, (_, kind) in enumerate(LOG_FIELDS):
        if kind == INT:
            broken.append(~int_is_valid(F.get(arr, i)))
        elif kind == DOUBLE:
            broken.append(~double_is_valid(F.get(arr, i)))
    return reduce(lambda a, b: a | b, broken)


def ingest_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per source file: lines read, kept, too short, and kept lines with a
    number that defaulted to 0. One pass and one aggregation."""
    fields = _fields(F.col("line"))
    split = lines.select("file_name", fields.alias("fields"))
    short = F.size("fields") < N_FIELDS
    return split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(short).alias("short_lines"),
        F.count_if(~short).alias("kept_lines"),
        F.count_if(~short & bad_number_flag()).alias("bad_number_lines"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, copies) for every raw line read more than once,
    as happens when a file is delivered again. Only the two key columns are
    shuffled, combined per task first."""
    return (lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _seconds(text: Column) -> Column:
    """Seconds of a `yyyy-MM-dd HH:mm:ss` text read as UTC; NULL for anything else."""
    exact = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text)
    return F.unix_seconds(F.try_to_timestamp(F.concat(exact, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def delivery_lateness(lines: DataFrame, deliveries: DataFrame, bound_s: int = 48 * 3600) -> DataFrame:
    """Per file found in either table, how long after their request time its lines were delivered.

    Copies of a line count once. Lines without a request time, and files without a
    delivery time, have no lateness. Only times are shuffled, not the lines.
    """
    fields = _fields(F.col("line"))
    requested = F.when(F.size(fields) >= N_FIELDS, _seconds(F.get(fields, F.lit(LOG_COLUMNS.index("requestdate")))))
    once = (lines.select("file_name", "line_no", requested.alias("requested"))
            .groupBy("file_name", "line_no").agg(F.max("requested").alias("requested")))
    # Files have few different seconds, so the exact median is taken over counts.
    counted = once.groupBy("file_name", "requested").agg(F.count(F.lit(1)).alias("n"))
    files = deliveries.select("file_name", "delivered_at", _seconds(F.col("delivered_at")).alias("delivered"))
    joined = counted.join(files, "file_name", "full").withColumn("late", F.col("delivered") - F.col("requested"))
    timed = F.col("late").isNotNull()
    return joined.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(timed, F.col("n"))), F.lit(0)).alias("timed_lines"),
        F.max("late").alias("max_lateness_s"),
        F.percentile("late", 0.5, F.coalesce("n", F.lit(1))).alias("median_lateness_s"),
        F.coalesce(F.sum(F.when(F.col("late") > bound_s, F.col("n"))), F.lit(0)).alias("over_48h"))


def normalize_log_schema(df: DataFrame) -> DataFrame:
    """Bring any of the stored log layouts to the canonical 85 columns.

    Renames the legacy names of position 22 and reads text screen sizes as
    numbers with the loader's rules.
    """
    for old, new in LEGACY_COLUMN_NAMES.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    out = []
    for field in LOG_SCHEMA.fields:
        c = F.col(field.name)
        actual = df.schema[field.name].dataType
        if actual != field.dataType:
            if field.dataType.typeName() == "integer":
                c = parse_int(c.cast("string"))
            elif field.dataType.typeName() == "double":
                c = parse_double(c.cast("string"))
            else:
                c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)
