"""Text-to-number rules of the log loader, as Spark column expressions.

Log fields are parsed the way the JVM's `Integer.parseInt` and
`Double.parseDouble` read them, and a field that does not parse becomes 0.
Spark's `try_cast` is close but more lenient, so each cast is guarded:

* INT: an optional ASCII sign and decimal digits of any script, nothing else
  (no spaces, no fraction, no exponent); values past the 32-bit range fail.
* DOUBLE: Java float syntax with surrounding control/space characters
  ignored (decimal, exponent, `f`/`d` suffix, hex floats). Of the special
  words only `NaN` and `Infinity` (optionally signed) are accepted, whereas
  `try_cast` also takes `nan`, `inf` and other spellings.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"\A[+-]?[0-9]+\z"
_INT_TEXT_ANY_SCRIPT = r"\A[+-]?\p{Nd}+\z"
# The decimal digits of other scripts, and the ASCII digits of the same values.
# Digits beyond U+FFFF are two UTF-16 units, which the JVM's parser rejects.
_OTHER_DIGITS = "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) == "Nd")
_THEIR_VALUES = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)
# Words that try_cast reads as special doubles, in any case.
_SPECIAL_WORD = r"(?i)\A[\x00-\x20]*[+-]?(nan|inf|infinity)[\x00-\x20]*\z"
# The only special words the JVM accepts.
_JAVA_SPECIAL_WORD = r"\A[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"


def int_or_null(text: Column) -> Column:
    """The INT value of `text`, or NULL when the JVM would reject it."""
    return (F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
            .when(text.rlike(_INT_TEXT_ANY_SCRIPT), F.translate(text, _OTHER_DIGITS, _THEIR_VALUES).try_cast("int")))


def int_is_valid(text: Column) -> Column:
    """True when `text` parses as an INT field."""
    return int_or_null(text).isNotNull()


def double_or_null(text: Column) -> Column:
    """The DOUBLE value of `text`, or NULL when the JVM would reject it.

    Only a NaN or infinite result can come from a special word, so the
    spelling is checked (by regex) for those values alone.
    """
    v = text.try_cast("double")
    special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    spelled_ok = ~text.rlike(_SPECIAL_WORD) | text.rlike(_JAVA_SPECIAL_WORD)
    return F.when(special, F.when(spelled_ok, v)).otherwise(v)


def double_is_valid(text: Column) -> Column:
    """True when `text` parses as a DOUBLE field."""
    return double_or_null(text).isNotNull()


def parse_int(text: Column) -> Column:
    """INT field value with the loader's default: anything unparsable is 0."""
    return F.coalesce(int_or_null(text), F.lit(0))


def parse_double(text: Column) -> Column:
    """DOUBLE field value with the loader's default: anything unparsable is 0.0."""
    return F.coalesce(double_or_null(text), F.lit(0.0))

