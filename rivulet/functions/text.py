"""String and number expressions that follow JVM text rules.

The feeds are written by JVM programs, so fields are trimmed, split, parsed
and printed the way ``String.trim``, ``String.split``, ``Long.parseLong``,
``Double.parseDouble`` and ``Double.toString`` do. Everything here is a
built-in Column expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters String.trim removes: U+0000 to U+0020.
JVM_BLANKS = "".join(chr(c) for c in range(0x21))

# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent, or NaN or
# Infinity with an optional sign.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def jvm_trim(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.trim(col, F.lit(JVM_BLANKS))


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    An input made only of separators, or empty, gives fewer fields than any
    record needs, which is all the parsers look at.
    """
    quoted = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return F.split(F.regexp_replace(col, f"({quoted})+\\z", ""), quoted, -1)


def parse_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """``text`` as a double, or null when it is not a decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def double_text(col: Column) -> Column:
    """A double as the JVM prints it: ``85.0``, ``1.0E7``, ``1.0E-4``, ``NaN``.

    Null renders as the text ``null``, as string concatenation does on the JVM.
    """
    return F.coalesce(col.cast("string"), F.lit("null"))


def text_or_null(col: Column) -> Column:
    """A value as text, with null written as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def jvm_string_hash(col: Column) -> Column:
    """The 32-bit ``String.hashCode`` of ``col`` (h = 31 * h + c over UTF-16 units).

    Spark's ``reflect`` hands the value to ``java.util.Objects.hashCode`` as a
    JVM string, so this is the platform's own hash, computed JVM-side.
    A null value hashes to 0.
    """
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), col).cast("int")


def split_words(col: Column) -> Column:
    """Tokens split at every single space, empty tokens dropped."""
    return F.filter(F.split(col, " ", -1), lambda t: t != F.lit(""))


def split_words_keep_inner(col: Column) -> Column:
    """Tokens split at every single space; leading and inner empty tokens kept,
    trailing ones dropped, so a line of spaces gives none."""
    stripped = F.regexp_replace(col, r" +\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated."""
    return F.unix_millis(ts)


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid byte replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))
