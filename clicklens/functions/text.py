"""String helpers whose semantics differ from the obvious Spark function.

All helpers return Column expressions built from JVM built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII integer with an optional sign and no surrounding whitespace.  \A and
# \z anchor at the absolute ends; "$" would let a trailing line break through.
_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A finite decimal number: optional sign, digits, optional fraction and
# optional exponent.  "NaN", "Infinity" and "-" do not match.
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, delimiter: str) -> Column:
    """Split at a one-character literal delimiter the way log producers' readers do.

    Trailing empty pieces are dropped, leading and inner empty pieces are kept,
    an empty string gives one empty piece and a string made only of
    delimiters gives no pieces.  Null stays null.
    """
    if len(delimiter) != 1:
        raise ValueError("java_split takes a one-character delimiter")
    c = _col(text)
    quoted = r"\Q" + delimiter + r"\E"
    # A single character that is not a regex metacharacter takes the JVM's
    # split fast path (no pattern compiled per row).
    plain = delimiter if delimiter not in ".$|()[{^?*+\\" else quoted
    stripped = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, plain, -1))
    )


def strict_int(text: Column | str) -> Column:
    """Parse an INT only from ``[+-]?[0-9]+`` text that fits 32 bits, else null."""
    c = _col(text)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def finite_decimal(text: Column | str) -> Column:
    """Parse a DOUBLE from plain decimal text (no NaN, infinities or overflow), else null."""
    c = _col(text)
    d = F.when(c.rlike(_DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
