"""Strict text-to-integer parsing as column expressions.

A field is an integer if, after trimming ASCII white space (space, tab, CR, LF,
VT, FF), it is an optional ``+`` or ``-`` followed by one or more ASCII digits
whose value fits a signed 64-bit integer.  Everything else (blank text, words,
decimals, exponents, hex, underscores, non-ASCII digits, control characters,
several numbers, overflow) is malformed.

Spark's own ``cast`` is more lenient (it trims other characters too), so the
shape is checked with an anchored regular expression first and the cast only
decides overflow.  ``\\A`` and ``\\z`` anchor at the true ends of the text: Java's
``$`` would also match before a trailing line separator such as U+0085.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters trimmed from both ends of a field: space, tab, CR, LF, VT, FF.
ASCII_WHITESPACE = " \t\r\n\x0b\x0c"

# An optional sign and ASCII digits, anchored at both ends of the whole text.
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"


def trim_ascii(text: Column) -> Column:
    return F.trim(text, F.lit(ASCII_WHITESPACE))


def strict_long(text: Column) -> Column:
    """BIGINT value of a strictly formed integer field, NULL when malformed."""
    t = trim_ascii(text)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))


def line_problem(text: Column) -> Column:
    """Why a single-integer line is malformed: 'blank', 'overflow', 'not_integer', or NULL if valid."""
    t = trim_ascii(text)
    shaped = t.rlike(INTEGER_SHAPE)
    return (
        F.when(text.isNull() | (F.length(t) == 0), F.lit("blank"))
        .when(shaped & t.try_cast("bigint").isNull(), F.lit("overflow"))
        .when(~shaped, F.lit("not_integer"))
    )
