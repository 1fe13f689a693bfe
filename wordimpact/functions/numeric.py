"""Quantity parsing and number-format recognition as column expressions.

Declared quantities arrive as text typed by people: integers, dot decimals,
Brazilian ``1.234,56``, blanks, ``NaN``, ``n/d`` and so on.  The reports read
them the way a plain SQL cast to a 32-bit float does: surrounding spaces
are ignored, ``NaN`` is NaN, a Java-style suffix such as ``1d`` is accepted,
and anything that is not a dot-decimal number weighs zero.  All functions
use ``try_cast`` so they give the same answer whatever the session's ANSI
setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal with a dot and/or an exponent (no other suffix).
DOT_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Signed decimal that a comma-decimal text becomes once its marks are swapped.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """NULL or empty text: the quantity was not filled in."""
    x = _col(c)
    return x.isNull() | (x.cast("string") == "")


def weight(c: str | Column, weight_type: str = "float") -> Column:
    """Declared quantity as a summable weight.

    NULL, ``''`` and text that does not read as a number weigh 0.  With the
    default ``weight_type='float'`` the number is first rounded to 32-bit
    float, so 16777217 weighs 16777216, and then widened to double for
    summing; ``'double'`` keeps full precision.
    """
    x = _col(c).cast("string")
    return F.coalesce(x.try_cast(weight_type).cast("double"), F.lit(0.0))


def is_unreadable(c: str | Column) -> Column:
    """A filled-in quantity that does not read as a number (and so weighs 0)."""
    x = _col(c).cast("string")
    return ~is_blank(x) & x.try_cast("float").isNull()


def is_readable_number(c: str | Column) -> Column:
    """A quantity that reads as a number other than NaN."""
    f = _col(c).cast("string").try_cast("float")
    return f.isNotNull() & ~F.isnan(f)


def parse_comma_decimal(c: str | Column) -> Column:
    """Read Brazilian-format numbers: dots group thousands, the comma is decimal.

    ``'1.234,56'`` is 1234.56, ``'1.234'`` is 1234 and ``'2.5'`` is 25 (every
    dot is a thousands mark); ``'-0,5'`` is -0.5.  Blank text, ``NaN`` and
    ``'1,2,3'`` give NULL.
    """
    t = F.translate(strip_space(c), ".", "")
    t = F.translate(t, ",", ".")
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


# Number formats, tried in this order; the first that applies names the row.
NUMBER_FORMATS = [
    ("integer", r"^-?[0-9]+$"),
    ("decimal_dot", r"^-?[0-9]+\.[0-9]+$"),
    ("comma_decimal", r"^-?[0-9]+(\.[0-9]{3})*,[0-9]+$"),
    ("scientific", r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"),
]


def number_format(c: str | Column) -> Column:
    """Classify how a quantity is written: null, blank, integer, ... or other."""
    raw = _col(c).cast("string")
    t = strip_space(raw)
    expr = F.when(raw.isNull(), "null").when(t == "", "blank")
    for name, pattern in NUMBER_FORMATS:
        expr = expr.when(t.rlike(pattern), name)
    return expr.otherwise("other")


def is_padded(c: str | Column) -> Column:
    """True when the text has surrounding white space."""
    raw = _col(c).cast("string")
    return F.coalesce(raw != strip_space(raw), F.lit(False))
