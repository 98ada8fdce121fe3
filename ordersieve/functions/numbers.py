"""Number parsing and rounding as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.text import squeeze_whitespace

# A plain decimal number: optional sign, digits with an optional point and
# decimals (or a point and decimals), optional exponent. Words such as inf
# or nan, digit separators and trailing letters are not numbers.
DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def parse_decimal_text(col: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def parse_integer_text(col: Column) -> Column:
    """Read text as a long when it is a plain integer that fits, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("long"))


def parse_rate(col: Column) -> Column:
    """Turn rate text such as ``0.2``, ``70%`` or `` 70 % `` into a fraction.

    Whitespace is squeezed and trimmed first. Text ending in ``%`` loses all
    trailing percent signs and is divided by 100; anything unreadable is
    null. Nothing is clipped, so ``-0.19`` and bare ``70`` pass unchanged.
    """
    return parse_squeezed_rate(squeeze_whitespace(col))


def parse_squeezed_rate(text: Column) -> Column:
    """``parse_rate`` for text whose whitespace is already squeezed and trimmed."""
    percent_body = F.trim(F.regexp_replace(text, "%+$", ""))
    return F.when(text.endswith("%"), parse_decimal_text(percent_body) / F.lit(100.0)).otherwise(
        parse_decimal_text(text)
    )


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way NumPy does.

    The value is multiplied by 10^places in double, rounded to the nearest
    integer with ties to even, and divided back; -0.0 becomes 0.0. Spark's
    ``round`` and ``bround`` work in decimal and differ on binary fractions.
    """
    scale = F.lit(float(10**places))
    return F.rint(col * scale) / scale + F.lit(0.0)


def nan_to_null(col: Column) -> Column:
    """Map a NaN double to null."""
    return F.nanvl(col, F.lit(None).cast("double"))
