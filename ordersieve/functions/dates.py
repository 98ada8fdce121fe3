"""Flexible date parsing as native Spark expressions.

Order and ship dates arrive in four layouts. A value is read by the first
layout that reads the whole text as a real calendar date; anything else is
null. Slashes mean month first, hyphens mean day first unless the year
leads. Day and month take one or two digits, the year exactly four.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.text import squeeze_whitespace

# The accepted layouts in the order they are tried: a display name, the
# shape the whole text must have, and the Spark pattern that reads it.
DATE_LAYOUTS: list[tuple[str, str, str]] = [
    ("d MMM yyyy", "^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
    ("M/d/yyyy", "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("d-M-yyyy", "^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    ("yyyy-M-d", "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
]


def _layout_index(text: Column) -> Column:
    """Which layout could read the text, judged by its separators alone.

    Only one layout can read a given text (each has its own separators, and
    the two hyphen layouts differ in where the first hyphen is), so cheap
    string searches tell which one has read a date.
    """
    hyphen = F.instr(text, "-")
    return (
        F.when(F.instr(text, " ") > 0, F.lit(0))
        .when(F.instr(text, "/") > 0, F.lit(1))
        .when(hyphen == 5, F.lit(3))
        .when(hyphen > 0, F.lit(2))
    )


MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"


# The layouts of numbers only, or any other text, and how their parts make up yyyy-M-d. No part is left of other text.
_NUMBERS = (
    "^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    "|([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})|(?s:.*))\\z"
)
_YEAR_MONTH_DAY = "$1$6$9-$2$4$8-$3$5$7"


def _parse_text(text: Column) -> Column:
    """The date that the text stands for, written as yyyy-M-d first, which Spark casts much faster than it reads a pattern."""
    name = F.lower(F.substring(text, -8, 3))
    month = ((F.instr(F.lit(MONTHS), name) + 3) / 4).cast("int").cast("string")
    worded = F.concat_ws("-", F.right(text, F.lit(4)), month, F.substring_index(text, " ", 1))
    iso = F.when(F.instr(text, " ") == 0, F.regexp_replace(text, _NUMBERS, _YEAR_MONTH_DAY)).when(text.rlike(DATE_LAYOUTS[0][1]), worded)
    return iso.try_cast("date")


# What the parts of a layout such as %d/%m/%Y match, and the Spark pattern that reads them.
LAYOUT_PARTS = {"%d": ("[0-9]{1,2}", "d"), "%m": ("[0-9]{1,2}", "M"), "%b": ("[A-Za-z]{3}", "MMM"), "%Y": ("[0-9]{4}", "yyyy")}


def read_layout(layout: str) -> tuple[str, str] | None:
    """The shape and the Spark pattern of a layout; null if it has other parts than those or lacks day, month or year."""
    parts = re.findall(r"%.|[^%A-Za-z']", layout)
    kinds = sorted(LAYOUT_PARTS[p][1][0] for p in parts if p in LAYOUT_PARTS)
    if "".join(parts) != layout or kinds != ["M", "d", "y"] or any(p.startswith("%") and p not in LAYOUT_PARTS for p in parts):
        return None
    shape = "".join(LAYOUT_PARTS[p][0] if p in LAYOUT_PARTS else p if p in " -/," else re.escape(p) for p in parts)
    return f"^{shape}$", "".join(LAYOUT_PARTS[p][1] if p in LAYOUT_PARTS else p for p in parts)


def parse_flexible_date(col: Column, layouts: Sequence[str] | None = None) -> Column:
    """Parse date text written in any accepted layout; null when none reads it.

    Other ``layouts`` than the built-in ones are tried in their order.
    """
    return parse_squeezed_date(squeeze_whitespace(col), layouts)


def parse_squeezed_date(text: Column, layouts: Sequence[str] | None = None) -> Column:
    """``parse_flexible_date`` for text whose whitespace is already squeezed and trimmed."""
    if layouts is None:
        return _parse_text(text)
    readers = [read_layout(layout) for layout in layouts]
    if None in readers:
        raise ValueError(f"unreadable date layout in {list(layouts)}")
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, pattern)) for shape, pattern in readers])


def date_layout(col: Column) -> Column:
    """Name the layout that reads the text: a layout name, 'unreadable' or 'missing'."""
    text = squeeze_whitespace(col)
    index = _layout_index(text)
    names = F.array(*[F.lit(name) for name, _, _ in DATE_LAYOUTS])
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(_parse_text(text).isNotNull(), F.element_at(names, index + 1))
        .otherwise(F.lit("unreadable"))
    )
