"""Column expressions shared by the operators: text, numbers and dates."""

from ordersieve.functions.dates import DATE_LAYOUTS, date_layout, parse_flexible_date, parse_squeezed_date
from ordersieve.functions.numbers import (
    nan_to_null,
    parse_decimal_text,
    parse_integer_text,
    parse_rate,
    parse_squeezed_rate,
    round_half_even,
)
from ordersieve.functions.text import squeeze_whitespace, standardize, title_case

__all__ = [
    "DATE_LAYOUTS",
    "date_layout",
    "nan_to_null",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_flexible_date",
    "parse_squeezed_date",
    "parse_rate",
    "parse_squeezed_rate",
    "round_half_even",
    "squeeze_whitespace",
    "standardize",
    "title_case",
]
