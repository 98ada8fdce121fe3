"""Column expressions: text, rate, date and rounding rules on small cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersieve.functions import parse_flexible_date, parse_rate, round_half_even, standardize
from ordersieve.functions.dates import date_layout


def evaluate(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr_fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


TEXT_CASES = [
    ("  office   SUPPLIES ", "Office Supplies"),
    ("o'neil", "O'Neil"),
    ("usb-c hub", "Usb-C Hub"),
    ("3m tape", "3M Tape"),
    ("men's", "Men'S"),
    ("élan ÉCOLE", "Élan École"),
    ("   ", ""),
    (None, None),
    ("\tSouth", "South"),
    (" West ", "West"),
    ("Second Class", "Second Class"),
    ("first\u001fclass", "First Class"),
    ("nORTH", "North"),
    ("st. marsh-end", "St. Marsh-End"),
]


def test_standardize_text_cases(spark):
    out = evaluate(spark, standardize, [c for c, _ in TEXT_CASES])
    assert out == [e for _, e in TEXT_CASES]


def python_standardize(value: str) -> str:
    """The rule in plain Python: split on any whitespace, rejoin, title-case."""
    return " ".join(value.split()).title()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aZéÉ'-3 \t  xY.o", max_size=24), min_size=1, max_size=30))
def test_standardize_matches_python_rule(spark, values):
    assert evaluate(spark, standardize, values) == [python_standardize(v) for v in values]


def test_standardize_is_idempotent(spark):
    once = evaluate(spark, standardize, [c for c, _ in TEXT_CASES])
    assert evaluate(spark, standardize, once) == once


RATE_CASES = [
    ("0.2", 0.2),
    (" 70% ", 0.7),
    ("70 %", 0.7),
    ("70%%", 0.7),
    ("70", 70.0),
    ("-0.19", -0.19),
    ("10%", 0.1),
    (" 55 % ", 0.55),
    (".5", 0.5),
    ("1e-1", 0.1),
    ("%", None),
    ("abc%", None),
    ("tbd", None),
    ("nan", None),
    ("inf", None),
    ("1d", None),
    ("1_0", None),
    ("?", None),
    ("", None),
    (None, None),
]


def test_parse_rate_cases(spark):
    out = evaluate(spark, parse_rate, [c for c, _ in RATE_CASES])
    for (text, expected), got in zip(RATE_CASES, out):
        if expected is None:
            assert got is None, text
        else:
            assert got == pytest.approx(expected, rel=1e-12), text


VALID_DATES = [
    ("21 Jul 2024", dt.date(2024, 7, 21)),
    ("21 JUL 2024", dt.date(2024, 7, 21)),
    ("1 jul 2024", dt.date(2024, 7, 1)),
    ("08/31/2024", dt.date(2024, 8, 31)),
    ("1/5/2024", dt.date(2024, 1, 5)),
    ("01-05-2024", dt.date(2024, 5, 1)),
    ("2024-5-4", dt.date(2024, 5, 4)),
    ("02/29/2024", dt.date(2024, 2, 29)),
    ("  2024-05-24 ", dt.date(2024, 5, 24)),
]
INVALID_DATES = [
    "21 July 2024", "31/08/2024", "02/30/2024", "01/05/24", "2024-05-24 00:00:00", "", "soon", "12024-5-4", None,
]


def test_parse_dates_cases(spark):
    values = [v for v, _ in VALID_DATES] + INVALID_DATES
    out = evaluate(spark, parse_flexible_date, values)
    assert out == [d for _, d in VALID_DATES] + [None] * len(INVALID_DATES)


def test_date_layout_names(spark):
    out = evaluate(spark, date_layout, ["21 Jul 2024", "1/5/2024", "01-05-2024", "2024-5-4", "soon", None])
    assert out == ["d MMM yyyy", "M/d/yyyy", "d-M-yyyy", "yyyy-M-d", "unreadable", "missing"]


ROUND_CASES = [(1.015, 1.01), (0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (2.675, 2.68), (-0.001, 0.0), (None, None)]


def test_round_half_even_matches_numpy(spark):
    out = evaluate(spark, lambda c: round_half_even(c, 2), [v for v, _ in ROUND_CASES], "double")
    assert out == [e for _, e in ROUND_CASES]
    assert str(out[5]) == "0.0"
    samples = [float(v) for v in np.random.default_rng(7).uniform(-5000, 5000, 2000).round(6)]
    got = evaluate(spark, lambda c: round_half_even(c, 2), samples, "double")
    assert got == [float(np.round(v, 2)) + 0.0 for v in samples]
