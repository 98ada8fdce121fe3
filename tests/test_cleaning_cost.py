"""Cleaning stays cheap for each row."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import raw_frame
from ordersieve.functions.dates import parse_squeezed_date
from ordersieve.functions.text import squeeze_whitespace, standardize, title_case
from ordersieve.operators.cleaning import clean_rows
from ordersieve.schemas import TEXT_COLUMNS
from ordersieve.sources.orders import scan_orders


def test_text_rules_stand_once_in_the_plan(spark):
    plan = clean_rows(scan_orders(raw_frame(spark, [{}])))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("initcap(") < len(TEXT_COLUMNS)


def test_plain_words_are_cased_like_all_others(spark):
    # Values made up for the test; the last ones are not plain.
    texts = ["desk lamp FU-2696", " pack 12 ", "a", "7", "", "x1y", "a  b", "tail\n", "(note)", "d'arcy"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    squeezed = F.trim(F.regexp_replace("t", "\\s+", " "))
    rows = frame.select(standardize(F.col("t")).alias("got"), title_case(squeezed).alias("expected")).collect()
    assert [r.got for r in rows] == [r.expected for r in rows]


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_casing_needs_one_search_and_one_replacement(spark):
    # Values made up for the test.
    frame = spark.createDataFrame([("usb-c  o'neil 3m",), ("élan a.b",)], "t string")
    cased = frame.select(title_case(F.regexp_replace("t", " +", " ")).alias("t"))
    assert [r.t for r in cased.collect()] == ["Usb-C O'Neil 3M", "Élan A.B"]
    assert "translate(" not in optimized(cased)


def test_single_spaced_text_is_only_trimmed(spark):
    # Values made up for the test.
    texts = {" a b ": "a b", "": "", "   ": "", "a\t b": "a b", "a  b": "a b", "\xa0é b\n": "é b", "a\n": "a"}
    squeezed = spark.createDataFrame([(t,) for t in texts], "t string").select(squeeze_whitespace(F.col("t")).alias("t"))
    assert [r.t for r in squeezed.collect()] == list(texts.values())
    plan = optimized(squeezed)
    assert 0 <= plan.find("RLIKE") < plan.find("regexp_replace(")


def test_dates_are_read_without_taking_them_apart(spark):
    # Values made up for the test.
    texts = {"7 Mar 2024": "2024-03-07", "3/7/2024": "2024-03-07", "07-03-2024": "2024-03-07", "2024-3-7": "2024-03-07"}
    unreadable = ["2024-3-7T1/2", "12345-1-2", "7-3-2024 x", "31 Foo 2024", "13/13/2024", "2024/3/7", "-", ""]
    dates = spark.createDataFrame([(t,) for t in [*texts, *unreadable]], "t string").select(parse_squeezed_date(F.col("t")).cast("string").alias("d"))
    assert [r.d for r in dates.collect()] == [*texts.values(), *[None] * len(unreadable)]
    assert "stringsplit" not in optimized(dates)
