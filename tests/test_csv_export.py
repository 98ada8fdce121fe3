"""The web-shop CSV source against a plain-Python RFC 4180 reader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ordersieve.schemas import BUSINESS_FIELDS, NULL_TOKENS, RAW_ORDER_CSV_SCHEMA
from ordersieve.sources.csv_export import parse_lines, quarantined_lines, valid_orders

FIELD_COUNT = 21
NUMBER_CHARS = set("0123456789")


def read_fields(line: str):
    """Split one line by RFC 4180; returns (fields, fault) where fault names the first problem."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return fields, "unterminated_quote"
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(line[i])
                i += 1
            fields.append("".join(value))
            if i < n and line[i] != ",":
                return fields, "bad_quote"
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return fields, "bad_quote"
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1  # the comma
    return fields, None


def is_number(text: str, integer: bool) -> bool:
    import re

    pattern = r"[+-]?[0-9]+" if integer else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return re.fullmatch(pattern, text) is not None


def expected_outputs(lines):
    headers = {}
    for line_id, export_file, line_no, line in lines:
        if line_no == 1:
            headers[export_file] = line.lstrip("\ufeff") if line.startswith("\ufeff") else line
    parsed, quarantined = {}, {}
    for line_id, export_file, line_no, line in lines:
        header = headers.get(export_file)
        if line_no == 1 or line == header or line == "":
            continue
        fields, fault = read_fields(line)
        if fault is None and len(fields) != FIELD_COUNT:
            fault = "field_count"
        if fault:
            quarantined[line_id] = fault
            continue
        names, _ = read_fields(header)
        row = {}
        for name, dtype in BUSINESS_FIELDS:
            value = fields[names.index(name)]
            kind = dtype.simpleString()
            if kind == "bigint":
                row[name] = int(value) if is_number(value, True) else None
            elif kind == "double":
                row[name] = float(value) if is_number(value, False) else None
            else:
                row[name] = None if value in NULL_TOKENS else value
        parsed[line_id] = row
    return parsed, quarantined


# Made-up lines for the test: a header with a byte-order mark, a repeated
# header, an empty line, a footer, broken quoting and doubled quotes.
HEADER = ",".join(name for name, _ in reversed(BUSINESS_FIELDS))
GOOD = ",".join(
    {
        "order_id": "WEB-1", "order_date": '"01/02/2024"', "ship_date": "", "customer_id": "NA",
        "customer_name": '"o\'neil, ""jr"""', "quantity": "3", "unit_price": "NaN", "discount": " 10% ",
        "sales": "1e2", "cost": "+4.5", "profit": "-.5",
    }.get(name, "x")
    for name, _ in reversed(BUSINESS_FIELDS)
)
MADE_UP = [
    (1, "web_a.csv", 1, "\ufeff" + HEADER),
    (2, "web_a.csv", 2, GOOD),
    (3, "web_a.csv", 3, HEADER),
    (4, "web_a.csv", 4, ""),
    (5, "web_a.csv", 5, "total rows,2"),
    (6, "web_a.csv", 6, GOOD.replace("WEB-1", '"WEB-2')),
    (7, "web_a.csv", 7, GOOD.replace("WEB-1", 'WE"B-3')),
    (8, "web_a.csv", 8, GOOD.replace("WEB-1", '"WEB-4"x')),
    (9, "web_a.csv", 9, GOOD + ",extra"),
    (10, "web_a.csv", 10, GOOD.replace("WEB-1", '"WEB-5"')),
    (11, "web_a.csv", 11, "   "),
]


def run(spark, lines):
    df = spark.createDataFrame(lines, RAW_ORDER_CSV_SCHEMA)
    parsed = {r.line_id: r.asDict() for r in valid_orders(parse_lines(df)).collect()}
    quarantined = {r.line_id: r.reason for r in quarantined_lines(parse_lines(df)).collect()}
    return parsed, quarantined


def compare(spark, lines):
    parsed, quarantined = run(spark, lines)
    want_parsed, want_quarantined = expected_outputs(lines)
    assert quarantined == want_quarantined
    assert set(parsed) == set(want_parsed)
    for line_id, row in want_parsed.items():
        got = {k: v for k, v in parsed[line_id].items() if k not in ("line_id", "export_file")}
        assert got == row, line_id


def test_made_up_lines(spark):
    compare(spark, MADE_UP)
    parsed, quarantined = run(spark, MADE_UP)
    assert quarantined == {5: "field_count", 6: "unterminated_quote", 7: "bad_quote", 8: "bad_quote", 9: "field_count", 11: "field_count"}
    good = parsed[2]
    assert good["customer_name"] == 'o\'neil, "jr"'
    assert (good["customer_id"], good["ship_date"], good["unit_price"], good["quantity"]) == (None, None, None, 3)
    assert (good["sales"], good["cost"], good["profit"], good["discount"]) == (100.0, 4.5, -0.5, " 10% ")
    assert parsed[10]["order_id"] == "WEB-5"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_lines_match_plain_reader(spark, scale):
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/raw_order_csv.parquet").collect()]
    compare(spark, lines)


def test_every_line_is_accounted_for(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/raw_order_csv.parquet")
    total = df.count()
    headers = df.where(F.col("line_no") == 1).count()
    parsed, quarantined = valid_orders(parse_lines(df)).count(), quarantined_lines(parse_lines(df)).count()
    header_text = df.where(F.col("line_no") == 1).select(
        "export_file", F.regexp_replace("line", "^\ufeff", "").alias("header")
    )
    repeats = df.where(F.col("line_no") != 1).join(header_text, "export_file").where(F.col("line") == F.col("header")).count()
    empty = df.where((F.col("line_no") != 1) & (F.col("line") == "")).count()
    assert total == headers + repeats + empty + parsed + quarantined


def test_combined_store_rows_equal_cleaned_orders(spark):
    from compare import diff
    from ordersieve.plans import jobs

    folder = data_dir("sf0.01")
    combined = jobs.combined_sources_audit(spark, folder)
    store = [tuple(r)[1:] for r in combined.where(F.col("source") == "store").collect()]
    assert not diff(store, [tuple(r) for r in jobs.cleaned_orders(spark, folder).collect()])
    assert combined.where(F.col("source") == "web").count() > 0
