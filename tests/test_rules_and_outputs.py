"""Rules-sheet parameters, written outputs and laws that tie the outputs together."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from frames import raw_frame
from ordersieve.operators.kpis import exact_sum
from ordersieve.plans import jobs
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.workspace import job_dir
from ordersieve.schemas import BUSINESS_RULES_SCHEMA, CLEANED_COLUMNS, high_discount_label
from ordersieve.sources.orders import SchemaMismatchError, read_raw_orders, scan_orders
from ordersieve.plans.rule_preview import preview_rule_change
from ordersieve.sources.rules_sheet import RuleParameters, RuleSheetError, compile_rules, read_business_rules, rule_parameters

RULES = [
    (1, "region", "fill", "fill_and_flag", "Unknown"),
    (2, "ship_mode", "fill", "fill_and_flag", "Unknown"),
    (6, "discount", "threshold", "flag", "0.40"),
    (9, "sales", "tolerance", "flag", "0.01"),
    (10, "profit", "tolerance", "flag", "0.01"),
    (11, "order_status", "filter", "filter", "Completed"),
]


def test_rule_parameters_and_label(spark):
    params = rule_parameters(spark.createDataFrame(RULES, BUSINESS_RULES_SCHEMA))
    assert params == RuleParameters("Unknown", "Unknown", 0.40, 0.01, 0.01, "Completed")
    raw = scan_orders(read_raw_orders(spark, f"{data_dir('sf0.001')}/raw_orders.parquet"))
    labels = [r.Metric for r in OrderAudit(raw, params=params).quality_report(["invalid_discount_summary"]).collect()]
    assert "Unusually high discount (>40%) flagged" in labels


@pytest.mark.parametrize("broken", [
    [r for r in RULES if r[0] != 10],
    [r if r[0] != 10 else (10, "profit", "tolerance", "flag", None) for r in RULES],
    [r if r[0] != 6 else (6, "discount", "threshold", "flag", "half") for r in RULES],
])
def test_missing_or_unreadable_rule_fails(spark, broken):
    with pytest.raises(RuleSheetError):
        rule_parameters(spark.createDataFrame(broken, BUSINESS_RULES_SCHEMA))


def test_sheet_values_reproduce_quality_summary(spark):
    folder = data_dir("sf0.001")
    assert sorted(jobs.rule_sheet_audit(spark, folder).collect()) == sorted(jobs.quality_summary(spark, folder).collect())


def test_mistyped_input_is_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").withColumn("quantity", F.col("quantity").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_raw_orders(spark, path)


def test_full_audit_writes_all_outputs_and_rerun_replaces(spark, scratch_dir):
    source = f"{data_dir('sf0.001')}/raw_orders.parquet"
    out = os.path.join(scratch_dir, "out")
    first = {r.output_name: r.row_count for r in jobs.run_order_audit(spark, source, out, os.path.join(scratch_dir, "w1")).collect()}
    second = {r.output_name: r.row_count for r in jobs.run_order_audit(spark, source, out, os.path.join(scratch_dir, "w2")).collect()}
    assert first == second
    assert len(first) == 18
    assert [first[n] for n in jobs.SUMMARY_NAMES] == [4, 4, 3, 3, 4, 2, 3]
    written = spark.read.parquet(os.path.join(out, "cleaned_orders"))
    assert written.columns == CLEANED_COLUMNS
    assert dict(written.dtypes)["order_date"] == "date"
    assert written.count() == first["cleaned_orders"] == jobs.cleaned_orders(spark, data_dir("sf0.001")).count()


def test_ambiguous_dates_against_python(spark):
    import datetime as dt
    import re

    folder = data_dir("sf0.01")
    got = {(r.row_id, r.column_name): (r.parsed_date, r.swapped_date) for r in jobs.ambiguous_dates(spark, folder).collect()}
    want = {}
    for r in spark.read.parquet(f"{folder}/raw_orders.parquet").select("row_id", "order_date", "ship_date").collect():
        for column in ("order_date", "ship_date"):
            text = " ".join((getattr(r, column) or "").split())
            slash = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
            hyphen = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", text)
            if slash:
                month, day, year = map(int, slash.groups())
            elif hyphen:
                day, month, year = map(int, hyphen.groups())
            else:
                continue
            if day > 12 or month > 12 or day == month:
                continue
            want[(r.row_id, column)] = (dt.date(year, month, day), dt.date(year, day, month))
    assert got == want


def test_one_huge_amount_leaves_the_other_cents_exact(spark):
    amounts = spark.createDataFrame([(0.1,)] * 10 + [(1e32,), (-1e32,)], "amount double")
    assert amounts.agg(exact_sum(F.col("amount"))).first()[0] == 1.0


def test_long_rules_sheet_is_read(spark):
    used = [(1, "No region"), (2, "No mode"), (6, "0.29"), (9, "0.01"), (10, "5"), (11, "Completed")]
    sheet = spark.createDataFrame(used + [(n, None) for n in range(12, 3000)], "rule_no int, parameter string")
    parameters = rule_parameters(sheet)
    assert parameters == RuleParameters("No region", "No mode", 0.29, 0.01, 5.0, "Completed")
    assert "(>29%)" in high_discount_label(parameters.high_discount_threshold)


def test_cleaned_orders_are_written_and_replaced(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = jobs.cleaned_orders(spark, folder).count()
    assert jobs.cleaned_orders(spark, folder).count() == first
    assert spark.read.parquet(f"{job_dir(spark, 'cleaned_orders')}/cleaned_orders").count() == first


def test_present_sheet_compiles_to_the_defaults(spark):
    sheet = read_business_rules(spark, f"{data_dir('sf0.001')}/business_rules.parquet")
    assert compile_rules(sheet) == RuleParameters()
    assert compile_rules(sheet.limit(0)) == RuleParameters()


def test_changed_and_added_rules_take_effect(spark):
    def sheet(*rows):
        return spark.createDataFrame([(n, field, "made up for the test", action, parameter) for n, field, action, parameter in rows], BUSINESS_RULES_SCHEMA)

    changed = sheet(
        (15, "segment", "fill_and_flag", None), (5, "discount", "flag", "-0.1"), (4, "discount", "fill_and_flag", "0.05"),
        (7, "order_date", "parse_and_flag", "%d/%m/%Y|%Y.%m.%d"), (6, "discount", "flag", "half"), (14, "city", "fill_and_flag", "Nowhere"),
    )
    rules = compile_rules(changed)
    assert rules == RuleParameters(discount_fill=0.05, lowest_discount=-0.1, date_layouts=("%d/%m/%Y", "%Y.%m.%d"), further_fills=(("city", "Nowhere"), ("segment", "Unknown")))
    money = dict(quantity=1, unit_price=100.0, sales=1.0, cost=1.0, profit=1.0)
    rows = [money | {"order_date": "31/12/2024", "ship_date": "2025.1.2"}, {"order_date": "2024-05-01", "discount": "-0.05", "city": "elm"}, {"discount": "-0.2"}]
    got = OrderAudit(scan_orders(raw_frame(spark, rows)), params=rules).rows.orderBy("row_id").collect()
    assert (got[0].shipping_delay_days, got[0].cleaned_discount, got[0].calculated_sales) == (2, 0.05, 95.0)
    assert [r.unparseable_order_date for r in got] == [False, True, True]
    assert [r.negative_discount for r in got] == [False, False, True]
    assert [(r.city, r.missing_city, r.segment, r.missing_segment) for r in got][:2] == [("Nowhere", True, "Unknown", True), ("Elm", False, "Unknown", True)]
    for bad in ((14, "quantity", "fill_and_flag", "1"), (14, "city", "report", "x")):
        with pytest.raises(RuleSheetError, match="no known kind"):
            compile_rules(sheet(bad))


def test_unchanged_sheet_changes_no_flag(spark, scratch_dir):
    sheet = read_business_rules(spark, f"{data_dir('sf0.001')}/business_rules.parquet")
    rows = [{"order_id": "1"}, {"order_id": "1"}, {"order_id": "2", "region": "East"}]
    preview = preview_rule_change(scan_orders(raw_frame(spark, rows)), sheet, sheet.orderBy(F.desc("rule_no")), scratch_dir).collect()
    assert len(preview) == 14 and all(r.present_rows == r.changed_rows and r.gained_rows == r.lost_rows == 0 for r in preview)
    assert {r.flag: r.present_rows for r in preview}["missing_region"] == 2
