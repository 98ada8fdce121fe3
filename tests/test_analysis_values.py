"""Analyses over one small table, with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import raw_frame
from ordersieve.operators import analysis
from ordersieve.operators.duplicates import cleaned_from_variants
from ordersieve.operators.kpis import completed_orders, grouped_sales, without_payments
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.jobs import combined_orders
from ordersieve.schemas import BUSINESS_COLUMNS
from ordersieve.sources.orders import scan_orders, scanned_orders

ORDER = dict(
    order_id="A", order_date="2024-01-05", ship_date="2024-01-06", customer_id="C1", customer_name="ann lee", segment="Consumer",
    region="East", category="Furniture", ship_mode="First Class", quantity=2, unit_price=50.0, discount="10%", sales=90.0, cost=60.0, profit=30.0,
    payment_status="Paid", order_status="Completed",
)
ROWS = [
    ORDER,  # 1: calculated sales 90, profit 30
    ORDER | {"customer_name": " Ann  Lee "},  # 2: a copy of 1 once it is cleaned
    ORDER | {"sales": 95.0},  # 3: another variant of the order; reported sales are 5 too high
    ORDER | {"order_id": "B", "customer_name": "Bo", "discount": "0.9", "sales": 90.0, "profit": 5.0},  # 4: sales 10, profit -50, high discount
    ORDER | {"order_id": "C", "customer_id": "C2", "region": "West", "discount": "0", "sales": 100.0, "profit": 40.0, "payment_status": "Failed"},  # 5
    ORDER | {"order_id": "D", "region": "  ", "order_status": "returned", "customer_id": None},  # 6
]


@pytest.fixture(scope="module")
def audit(spark):
    return OrderAudit(scan_orders(raw_frame(spark, ROWS)))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_scan_keeps_values_and_order(spark):
    rows = [{"row_id": 7, "region": " NA", "city": "NA", "state": "n/a", "discount": "None", "sales": float("nan"), "cost": 0.0}]
    got = scanned_orders(raw_frame(spark, rows)).first().asDict()
    assert list(got) == ["row_id", *BUSINESS_COLUMNS]
    assert {k: v for k, v in got.items() if v is not None} == {"row_id": 7, "region": " NA", "cost": 0.0}


def test_unexplained_mismatches(audit):
    # Row 4 fails as well, but its discount explains it.
    assert rows_of(analysis.unexplained_mismatches(audit.rows)) == [(3, "A", 0.1, 95.0, 90.0, 30.0, 30.0)]


def test_duplicate_overlap_and_rates(audit):
    assert rows_of(analysis.duplicate_overlap(audit.variants)) == [("A",)]
    rates = {flag: (rows, share) for flag, rows, share in rows_of(analysis.issue_rates(audit.variants))}
    raised = {f: v for f, v in rates.items() if v[0]}
    half, third, sixth = (3, 0.5), (2, 2 / 6), (1, 1 / 6)
    assert len(rates) == 14 and raised == {
        "unusually_high_discount": sixth, "sales_mismatch_vs_reported": third, "profit_mismatch_vs_reported": sixth,
        "non_completed_order": sixth, "exact_duplicate_row": third, "conflicting_duplicate_order_id": half,
    }


def test_names_and_standardization(audit):
    assert rows_of(analysis.customer_name_consistency(audit.cleaned())) == [("C1", 2, ["Ann Lee", "Bo"], 3)]
    changes = {r[0]: r[1:] for r in rows_of(analysis.standardization_changes(audit.scanned))}
    assert (changes["customer_name"], changes["region"], changes["order_status"], changes["city"]) == ((5, 0, 0), (1, 1, 0), (1, 0, 0), (0, 0, 6))


def test_regional_money(audit):
    completed = completed_orders(audit.cleaned())
    margins = {r[:2]: r[2:] for r in rows_of(analysis.weighted_margin_by_group(completed))}
    assert margins["region", "East"] == (190.0, 10.0, 10.0 / 190.0) and margins["region", "West"] == (100.0, 40.0, 0.4)
    assert margins["category", "Furniture"] == (290.0, 50.0, 50.0 / 290.0)
    flagged = completed_orders(cleaned_from_variants(audit.variants, with_flags=True))
    assert rows_of(analysis.reported_vs_calculated_by_region(flagged)) == [("East", 275.0, 65.0, 190.0, 10.0, -85.0, 2), ("West", 100.0, 40.0, 100.0, 40.0, 0.0, 0)]
    assert [r.region for r in grouped_sales(without_payments(completed, ["Failed", "Refunded"]), ["region"]).collect()] == ["East"]


def test_copies_across_store_and_web_shop(spark):
    store = raw_frame(spark, [ORDER | {"row_id": 9}, ORDER | {"row_id": 8, "order_id": "S"}])
    web = raw_frame(spark, [ORDER | {"row_id": 1}, ORDER | {"row_id": 2, "order_id": "W"}, ORDER | {"row_id": 3, "order_id": "W"}]).withColumnRenamed("row_id", "line_id")
    audit = OrderAudit(scan_orders(combined_orders(store, web)), order_col="source_order")
    kept = audit.rows_with_flags().where("kept").select("order_id", F.col("source_order").cast("string"), "exact_duplicate_row")
    assert sorted(rows_of(kept)) == [("A", "9", True), ("S", "8", False), ("W", "10000000000000000002", True)]
