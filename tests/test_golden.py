"""A hand-worked table of fourteen rows that raises every flag at least once.

Each row is a base order with a few changes; the expected flag texts, money
and KPI values were worked out by hand from the cleaning rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import raw_frame
from ordersieve.operators import analysis
from ordersieve.operators.cleaning import parse_dates
from ordersieve.operators.kpis import completed_orders
from ordersieve.operators.reports import ROW_SUMMARIES
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.jobs import kpi_tables
from ordersieve.sources.orders import scan_orders

BASE = dict(
    order_date="21 Jul 2024", ship_date="2024-07-24", customer_id="C1", customer_name="ann o'neil",
    segment="consumer", region="NORTH", state="ohio", city="akron", category="Office  Supplies",
    sub_category="paper", product_name="a4 ream", ship_mode="  Second Class ", quantity=2, unit_price=100.0,
    discount="0.1", sales=180.0, cost=120.0, profit=60.0, payment_status="paid", order_status="completed",
)
CHANGES = [
    ("O1", {}),
    ("O2", {"region": None, "ship_mode": None}),
    ("O3", {"discount": None}),
    ("O4", {"discount": None, "cost": None}),
    ("O5", {"discount": "70%", "sales": 60.0, "profit": -60.0}),
    ("O6", {"discount": "-0.19", "sales": 238.0, "profit": 118.0}),
    ("O7", {"ship_date": "07/19/2024"}),
    ("O8", {"order_date": "soon"}),
    ("O9", {"discount": "100%", "sales": 0.0, "profit": -120.0}),
    ("O10", {"order_status": "CANCELLED", "payment_status": "refunded"}),
    ("O11", {}),
    ("O11", {"order_date": "21-07-2024", "region": " north", "discount": "10%"}),
    ("O11", {"sales": 190.0, "order_status": "returned"}),
    ("O12", {"ship_date": None, "order_status": None, "payment_status": "failed"}),
]
EXPECTED_FLAGS = [
    "OK",
    "missing_region; missing_ship_mode",
    "missing_discount_filled_as_zero; sales_mismatch_vs_reported; profit_mismatch_vs_reported",
    "missing_discount_unresolved",
    "unusually_high_discount",
    "negative_discount",
    "ship_before_order",
    "unparseable_order_date",
    "unusually_high_discount",
    "non_completed_order",
    "exact_duplicate_row; conflicting_duplicate_order_id",
    "exact_duplicate_row; conflicting_duplicate_order_id",
    "sales_mismatch_vs_reported; non_completed_order; conflicting_duplicate_order_id",
    "unparseable_ship_date; non_completed_order",
]
EXPECTED_MONEY = [
    (180, 60, 0.3333), (180, 60, 0.3333), (200, 80, 0.4), (None, None, None), (60, -60, -1.0), (238, 118, 0.4958),
    (180, 60, 0.3333), (180, 60, 0.3333), (0, -120, None), (180, 60, 0.3333), (180, 60, 0.3333), (180, 60, 0.3333),
    (180, 60, 0.3333), (180, 60, 0.3333),
]
EXPECTED_COUNTS = {
    "Missing region (filled as Unknown)": 1,
    "Missing ship_mode (filled as Unknown)": 1,
    "Missing discount filled as 0": 1,
    "Missing discount unresolved (other fields also invalid)": 1,
    "Total raw rows": 14,
    "Exact duplicate rows removed": 1,
    "Rows remaining after dedup": 13,
    "Conflicting duplicate order_ids (same ID, different data)": 1,
    "Negative discount values flagged": 1,
    "Unusually high discount (>50%) flagged": 2,
    "Discount stored as percent-string (e.g. '70%') normalized": 3,
    "Unparseable order_date": 1,
    "Unparseable ship_date": 1,
    "Ship date earlier than order date (flagged)": 1,
    "Completed orders": 11,
    "Cancelled orders": 1,
    "Returned orders": 1,
    "Non-completed orders excluded from completed-sales KPIs": 3,
    "Rows where reported sales != calculated_sales": 2,
    "Rows where reported profit != calculated_profit": 1,
    "Total rows in cleaned_orders.xlsx": 13,
    "Rows with no quality flag (OK)": 1,
    "Rows with at least one quality flag": 13,
}


@pytest.fixture(scope="module")
def audit(spark):
    rows = [{**BASE, **changes, "order_id": oid, "row_id": i + 1} for i, (oid, changes) in enumerate(CHANGES)]
    return OrderAudit(scan_orders(raw_frame(spark, rows)))


def test_flag_texts_and_money(audit):
    rows = audit.rows_with_flags().orderBy("row_id").collect()
    assert [r.data_quality_flag for r in rows] == EXPECTED_FLAGS
    money = [(r.calculated_sales, r.calculated_profit, r.profit_margin) for r in rows]
    assert money == [tuple(None if v is None else float(v) for v in m) for m in EXPECTED_MONEY]
    assert [r.kept for r in rows] == [True] * 11 + [False] + [True] * 2


def test_standardized_values(audit):
    row = audit.rows.where(F.col("row_id") == 1).first()
    assert (row.customer_name, row.segment, row.region, row.category, row.ship_mode, row.order_status) == (
        "Ann O'Neil", "Consumer", "North", "Office Supplies", "Second Class", "Completed",
    )
    second = audit.rows.where(F.col("row_id") == 2).first()
    assert (second.region, second.ship_mode) == ("Unknown", "Unknown")


def test_quality_counts(audit):
    report = {r.Metric: r.Count for r in audit.quality_report().collect()}
    assert report == EXPECTED_COUNTS


def test_flagged_rows(audit):
    assert audit.flagged_rows().count() == 12


def test_cleaned_matches_kept_rows(audit):
    from_variants = sorted(tuple(r) for r in audit.cleaned().collect())
    kept = audit.rows_with_flags().where("kept").select(*audit.cleaned().columns)
    assert from_variants == sorted(tuple(r) for r in kept.collect())


def test_kpis(audit):
    kpis = {name: df.collect() for name, df in kpi_tables(audit.cleaned()).items()}
    by_region = {r.region: r for r in kpis["sales_by_region"]}
    north, unknown = by_region["North"], by_region["Unknown"]
    assert (north.total_calculated_sales, north.total_calculated_profit, north.order_count) == (1218.0, 258.0, 9)
    assert north.avg_profit_margin == pytest.approx(1.229 / 7)
    assert (unknown.total_calculated_sales, unknown.total_calculated_profit, unknown.order_count) == (180.0, 60.0, 1)
    for name in ("sales_by_category", "sales_by_subcategory", "profit_margin_by_segment"):
        (only,) = kpis[name]
        assert (only.total_calculated_sales, only.total_calculated_profit, only.order_count) == (1398.0, 318.0, 10)
        assert only.avg_profit_margin == pytest.approx(1.5623 / 8)
    assert [tuple(r) for r in kpis["sales_by_month"]] == [(2024, 7, 1218.0, 258.0, 9)]
    assert [tuple(r) for r in kpis["shipping_by_mode"]] == [("Second Class", 2.375, 9), ("Unknown", 3.0, 1)]
    assert [tuple(r) for r in kpis["order_status_by_region"]] == [("North", 1, 1)]
    assert [tuple(r) for r in kpis["payment_status_by_region"]] == [("North", 1, 0, 1)]
    assert sorted(tuple(r) for r in kpis["order_status_by_region_long"]) == [("North", "Cancelled", 1), ("North", "Returned", 1)]


def test_row_summaries_need_no_grouping(audit):
    report = audit.quality_report(ROW_SUMMARIES)
    assert {r.Metric: r.Count for r in report.collect()}.items() <= EXPECTED_COUNTS.items()
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Aggregate [" in plan and "Join" not in plan


def test_discount_distribution(audit):
    rows = analysis.discount_distribution(completed_orders(audit.cleaned())).collect()
    assert {r.bucket: r.row_count for r in rows} == {
        "negative": 1, "0": 1, "up to 0.25": 5, "up to 0.50": 0, "above 0.50": 2, "missing": 1,
    }


def test_issue_hotspots(audit):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.issue_hotspots(audit.rows_with_flags()).collect()}
    assert rows["missing_region", "region", "Unknown"] == (1, 1, 1.0, 14.0)
    assert rows["missing_region", "region", "North"] == (13, 0, 0.0, 0.0)
    assert rows["non_completed_order", "order_status", None] == (1, 1, 1.0, pytest.approx(14 / 3))
    assert rows["exact_duplicate_row", "export_month", "2024-08"] == (14, 2, pytest.approx(1 / 7), 1.0)


def test_customer_master(audit):
    cleaned = audit.cleaned().withColumn("source", F.when(F.col("order_id") == "O1", "web").otherwise("store"))
    day = dt.date(2024, 7, 21)
    (only,) = analysis.customer_master(cleaned).collect()
    assert tuple(only) == ("C1", "Ann O'Neil", "Consumer", 9, 1, 1398.0, 318.0, day, day)


def test_late_exports(spark):
    exports = [("31 Jan 2024", dt.datetime(2024, 2, 29, 23)), ("2024-01-31", dt.datetime(2024, 3, 1)), ("soon", dt.datetime(2024, 3, 2))]
    raw = raw_frame(spark, [{"order_date": date, "exported_at": at} for date, at in exports])
    rows = analysis.late_export_summary(parse_dates(scan_orders(raw))).collect()
    assert sorted(tuple(r) for r in rows) == [(2024, 2, "store00", 1, 0, 0), (2024, 3, "store00", 2, 1, 1)]
