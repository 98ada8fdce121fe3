"""Empty input and a row whose every business value is missing."""

from __future__ import annotations

from frames import raw_frame
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.jobs import kpi_tables
from ordersieve.schemas import ALL_FLAGS
from ordersieve.sources.orders import scan_orders


def test_empty_input(spark):
    audit = OrderAudit(scan_orders(raw_frame(spark, [])))
    assert audit.cleaned().count() == 0
    report = audit.quality_report().collect()
    assert len(report) == 23 and all(r.Count == 0 for r in report)
    assert audit.flagged_rows().count() == 0
    assert all(df.count() == 0 for df in kpi_tables(audit.cleaned()).values())


def test_all_missing_row(spark):
    # A made-up row with nothing but its row id.
    audit = OrderAudit(scan_orders(raw_frame(spark, [{"row_id": 1}, {"row_id": 2}])))
    rows = audit.rows_with_flags().orderBy("row_id").collect()
    assert [r.kept for r in rows] == [True, False]
    first = rows[0]
    raised = [f for f in ALL_FLAGS if first[f]]
    assert raised == [
        "missing_region",
        "missing_ship_mode",
        "missing_discount_unresolved",
        "unparseable_order_date",
        "unparseable_ship_date",
        "non_completed_order",
        "exact_duplicate_row",
    ]
    assert (first.region, first.ship_mode, first.calculated_sales, first.profit_margin) == ("Unknown", "Unknown", None, None)
    counts = {r.Metric: r.Count for r in audit.quality_report().collect()}
    assert counts["Total raw rows"] == 2 and counts["Rows remaining after dedup"] == 1
    assert counts["Conflicting duplicate order_ids (same ID, different data)"] == 0
    kpis = kpi_tables(audit.cleaned())
    assert kpis["sales_by_region"].count() == 0  # not completed
    assert [tuple(r) for r in kpis["order_status_by_region_long"].collect()] == []
