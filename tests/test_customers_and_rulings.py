"""Retention, missing exports and reviewers' rulings, by hand-worked rows."""

from __future__ import annotations

import datetime as dt

from frames import raw_frame
from ordersieve.operators.analysis import missing_exports
from ordersieve.operators.customers import customer_retention
from ordersieve.operators.duplicates import variant_key
from ordersieve.operators.rulings import rulings_in_force, rulings_on_variants
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.jobs import settle_reviewed_orders
from ordersieve.sources.orders import scan_orders

ORDER = dict(
    order_id="O1", order_date="2024-01-31", customer_id="C1", region="East", ship_mode="Air", discount="0", ship_date="2024-02-09",
    quantity=1, unit_price=10.0, sales=10.0, cost=4.0, profit=6.0, order_status="Completed", payment_status="Paid",
)


def test_retention_counts_months_from_the_first_completed_order(spark):
    rows = [
        ORDER,
        ORDER | {"order_id": "O2", "order_date": "2024-01-02"},
        ORDER | {"order_id": None, "order_date": "2024-03-01", "unit_price": None},
        ORDER | {"order_id": "O3", "customer_id": "c1"},
        ORDER | {"order_id": "O4", "customer_id": "C2", "order_date": "2023-12-31", "order_status": "Returned"},
        ORDER | {"order_id": "O5", "customer_id": "C2", "order_date": "2025-02-28"},
        ORDER | {"order_id": "O6", "customer_id": None},
        ORDER | {"order_id": "O7", "order_date": "soon"},
    ]
    got = customer_retention(OrderAudit(scan_orders(raw_frame(spark, rows))).cleaned())
    january, february = dt.date(2024, 1, 1), dt.date(2025, 2, 1)
    assert sorted(map(tuple, got.collect())) == [
        (january, 0, 2, 2, 1.0, 3, 30.0),
        (january, 2, 2, 1, 0.5, 0, 0.0),
        (february, 0, 1, 1, 1.0, 1, 10.0),
    ]
    assert customer_retention(OrderAudit(scan_orders(raw_frame(spark, rows))).cleaned().limit(0)).count() == 0


def test_missing_exports_are_runs_between_exports(spark):
    days = [("a_1", 1), ("a_2", 1), ("a_3", 2), ("a_4", 5), ("a_5", 7), ("b", 3), ("b", 4), ("_x", 1), ("_y", 3)]
    rows = [{"export_file": f, "exported_at": dt.datetime(2024, 3, d, 23, 59)} for f, d in days]
    march = [dt.date(2024, 3, d) for d in range(1, 8)]
    assert sorted(map(tuple, missing_exports(raw_frame(spark, rows)).collect())) == [
        ("", march[1], march[1], 1),
        ("a", march[2], march[3], 2),
        ("a", march[5], march[5], 1),
    ]


def test_rulings_settle_orders_until_they_change(spark, scratch_dir):
    ruled_at = dt.datetime(2024, 7, 1)
    before, after = ruled_at - dt.timedelta(days=1), ruled_at

    def order(order_id, city, exported_at):
        return ORDER | {"order_id": order_id, "city": city, "exported_at": exported_at}

    rows = [
        order("settled", "Elm", before), order("settled", "Oak", before), order("settled", "Oak", after),
        order("changed", "Elm", before), order("changed", "Oak", before), order("changed", "Ash", after),
        order("gone", "Elm", before), order("gone", "Oak", before),
        order("unruled", "Elm", before), order("unruled", "Oak", before),
        order("single", "Elm", before), order(None, "Elm", before), order(None, "Oak", before),
    ]
    orders = scan_orders(raw_frame(spark, rows))
    variants = {(r.order_id, r.city): r.accepted for r in OrderAudit(orders).rows.select("order_id", "city", variant_key().alias("accepted")).collect()}
    accepted = [("settled", ruled_at - dt.timedelta(days=9), "Elm"), ("settled", ruled_at, "Oak"), ("changed", ruled_at, "Oak")]
    rulings = [(i, at, variants[i, city]) for i, at, city in accepted] + [("gone", ruled_at, variants["single", "Elm"]), ("unknown", ruled_at, variants["single", "Elm"])]
    key = OrderAudit(orders).rows.select(variant_key().alias("k")).schema["k"].dataType.simpleString()
    frame = spark.createDataFrame(rulings, f"order_id string, ruled_at timestamp_ntz, accepted {key}")

    got = settle_reviewed_orders(orders, frame, scratch_dir)
    conflict = "conflicting_duplicate_order_id"
    assert {(r.order_id, r.city, r.data_quality_flag, r.review) for r in got.collect()} == {
        ("settled", "Oak", "exact_duplicate_row", "settled"),
        *(("changed", city, conflict, "reopened") for city in ("Elm", "Oak", "Ash")),
        *(("gone", city, conflict, "reopened") for city in ("Elm", "Oak")),
        *(("unruled", city, conflict, "open") for city in ("Elm", "Oak")),
        ("single", "Elm", "OK", None), (None, "Elm", "OK", None), (None, "Oak", "OK", None),
    }
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_orders")
    assert [(r.order_id, r.city) for r in rejected.collect()] == [("settled", "Elm")]


def test_variants_know_when_they_were_first_exported(spark):
    """Rulings follow from the variant table, without another look at the rows."""
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 1)
    rows = [ORDER | {"exported_at": late}, ORDER | {"exported_at": early}, ORDER | {"city": "Oak", "exported_at": late}]
    audit = OrderAudit(scan_orders(raw_frame(spark, rows)), least=["exported_at"])
    assert {(r.city, r.least_exported_at) for r in audit.variant_summary.collect()} == {(None, early), ("Oak", late)}
    ruled = audit.rows.where("city = 'Oak'").select("order_id", variant_key().alias("accepted"))
    ruled = ruled.selectExpr("order_id", "timestamp_ntz '2024-09-01 00:00:00' AS ruled_at", "accepted")
    assert rulings_on_variants(audit.variant_summary, ruled).collect() == rulings_in_force(audit.rows, ruled).collect()
