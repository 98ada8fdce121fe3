"""Duplicate and conflict rules on the patterns they must tell apart.

Each letter is one row of the same order id; equal letters are equal after
cleaning (different raw spellings of the same values).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import raw_frame
from ordersieve.operators.analysis import conflicting_ids_any_variant, duplicate_pattern_census
from ordersieve.plans.audit import OrderAudit
from ordersieve.sources.orders import scan_orders

VARIANT_A = dict(order_date="21 Jul 2024", ship_date="2024-07-24", customer_id="C1", region="North", quantity=1,
                 unit_price=10.0, discount="0.1", sales=9.0, cost=5.0, profit=4.0, order_status="Completed")
# The same cleaned values typed differently: layout, case, padding, percent form.
VARIANT_A_RESPELLED = dict(VARIANT_A, order_date="07/21/2024", region="  north ", discount="10%",
                           order_status="COMPLETED")
VARIANT_B = dict(VARIANT_A, sales=19.0, order_status="Returned")

PATTERNS = {
    "A": [VARIANT_A],
    "AA": [VARIANT_A, VARIANT_A_RESPELLED],
    "AA_null": [dict(VARIANT_A, city=None), dict(VARIANT_A_RESPELLED, city=None)],
    "AB": [VARIANT_A, VARIANT_B],
    "AAB": [VARIANT_A, VARIANT_B, VARIANT_A_RESPELLED],
    "AABB": [VARIANT_A, VARIANT_B, VARIANT_A_RESPELLED, VARIANT_B],
    "ABB": [VARIANT_B, VARIANT_A, VARIANT_B],
}
# pattern -> (exact flags in row order, conflict, rows kept)
EXPECTED = {
    "A": ([False], False, 1),
    "AA": ([True, True], False, 1),
    "AA_null": ([True, True], False, 1),
    "AB": ([False, False], True, 2),
    "AAB": ([True, False, True], True, 2),
    "AABB": ([True, True, True, True], False, 2),
    "ABB": ([True, False, True], True, 2),
}


def pattern_frame(spark):
    rows, row_id = [], 0
    for name, members in PATTERNS.items():
        for member in members:
            row_id += 1
            rows.append({**member, "order_id": f"ID-{name}", "row_id": row_id})
    # Two different rows without an id never conflict.
    rows.append({**VARIANT_A, "order_id": None, "row_id": 100})
    rows.append({**VARIANT_B, "order_id": None, "row_id": 101})
    return raw_frame(spark, rows)


@pytest.fixture(scope="module")
def flagged_rows(spark):
    audit = OrderAudit(scan_orders(pattern_frame(spark)))
    return audit, audit.rows_with_flags().orderBy("row_id").collect()


@pytest.mark.parametrize("pattern", list(PATTERNS))
def test_pattern(flagged_rows, pattern):
    _, rows = flagged_rows
    mine = [r for r in rows if r.order_id == f"ID-{pattern}"]
    exact, conflict, kept = EXPECTED[pattern]
    assert [r.exact_duplicate_row for r in mine] == exact
    assert {r.conflicting_duplicate_order_id for r in mine} == {conflict}
    assert sum(r.kept for r in mine) == kept
    # The first row of every variant is the one kept.
    assert mine[0].kept


def test_null_ids_never_conflict(flagged_rows):
    _, rows = flagged_rows
    nulls = [r for r in rows if r.order_id is None]
    assert [r.conflicting_duplicate_order_id for r in nulls] == [False, False]
    assert [r.kept for r in nulls] == [True, True]


def test_any_variant_rule_catches_aabb(spark):
    audit = OrderAudit(scan_orders(pattern_frame(spark)), conflict_rule="any_variant")
    flagged = {r.order_id: r.conflicting_duplicate_order_id for r in audit.variants.collect()}
    assert flagged["ID-AABB"] and flagged["ID-AB"] and not flagged["ID-AA"] and not flagged["ID-A"]
    ids = {r.order_id: (r.variant_count, r.row_count) for r in conflicting_ids_any_variant(audit.variants).collect()}
    assert ids == {"ID-AB": (2, 2), "ID-AAB": (2, 3), "ID-AABB": (2, 4), "ID-ABB": (2, 3)}


def test_pattern_census(flagged_rows):
    audit, _ = flagged_rows
    census = {r.pattern: (r.order_ids, r.rows, r.flagged_conflicting) for r in duplicate_pattern_census(audit.variants).collect()}
    assert census == {"2": (2, 4, False), "1+1": (1, 2, True), "2+1": (2, 6, True), "2+2": (1, 4, False)}


def test_result_does_not_depend_on_partitioning(spark):
    frame = pattern_frame(spark)
    results = []
    for parts in (1, 3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        audit = OrderAudit(scan_orders(frame.repartition(parts)))
        results.append(sorted(tuple(r) for r in audit.rows_with_flags().select("row_id", "data_quality_flag", "kept").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1] == results[2]


def test_hot_key_is_combined(spark):
    """Thousands of copies of one row and thousands of rows without an id."""
    frame = spark.range(6000).select(
        F.col("id").alias("row_id"),
        F.lit("store00_orders_20240801.xlsx").alias("export_file"),
        F.lit("2024-08-01 00:00:00").cast("timestamp_ntz").alias("exported_at"),
        F.when(F.col("id") < 3000, F.lit("HOT")).alias("order_id"),
        F.lit("21 Jul 2024").alias("order_date"),
        F.lit("2024-07-24").alias("ship_date"),
        F.when(F.col("id") >= 3000, F.concat(F.lit("C"), F.col("id").cast("string"))).alias("customer_id"),
    )
    for name in ["customer_name", "segment", "region", "state", "city", "category", "sub_category", "product_name", "ship_mode"]:
        frame = frame.withColumn(name, F.lit("x"))
    frame = frame.select(
        "*", F.lit(1).cast("long").alias("quantity"), F.lit(1.0).alias("unit_price"), F.lit("0").alias("discount"),
        F.lit(1.0).alias("sales"), F.lit(0.5).alias("cost"), F.lit(0.5).alias("profit"),
        F.lit("Paid").alias("payment_status"), F.lit("Completed").alias("order_status"),
    )
    audit = OrderAudit(scan_orders(frame))
    report = {r.Metric: r.Count for r in audit.quality_report(["duplicate_summary"]).collect()}
    assert report["Total raw rows"] == 6000
    assert report["Rows remaining after dedup"] == 3001
    assert report["Conflicting duplicate order_ids (same ID, different data)"] == 0


def test_variant_numbering_spans_partitions(spark, scratch_dir):
    """One id with many variants spread over several sorted partitions is numbered 1..n."""
    from ordersieve.operators.analysis import duplicate_variants

    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = F.when(F.col("id") < 400, F.lit("HOT")).otherwise(F.concat(F.lit("ID-"), (F.col("id") % 50).cast("string")))
        flagged = spark.range(600).select(
            ids.alias("order_id"),
            F.struct((F.col("id") * 7 % 600).alias("_order")).alias("first"),
            F.lit(1).cast("long").alias("variant_rows"),
        )
        id_rows = flagged.groupBy("order_id").agg(F.count(F.lit(1)).alias("id_rows"))
        flagged = flagged.join(id_rows, "order_id")
        rows = duplicate_variants(flagged, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_id = {}
    for r in rows:
        by_id.setdefault(r.order_id, []).append((r.first_row_id, r.variant_no))
    for pairs in by_id.values():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))
    assert len(by_id["HOT"]) == 400
