"""Erasing long inactive customers from the persistent table. All names are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from frames import raw_frame
from ordersieve.sources.orders import scan_orders
from ordersieve.streaming.merge_table import MergeTable

ORDER = dict(order_id="O1", order_date="2022-01-05", region="East", quantity=1, unit_price=10.0, order_status="Completed", row_id=1)
OLD, NEW = dt.datetime(2023, 2, 28, 8), dt.datetime(2024, 2, 29, 8)


def export(spark, name, rows):
    return scan_orders(raw_frame(spark, [ORDER | {"export_file": name} | r for r in rows]))


def people(table):
    return sorted((r.order_id, r.customer_id or "", r.customer_name or "") for r in table.cleaned().collect())


def flags(table):
    return sorted((r.order_id, r.data_quality_flag) for r in table.cleaned().collect())


def test_identities_go_and_copies_are_still_recognized(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    gone = {"customer_id": "C-gone", "customer_name": "Ada Moss", "exported_at": OLD - dt.timedelta(seconds=1)}
    stays = {"customer_id": "C-stays", "customer_name": "Bo Reed", "exported_at": OLD}
    nobody = {"order_id": "O4", "customer_name": "Cy Lund", "exported_at": OLD - dt.timedelta(days=99)}
    old = export(spark, "old", [gone, gone | {"row_id": 2, "customer_name": "A. Moss"}, stays | {"order_id": "O2", "row_id": 3}, nobody | {"row_id": 4}])
    withdrawn = export(spark, "withdrawn", [gone | {"order_id": "O9", "row_id": 9}])
    new = export(spark, "new", [{"order_id": "O5", "row_id": 5, "customer_id": "C-new", "exported_at": NEW}])

    table = MergeTable(spark, folder, identity_key="k")
    for rows in (old, withdrawn, new):
        assert table.merge(rows)
    assert table.withdraw(spark.createDataFrame([("withdrawn",)], "export_file string"))
    before = flags(table)
    assert table.expire_customers()
    expected = [("O1", "", ""), ("O1", "", ""), ("O2", "C-stays", "Bo Reed"), ("O4", "", "Cy Lund"), ("O5", "C-new", "")]
    assert people(table) == expected and flags(table) == before
    assert people(MergeTable(spark, folder)) == expected
    assert table.cleaned(through="old").count() == 4

    stored = spark.read.parquet(*glob.glob(f"{folder}/state/part=*"))
    assert stored.where(F.col("customer_id").isin("C-gone") | F.col("customer_name").rlike("Moss")).isEmpty()
    assert not table.expire_customers() and not table.merge(old)

    # A copy of an erased row and a new order of the same customer.
    with pytest.raises(ValueError):
        MergeTable(spark, folder).merge(export(spark, "late", [gone]))
    late = export(spark, "late", [gone | {"row_id": 6, "exported_at": NEW}, gone | {"order_id": "O7", "row_id": 7, "exported_at": NEW}])
    assert table.merge(late)
    assert people(table) == sorted([*expected, ("O7", "C-gone", "Ada Moss")])
    assert ("O1", "exact_duplicate_row; conflicting_duplicate_order_id") in [(i, f[f.index("exact"):]) for i, f in flags(table) if "exact" in f]


def test_parts_of_earlier_runs_are_listed_not_deleted(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    rows = [{"customer_id": "C1", "exported_at": OLD - dt.timedelta(days=1)}, {"order_id": "O2", "row_id": 2, "exported_at": NEW}]
    MergeTable(spark, folder).merge(export(spark, "a", rows))
    table = MergeTable(spark, folder, identity_key="k")
    assert table.expire_customers() and people(table) == [("O1", "", ""), ("O2", "", "")]
    assert [glob.glob(r.path) for r in table.replaced_parts().collect()] == [[table.replaced_parts().first().path]]
    with pytest.raises(ValueError):
        MergeTable(spark, folder).expire_customers()


def test_an_empty_table_has_nobody_to_expire(spark, scratch_dir):
    assert not MergeTable(spark, f"{scratch_dir}/table", identity_key="k").expire_customers()
