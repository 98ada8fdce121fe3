"""The persistent merge table and the streaming audit against a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff
from frames import raw_frame
from ordersieve.plans import jobs
from ordersieve.plans.audit import OrderAudit
from ordersieve.schemas import RAW_ORDERS_SCHEMA
from ordersieve.sources.orders import read_raw_orders, scan_orders
from ordersieve.streaming.merge_table import MergeTable
from ordersieve.streaming.order_stream import latest_metrics, merge_batch, run_order_stream


@pytest.fixture(scope="module")
def raw(spark):
    return scan_orders(read_raw_orders(spark, f"{data_dir('sf0.001')}/raw_orders.parquet"))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def rebuilt(raw):
    return rows_of(OrderAudit(raw).cleaned())


def test_merges_equal_rebuild_and_repeat_is_noop(spark, raw, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    files = jobs.export_file_batches(raw, "year")
    years = [r.merge_batch for r in files.select("merge_batch").distinct().orderBy("merge_batch").collect()]
    merged_rows = None
    for year in years:
        batch = raw.join(files.where(F.col("merge_batch") == year).select("export_file"), "export_file", "left_semi")
        assert table.merge(batch)
        merged_rows = batch if merged_rows is None else merged_rows.unionByName(batch)
        rebuild = OrderAudit(merged_rows).cleaned()
        assert not diff(rows_of(table.cleaned()), rows_of(rebuild))
    assert not table.merge(raw)
    assert table.log().select("part").distinct().count() == len(years)
    assert table.log().count() == files.count()


def test_table_as_of_each_file(spark, raw, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    order = [r.export_file for r in jobs.export_file_batches(raw).orderBy("first_exported_at", "export_file").limit(9).collect()]
    for files in (order[:1], order[1:2], order[2:]):
        assert table.merge(raw.where(F.col("export_file").isin(files)))
    for n in (1, 5):
        rebuild = OrderAudit(raw.where(F.col("export_file").isin(order[:n]))).cleaned()
        assert not diff(rows_of(table.cleaned(through=order[n - 1])), rows_of(rebuild))


def test_empty_table(spark, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    assert table.cleaned().count() == 0
    assert {r.Count for r in table.quality_report().collect()} == {0}


def test_uncommitted_part_is_ignored(spark, raw, rebuilt, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    some_files = raw.select("export_file").distinct().orderBy("export_file").limit(40)
    first = raw.join(some_files, "export_file", "left_semi")
    assert table.merge(first)
    assert table.stage(raw)
    assert not diff(rows_of(table.cleaned()), rows_of(OrderAudit(first).cleaned()))
    assert table.merge(raw)
    assert not diff(rows_of(table.cleaned()), rebuilt)


def test_merges_at_the_same_time_keep_all_rows(spark, raw, rebuilt, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    digit = F.pmod(F.xxhash64("export_file"), F.lit(3))
    # Both are staged before either is committed, and share a third of the files.
    one, two = table.stage(raw.where(digit != 0)), table.stage(raw.where(digit != 1))
    table.commit(two)
    table.commit(one)
    assert not diff(rows_of(table.cleaned()), rebuilt)


def test_file_in_two_batches_and_second_stream(spark, raw, rebuilt, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    source = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    third = F.col("row_id") % 3
    merge_batch(table, source.where(third == 0), "stream-a", 0)
    merge_batch(table, source.where(third == 1), "stream-a", 1)
    merge_batch(table, source.where(third == 1), "stream-a", 1)
    merge_batch(table, source.where(third == 2), "stream-b", 0)
    assert not diff(rows_of(table.cleaned()), rebuilt)
    assert not table.merge(raw)


def test_stop_before_reports_is_repaired(spark, raw, rebuilt, scratch_dir, monkeypatch):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    source = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "quality_report", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_batch(table, source, "stream", 0)
    assert table.log().isEmpty()
    merge_batch(table, source, "stream", 0)
    assert not diff(rows_of(table.cleaned()), rebuilt)
    assert not diff(rows_of(latest_metrics(spark, table.table_dir)), rows_of(OrderAudit(raw).quality_report()))


def test_stream_resumes_and_matches_batch(spark, raw, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    source = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").select(
        *[f.name for f in RAW_ORDERS_SCHEMA.fields]
    )
    year = F.year("exported_at")
    years = sorted(r[0] for r in source.select(year).distinct().collect())
    source.where(year == years[0]).coalesce(1).write.parquet(f"{landing}/arrival_0")
    table_dir, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    run_order_stream(spark, f"{landing}/*/*.parquet", table_dir, checkpoint)
    for i, y in enumerate(years[1:], start=1):
        source.where(year == y).coalesce(1).write.parquet(f"{landing}/arrival_{i}")
    table = run_order_stream(spark, f"{landing}/*/*.parquet", table_dir, checkpoint)
    assert sorted(r.batch_id for r in table.log().select("batch_id").distinct().collect()) == list(range(len(years)))
    audit = OrderAudit(raw)
    assert not diff(rows_of(table.cleaned()), rows_of(audit.cleaned()))
    assert not diff(rows_of(latest_metrics(spark, table_dir)), rows_of(audit.quality_report()))


def test_withdrawn_files_leave_and_return(spark, raw, rebuilt, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    assert table.merge(raw)
    bad = raw.select("export_file").distinct().where(F.crc32("export_file") % 3 == 0)
    assert table.withdraw(bad)
    rest = rows_of(OrderAudit(raw.join(bad, "export_file", "left_anti")).cleaned())
    assert not diff(rows_of(table.cleaned()), rest)
    entries = table.log().count()
    assert not table.withdraw(bad) and table.log().count() == entries
    assert table.merge(raw)
    assert not diff(rows_of(table.cleaned()), rebuilt)
    assert not table.merge(raw)
    assert table.withdraw(bad)
    assert not diff(rows_of(table.cleaned()), rest)


def test_withdrawing_a_kept_row_promotes_its_copy(spark, scratch_dir):
    order = dict(order_id="O1", customer_id="C1", discount="0", quantity=1, unit_price=5.0, sales=5.0, cost=1.0, profit=4.0, order_date="2024-01-02", ship_date="2024-01-03", order_status="Completed", ship_mode="x", export_file="a")
    rows = [order | {"region": "Unknown"}, order | {"region": None, "export_file": "b"}, order | {"region": "East", "export_file": "c"}]
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    table.merge(scan_orders(raw_frame(spark, rows)))
    flags = lambda: sorted((r.region, r.data_quality_flag) for r in table.cleaned().collect())
    conflict, copy = "conflicting_duplicate_order_id", "exact_duplicate_row"
    assert flags() == [("East", conflict), ("Unknown", f"{copy}; {conflict}")]
    names = lambda *files: spark.createDataFrame([(f,) for f in files], "export_file string")
    assert table.withdraw(names("a", "c", "never merged"))
    assert flags() == [("Unknown", "missing_region")]
    assert not table.withdraw(names("a"))


def test_flagged_rows_by_file_equal_the_quality_monitor(spark, raw, scratch_dir):
    table = MergeTable(spark, os.path.join(scratch_dir, "table"))
    table.merge(raw)
    columns = ["export_file", "first_exported_at", "flagged_rows"]
    monitor = jobs.export_quality_monitor(spark, data_dir("sf0.001")).select(*columns)
    assert not diff(rows_of(table.flagged_rows_by_file().select(*columns)), rows_of(monitor))


def test_file_merged_whole_and_streamed_counts_once(spark, raw, rebuilt, scratch_dir):
    landing, folder = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    source = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").select(*[f.name for f in RAW_ORDERS_SCHEMA.fields])
    source.write.parquet(f"{landing}/arrival")
    some = F.crc32("export_file") % 2 == 0
    assert MergeTable(spark, folder).merge(raw.where(some))
    for checkpoint in ("one", "two"):
        table = run_order_stream(spark, f"{landing}/*/*.parquet", folder, os.path.join(scratch_dir, checkpoint))
        assert not diff(rows_of(table.cleaned()), rebuilt)
        assert {r.Count for r in table.quality_report().where("Metric = 'Total raw rows'").collect()} == {raw.count()}
