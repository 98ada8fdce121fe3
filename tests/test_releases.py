"""Releases are seen whole or not at all; folders of files are cleaned the same however they are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff
from frames import raw_frame
from ordersieve.plans import jobs
from ordersieve.plans.folder_audit import clean_export_folder
from ordersieve.schemas import BUSINESS_COLUMNS
from ordersieve.sources.orders import SchemaMismatchError, scan_orders
from ordersieve.sources.sinks import write_tables


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def writer(spark, value: int, stop: bool = False):
    def write(folder):
        manifest = write_tables(spark, {"one": spark.range(value)}, folder)
        if stop:
            raise RuntimeError("stopped")
        return manifest.unionByName(write_tables(spark, {"two": spark.range(value + 1)}, folder))

    return write


ORDER = dict(order_id="O1", customer_id="C1", region="East", quantity=1, unit_price=2.0, discount="0", order_status="Completed")


def write_file(spark, folder: str, name: str, rows: list[dict], **further) -> None:
    frame = raw_frame(spark, [ORDER | r for r in rows]).orderBy("row_id").select(*BUSINESS_COLUMNS)
    frame.withColumns({k: F.lit(v) for k, v in further.items()}).coalesce(1).write.parquet(f"{folder}/{name}")


def test_copies_across_files_and_further_columns(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    write_file(spark, folder, "b", [{"sales": 1.0}, {"sales": 1.0}, {"sales": 2.0}])
    write_file(spark, folder, "c", [{"sales": 2.0}], first="late", row_id=1)
    write_file(spark, folder, "d", [{"sales": 2.0}, {"sales": 1.0, "order_id": None}], first="late", row_id=1)
    got = clean_export_folder(spark, f"{folder}/*", f"{scratch_dir}/work")
    assert sorted((r.sales, r.order_id or "", r.source_row) for r in got.collect()) == [(1.0, "", 2), (1.0, "O1", 1), (2.0, "O1", 1), (2.0, "O1", 3)]


def test_folder_result_does_not_depend_on_splits(spark, scratch_dir):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_orders.parquet").orderBy("row_id").select(*BUSINESS_COLUMNS)
    raw.coalesce(1).write.option("parquet.block.size", 1 << 18).parquet(f"{scratch_dir}/in")
    results = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            results.append(rows_of(clean_export_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/work-{size}")))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not diff(*results)
    # The file holds all rows in their order, so the kept rows are the ones that row ids would choose.
    kept = {r.first_row_id for r in jobs.drop_exact_duplicates_job(spark, data_dir("sf0.01")).collect()}
    order = [r.row_id for r in spark.read.parquet(f"{data_dir('sf0.01')}/raw_orders.parquet").select("row_id").orderBy("row_id").collect()]
    assert {order[r[1] - 1] for r in results[0]} == kept


def test_folder_without_a_business_column_is_refused(spark, scratch_dir):
    raw_frame(spark, [ORDER]).select(*BUSINESS_COLUMNS[1:]).write.parquet(f"{scratch_dir}/in")
    with pytest.raises(SchemaMismatchError, match="missing column order_id"):
        clean_export_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/work")
