"""Which columns are shuffled: long texts only where whole rows are needed."""

from __future__ import annotations

import re

import pytest

from compare import data_dir
from frames import raw_frame
from ordersieve.plans import jobs
from ordersieve.sources.export_folder import read_export_folder
from ordersieve.sources.orders import scan_orders
from ordersieve.streaming.merge_table import MergeTable
from test_plans import plan_text


def shuffles_of_texts(df) -> int:
    """How many shuffles of the plan carry the product name, on its own or within the comparison key."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text(df))
    return sum("product_name#" in columns or "_variant#" in columns for columns in inputs)


@pytest.fixture
def table(spark, scratch_dir):
    merged = MergeTable(spark, f"{scratch_dir}/table")
    merged.merge(scan_orders(raw_frame(spark, [{"row_id": 1, "order_id": "A"}, {"row_id": 2, "order_id": "B"}])))
    return merged


def test_merged_rows_are_shuffled_once_for_the_cleaned_table(table):
    assert shuffles_of_texts(table.cleaned()) == 1
    assert shuffles_of_texts(table.flagged_rows_by_file()) == 0


@pytest.mark.parametrize("job", [jobs.export_quality_monitor, jobs.flag_combinations, jobs.issue_hotspots, jobs.mark_conflicting_ids_job])
def test_flags_reach_rows_without_their_texts(spark, job):
    assert shuffles_of_texts(job(spark, data_dir("sf0.001"))) == 0


def test_variants_for_counts_hold_no_texts(spark):
    assert "product_name" not in jobs.flag_audit(spark, data_dir("sf0.001")).variants.columns


def test_a_pending_part_moves_only_its_own_texts(table, spark):
    part = table.stage(scan_orders(raw_frame(spark, [{"row_id": 3, "order_id": "A", "city": "Oak", "export_file": "later"}])))
    changed = table.changed_rows(part)
    assert sorted((r.order_id, r.city) for r in changed.fillna("").collect()) == [("A", ""), ("A", "Oak")]
    assert shuffles_of_texts(changed) <= 1
    assert shuffles_of_texts(table.quality_report(pending=part)) == 0


def test_variants_of_an_order_are_counted_by_fingerprint(spark):
    plan = plan_text(jobs.conflicting_ids_any_variant(spark, data_dir("sf0.001")))
    assert "key_1" in plan and "product_name" not in plan


def test_rows_of_a_folder_stay_where_they_are_read(spark, scratch_dir):
    raw_frame(spark, [{"order_id": "A"}, {"order_id": "B"}]).write.parquet(f"{scratch_dir}/in")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with a folder too large for Spark to guess that the list of its files is short.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = read_export_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/work")
        assert shuffles_of_texts(rows) == 0
        assert rows.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
