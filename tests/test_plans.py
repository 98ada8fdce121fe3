"""Physical plans keep to native operators and prune what they read."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ordersieve.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def audit(spark):
    return jobs.lazy_order_audit(spark, data_dir("sf0.001"))


def test_no_python_evaluation(audit):
    for df in (audit.rows, audit.variant_summary, audit.variants, audit.cleaned(), audit.rows_with_flags()):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_variant_summary_is_a_partial_hash_aggregation(audit):
    text = plan_text(audit.variant_summary)
    assert "HashAggregate" in text and "partial_" in text
    assert "Window" not in text
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text


def test_duplicate_flags_use_no_window_or_cartesian_product(audit):
    for df in (audit.variants, audit.rows_with_flags()):
        text = plan_text(df)
        assert "Window" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.date_format_usage(spark, data_dir("sf0.001")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("customer_name" not in line and "sales" not in line for line in read_schema)


def test_all_kpi_tables_come_from_one_scan(spark, data_root):
    from ordersieve.operators.kpis import kpi_groups

    cleaned = spark.read.parquet(f"{data_root}/sf0.001/raw_orders.parquet").select(
        "order_id", "region", "category", "sub_category", "segment", "ship_mode", "order_status", "payment_status",
        *[F.lit(1.0).alias(c) for c in ("calculated_sales", "calculated_profit", "profit_margin")],
        *[F.lit(1).alias(c) for c in ("shipping_delay_days", "order_year", "order_month")],
    )
    plan = kpi_groups(cleaned)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("Aggregate [") == 1
