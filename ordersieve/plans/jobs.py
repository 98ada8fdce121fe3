"""Ready-to-run jobs over a folder of input tables.

Every function takes a SparkSession and the folder that holds the input
tables (``raw_orders.parquet``, ``raw_order_csv.parquet``,
``business_rules.parquet``) and returns a DataFrame. Jobs that write
outputs take the output folder from their arguments or, in the short
forms, from the shared workspace (``plans.workspace``).
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersieve.operators import analysis, customers, history
from ordersieve.operators.cleaning import (
    clean_rows,
    date_features,
    fill_missing,
    impute_discount,
    parse_dates,
    parse_discount,
    standardize_text,
    validate_discount,
)
from ordersieve.operators.duplicates import cleaned_from_variants
from ordersieve.operators.kpis import (
    KPI_KEYS,
    completed_orders,
    crosstab_from_long,
    crosstab_of_all,
    grouped_sales,
    kpi_groups,
    non_completed_orders,
    payment_counts,
    problem_payments,
    sales_kpi,
    status_counts,
    without_payments,
)
from ordersieve.operators.reports import QUALITY_SUMMARY_PARTS, ROW_SUMMARIES, SUMMARY_NAMES
from ordersieve.operators.rulings import apply_rulings, rulings_on_variants
from ordersieve.plans.audit import OrderAudit
from ordersieve.schemas import BUSINESS_COLUMNS, CLEANED_COLUMNS, TEXT_COLUMNS
from ordersieve.sources.orders import read_raw_orders, scan_orders, scanned_orders
from ordersieve.sources.rules_sheet import read_business_rules, rule_parameters
from ordersieve.sources.sinks import read_csv_table, write_csv_table, write_table, write_tables
from ordersieve.plans.workspace import job_dir, run_dir

KPI_NAMES = [
    "sales_by_region",
    "sales_by_category",
    "sales_by_subcategory",
    "profit_margin_by_segment",
    "sales_by_month",
    "shipping_by_mode",
    "order_status_by_region",
    "order_status_by_region_long",
    "payment_status_by_region",
]
STATUS_COLUMNS = ["Cancelled", "Returned"]
PAYMENT_COLUMNS = ["Failed", "Pending", "Refunded"]


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exports with load metadata, tokens and NaN already null."""
    return scan_orders(read_raw_orders(spark, table(data_dir, "raw_orders")))


def order_audit(spark: SparkSession, data_dir: str, **options) -> OrderAudit:
    """The audit preset over the store exports in ``data_dir``, with its variant
    table written to a new run folder."""
    return OrderAudit(raw_orders(spark, data_dir), **options).materialize(run_dir(spark, "order_audit"))


def flag_audit(spark: SparkSession, data_dir: str, rows: bool | list[str] = False, **options) -> OrderAudit:
    """The same for outputs that need flags and counts but no cleaned table. Of
    its cleaned rows, ``rows`` names the columns that are needed besides their flags."""
    audit = OrderAudit(raw_orders(spark, data_dir), **options)
    return audit.materialize(run_dir(spark, "order_audit"), rows=rows, whole_keys=False)


def lazy_order_audit(spark: SparkSession, data_dir: str, **options) -> OrderAudit:
    """The audit preset without written stages, for outputs that read one stage once."""
    return OrderAudit(raw_orders(spark, data_dir), **options)


# Scanning and row-level cleaning ------------------------------------------


def scan_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exports read with the declared schema, tokens and NaN as null."""
    return scanned_orders(read_raw_orders(spark, table(data_dir, "raw_orders")))


def standardize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized text columns, in table order."""
    columns = [c for c in BUSINESS_COLUMNS if c in TEXT_COLUMNS]
    return standardize_text(scan_orders_job(spark, data_dir)).select("row_id", *columns)


def fill_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = fill_missing(standardize_text(scan_orders_job(spark, data_dir)))
    return filled.select("row_id", "region", "ship_mode", "missing_region", "missing_ship_mode")


def parse_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_discount(scan_orders_job(spark, data_dir)).select("row_id", "discount", "parsed_discount")


def impute_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = validate_discount(impute_discount(parse_discount(scan_orders_job(spark, data_dir))))
    return df.select("row_id", "cleaned_discount", "missing_discount_filled_as_zero", "missing_discount_unresolved")


def validate_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = validate_discount(impute_discount(parse_discount(scan_orders_job(spark, data_dir))))
    return df.select("row_id", "negative_discount", "unusually_high_discount")


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dates(scan_orders_job(spark, data_dir)).select("row_id", "order_date", "ship_date")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(scan_orders_job(spark, data_dir))


def validate_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("row_id", "unparseable_order_date", "unparseable_ship_date", "ship_before_order")


def date_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = date_features(parse_dates(scan_orders_job(spark, data_dir)))
    return df.select("row_id", "shipping_delay_days", "order_month", "order_year")


def recalculate_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("row_id", "calculated_sales", "calculated_profit", "profit_margin")


def reconcile_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("row_id", "sales_mismatch_vs_reported", "profit_mismatch_vs_reported")


def validate_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("row_id", "non_completed_order")


# Duplicates and the audit table -------------------------------------------


def order_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row, cleaned, with all 14 flags and the flag text."""
    return flag_audit(spark, data_dir, rows=True).audit_table()


def quality_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_audit(spark, data_dir, rows=[]).rows_with_flags().select("row_id", "data_quality_flag")


def mark_exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_audit(spark, data_dir, rows=[]).rows_with_flags().select("row_id", "exact_duplicate_row")


def mark_conflicting_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_audit(spark, data_dir, rows=[]).rows_with_flags().select("row_id", "conflicting_duplicate_order_id")


def drop_exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variant: the kept row and how many later copies are removed."""
    variants = order_audit(spark, data_dir).variants
    return variants.select(
        F.col("first")["_order"].alias("first_row_id"), (F.col("variant_rows") - 1).alias("removed_rows")
    )


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, deduplicated order table (28 columns), for jobs that read it once."""
    return order_audit(spark, data_dir).cleaned()


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as the job's main output, in place of an earlier run's, and return it."""
    cleaned = cleaned_table(spark, data_dir)
    return spark.read.schema(cleaned.schema).parquet(write_table(cleaned, job_dir(spark, "cleaned_orders"), "cleaned_orders"))


def completed_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_orders(cleaned_table(spark, data_dir))


def non_completed_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_completed_orders(cleaned_table(spark, data_dir))


def problem_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return problem_payments(cleaned_table(spark, data_dir))


# KPIs ----------------------------------------------------------------------


def kpi_table(groups: DataFrame, name: str) -> DataFrame:
    """The KPI table ``name`` out of the groups that ``kpi_groups`` counted."""
    if name == "order_status_by_region_long":
        return status_counts(groups)
    if name == "order_status_by_region":
        return crosstab_from_long(status_counts(groups), "region", "order_status", STATUS_COLUMNS, "order_count")
    if name == "payment_status_by_region":
        return crosstab_from_long(payment_counts(groups), "region", "payment_status", PAYMENT_COLUMNS, "order_count")
    if name == "shipping_by_mode":
        return sales_kpi(groups, name, ["avg_shipping_delay_days", "order_count"], [F.desc("order_count"), "ship_mode"])
    totals = ["total_calculated_sales", "total_calculated_profit", "order_count"]
    if name == "sales_by_month":
        return sales_kpi(groups, name, totals, KPI_KEYS[name])
    return sales_kpi(groups, name, [*totals, "avg_profit_margin"], [F.desc("total_calculated_sales"), *KPI_KEYS[name]])


def stacked_kpis(groups: DataFrame) -> DataFrame:
    """All long KPI tables in one: table_name, up to two group values as text, and the measures each table has."""
    measures = {"total_calculated_sales": "double", "total_calculated_profit": "double", "order_count": "bigint", "avg_profit_margin": "double", "avg_shipping_delay_days": "double"}
    tables = []
    for name, keys in KPI_KEYS.items():
        own = payment_counts(groups) if name == "payment_status_by_region" else kpi_table(groups, name)
        texts = [F.col(k).cast("string") for k in keys] + [F.lit("")]
        columns = [F.col(m) if m in own.columns else F.lit(None).cast(kind).alias(m) for m, kind in measures.items()]
        tables.append(own.select(F.lit(name).alias("table_name"), texts[0].alias("group_1"), texts[1].alias("group_2"), *columns))
    return reduce(DataFrame.unionByName, tables)


def kpi_tables(cleaned: DataFrame, work_dir: str | None = None) -> dict[str, DataFrame]:
    """The nine KPI tables of the deduplicated table.

    With ``work_dir``, a new folder, all groups are counted in one pass and
    written there, and the tables are read from them. Without it every table
    counts its own groups when it is used.
    """
    if work_dir:
        groups = cleaned.sparkSession.read.parquet(write_table(kpi_groups(cleaned), work_dir, "kpi_groups"))
        return {name: kpi_table(groups, name) for name in KPI_NAMES}
    return {name: single_kpi(cleaned, name) for name in KPI_NAMES}


def single_kpi(cleaned: DataFrame, name: str) -> DataFrame:
    """One KPI table, for which only its own groups are counted."""
    source = "order_status_by_region_long" if name == "order_status_by_region" else name
    return kpi_table(kpi_groups(cleaned, [source]), name)


def _kpi(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_kpi(cleaned_table(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} KPI table."
    return job


sales_by_region = _kpi("sales_by_region")
sales_by_category = _kpi("sales_by_category")
sales_by_subcategory = _kpi("sales_by_subcategory")
profit_margin_by_segment = _kpi("profit_margin_by_segment")
sales_by_month = _kpi("sales_by_month")
shipping_by_mode_job = _kpi("shipping_by_mode")
order_status_by_region = _kpi("order_status_by_region")
order_status_by_region_long = _kpi("order_status_by_region_long")
payment_status_by_region = _kpi("payment_status_by_region")


def sales_by_region_excluding_failed_refunded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region KPIs with failed and refunded payments excluded as well."""
    completed = without_payments(completed_orders(cleaned_table(spark, data_dir)), ["Failed", "Refunded"])
    return grouped_sales(completed, ["region"])


def weighted_margin_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit over total sales of completed orders by region, category and segment."""
    return analysis.weighted_margin_by_group(completed_orders(cleaned_table(spark, data_dir)))


# Quality report ------------------------------------------------------------


def _summary(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        audit = lazy_order_audit if name in ROW_SUMMARIES else flag_audit
        return audit(spark, data_dir).quality_report([name]).select("Metric", "Count")

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} of the quality report."
    return job


missing_value_summary = _summary("missing_value_summary")
duplicate_summary = _summary("duplicate_summary")
invalid_discount_summary = _summary("invalid_discount_summary")
date_issue_summary = _summary("date_issue_summary")
order_status_issue_summary = _summary("order_status_issue_summary")
sales_profit_mismatch_summary = _summary("sales_profit_mismatch_summary")
final_clean_vs_flagged_count = _summary("final_clean_vs_flagged_count")


def flagged_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_audit(spark, data_dir).flagged_rows()


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stacked summaries printed at the end of a run (16 rows)."""
    return flag_audit(spark, data_dir).quality_report(QUALITY_SUMMARY_PARTS).select("Metric", "Count")


def quality_report_dedup_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report with per-row counts over the kept rows only."""
    return flag_audit(spark, data_dir).quality_report(basis="deduplicated")


def rule_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality summary with parameters read from the business rules sheet."""
    params = rule_parameters(read_business_rules(spark, table(data_dir, "business_rules")))
    audit = flag_audit(spark, data_dir, params=params)
    return audit.quality_report(QUALITY_SUMMARY_PARTS).select("Metric", "Count")


# Writing jobs --------------------------------------------------------------


def write_quality_report(spark: SparkSession, audit: OrderAudit, output_dir: str) -> DataFrame:
    """Write the seven summaries and flagged_rows under their names.

    The summaries are one fixed set of 23 counts, computed in one
    aggregation and then split into their tables.
    """
    report = audit.quality_report().collect()
    schema = "Metric string, Count bigint"
    tables = {
        name: spark.createDataFrame([(r.Metric, r.Count) for r in report if r.report == name], schema)
        for name in SUMMARY_NAMES
    }
    tables["flagged_rows"] = audit.flagged_rows()
    return write_tables(spark, tables, output_dir)


def write_kpi_report(spark: SparkSession, cleaned: DataFrame, output_dir: str, work_dir: str) -> DataFrame:
    """Write the nine KPI tables under their names, all from one pass over ``cleaned``."""
    return write_tables(spark, kpi_tables(cleaned, work_dir), output_dir)


def run_quality_report(spark: SparkSession, input_path: str, output_dir: str, work_dir: str) -> DataFrame:
    """Compute and write the quality report; returns the 23 summary rows."""
    audit = OrderAudit(scan_orders(read_raw_orders(spark, input_path))).materialize(work_dir, flagged=True, whole_keys=False)
    write_quality_report(spark, audit, output_dir)
    return audit.quality_report()


def run_kpi_report(spark: SparkSession, input_path: str, output_dir: str, work_dir: str) -> DataFrame:
    """Compute and write the nine KPI tables; returns (table_name, row_count)."""
    audit = OrderAudit(scan_orders(read_raw_orders(spark, input_path))).materialize(work_dir)
    manifest = write_kpi_report(spark, audit.cleaned(), output_dir, work_dir)
    return manifest.withColumnRenamed("output_name", "table_name")


def run_order_audit(spark: SparkSession, input_path: str, output_dir: str, work_dir: str) -> DataFrame:
    """The whole job: scan, clean, flag, deduplicate and write all 18 outputs.

    Writes cleaned_orders, the eight quality tables and the nine KPI tables
    under ``output_dir`` (replacing an earlier run's) and returns a manifest
    of (output_name, row_count). ``work_dir`` receives the intermediate
    variant table.
    """
    audit = OrderAudit(scan_orders(read_raw_orders(spark, input_path))).materialize(work_dir, flagged=True)
    return write_audit_tables(audit, output_dir, work_dir)


def write_audit_tables(audit: OrderAudit, output_dir: str, work_dir: str) -> DataFrame:
    """Write the 18 outputs of an audit whose flagged variants are stored; returns (output_name, row_count)."""
    spark = audit.scanned.sparkSession
    cleaned_manifest = write_tables(spark, {"cleaned_orders": audit.cleaned()}, output_dir)
    cleaned = spark.read.parquet(f"{output_dir.rstrip('/')}/cleaned_orders")
    quality_manifest = write_quality_report(spark, audit, output_dir)
    kpi_manifest = write_kpi_report(spark, cleaned, output_dir, work_dir)
    return cleaned_manifest.unionByName(quality_manifest).unionByName(kpi_manifest)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "quality_report")
    return run_quality_report(spark, table(data_dir, "raw_orders"), f"{out}/output", run_dir(spark, "quality_report"))


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "kpi_report")
    return run_kpi_report(spark, table(data_dir, "raw_orders"), f"{out}/output", run_dir(spark, "kpi_report"))


def full_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "full_order_audit")
    return run_order_audit(spark, table(data_dir, "raw_orders"), f"{out}/output", run_dir(spark, "full_order_audit"))


# Analyses ------------------------------------------------------------------


def unexplained_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.unexplained_mismatches(lazy_order_audit(spark, data_dir).rows)


def conflict_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.conflict_evidence(order_audit(spark, data_dir).variants)


def duplicate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.duplicate_overlap(flag_audit(spark, data_dir).variants)


def conflicting_ids_any_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.conflicting_ids_any_variant(flag_audit(spark, data_dir).variants)


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.issue_rates(flag_audit(spark, data_dir).variants)


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.flag_combinations(flag_audit(spark, data_dir, rows=[]).rows_with_flags())


def duplicate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.duplicate_variants(order_audit(spark, data_dir).variants, run_dir(spark, "duplicate_variants"))


def duplicate_pattern_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.duplicate_pattern_census(flag_audit(spark, data_dir).variants)


def standardization_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.standardization_changes(scan_orders_job(spark, data_dir))


def date_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.date_format_usage(scan_orders_job(spark, data_dir))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.ambiguous_dates(scan_orders_job(spark, data_dir))


def customer_name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.customer_name_consistency(cleaned_table(spark, data_dir))


def kpi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    kpis = kpi_tables(cleaned_table(spark, data_dir), run_dir(spark, "kpi_extremes"))
    sources = {
        "sales_by_region": (kpis["sales_by_region"], "region"),
        "sales_by_category": (kpis["sales_by_category"], "category"),
        "profit_margin_by_segment": (kpis["profit_margin_by_segment"], "segment"),
    }
    return analysis.kpi_extremes(sources, kpis["order_status_by_region_long"])


def reported_vs_calculated_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = order_audit(spark, data_dir)
    with_flags = cleaned_from_variants(audit.variants, with_flags=True)
    return analysis.reported_vs_calculated_by_region(completed_orders(with_flags))


def export_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.export_quality_monitor(flag_audit(spark, data_dir, rows=["export_file", "exported_at"]).rows_with_flags())


def late_export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exported more than a month after their order date, per export month and store."""
    return analysis.late_export_summary(parse_dates(raw_orders(spark, data_dir)))


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a store sent no export, although it did before and after."""
    return analysis.missing_exports(read_raw_orders(spark, table(data_dir, "raw_orders")))


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders per range of the cleaned discount."""
    return analysis.discount_distribution(completed_orders(cleaned_table(spark, data_dir)))


def issue_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every quality flag within each region, category, status and export month, against its overall rate."""
    attributes = [a for a in analysis.HOTSPOT_ATTRIBUTES if a != "export_month"]
    return analysis.issue_hotspots(flag_audit(spark, data_dir, rows=[*attributes, "exported_at"]).rows_with_flags())


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer of store and web shop, with the completed purchases of both."""
    return analysis.customer_master(combined_sources_audit(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases in store and web shop by the month of a customer's first order."""
    return customers.customer_retention(combined_sources_audit(spark, data_dir))


# Web-shop CSV exports ------------------------------------------------------


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from ordersieve.sources.csv_export import read_raw_order_csv

    return read_raw_order_csv(spark, table(data_dir, "raw_order_csv"))


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows from the web-shop CSV lines; malformed lines are written aside."""
    from ordersieve.sources.csv_export import write_csv_scan

    orders, _ = write_csv_scan(spark, _csv_lines(spark, data_dir), run_dir(spark, "scan_orders_csv"))
    return orders


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed web-shop CSV lines with the reason, written beside the parsed rows."""
    from ordersieve.sources.csv_export import write_csv_scan

    _, quarantine = write_csv_scan(spark, _csv_lines(spark, data_dir), run_dir(spark, "csv_quarantine"))
    return quarantine


WEB_ORDER = 10**19


def combined_orders(store: DataFrame, web: DataFrame) -> DataFrame:
    """Store and web-shop rows in one table, with a source order.

    All store rows (by row_id) come before all web rows (by line_id); that
    order decides which copy of a duplicate is kept. The order is one decimal,
    the id plus ``WEB_ORDER`` for web rows (ids are non-negative longs, below
    it), so it stays a fixed-width aggregation value and tells the source.
    """

    def source_order(first: int, id_col: str):
        offset = F.lit(str(first)).cast("decimal(38,0)")
        return (offset + F.col(id_col).cast("decimal(38,0)")).cast("decimal(38,0)").alias("source_order")

    store_rows = store.select(source_order(0, "row_id"), *BUSINESS_COLUMNS)
    web_rows = web.select(source_order(WEB_ORDER, "line_id"), *BUSINESS_COLUMNS)
    return store_rows.unionByName(web_rows)


def run_combined_audit(spark: SparkSession, orders_path: str, csv_path: str, work_dir: str) -> DataFrame:
    """Clean and deduplicate store and web-shop orders together.

    Malformed CSV lines are written to ``work_dir/quarantine``. Returns the
    source name and the 28 cleaned columns of every kept row.
    """
    from ordersieve.sources.csv_export import read_raw_order_csv, write_csv_scan

    web, _ = write_csv_scan(spark, read_raw_order_csv(spark, csv_path), work_dir)
    store = scan_orders(read_raw_orders(spark, orders_path))
    audit = OrderAudit(combined_orders(store, web), order_col="source_order").materialize(f"{work_dir.rstrip('/')}/audit")
    source = F.when(F.col("_order") < F.lit(str(WEB_ORDER)).cast("decimal(38,0)"), F.lit("store")).otherwise(F.lit("web"))
    return cleaned_from_variants(audit.variants, extra=["_order"]).select(source.alias("source"), *CLEANED_COLUMNS)


def combined_sources_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_combined_audit(
        spark, table(data_dir, "raw_orders"), table(data_dir, "raw_order_csv"), run_dir(spark, "combined_sources_audit")
    )


# Incremental merges ----------------------------------------------------------


def export_file_batches(rows: DataFrame, unit: str = "quarter") -> DataFrame:
    """Each export file with the calendar ``unit`` of its first export time, in which it is merged."""
    return rows.groupBy("export_file").agg(F.min("exported_at").alias("first_exported_at")).withColumn(
        "merge_batch", F.date_trunc(unit, F.col("first_exported_at"))
    )


def merge_exports_in_order(table, rows: DataFrame, unit: str = "quarter") -> int:
    """Merge export files into ``table`` in order of their first export time.

    One call of ``merge`` takes the files of one calendar ``unit``; the table
    logs them one by one and can be read as of each. Returns the number of
    calls that merged something.
    """
    files = export_file_batches(rows, unit)
    batches = [r.merge_batch for r in files.select("merge_batch").distinct().orderBy("merge_batch").collect()]
    merges = 0
    for batch in batches:
        batch_files = files.where(F.col("merge_batch") == F.lit(batch)).select("export_file")
        merges += table.merge(rows.join(F.broadcast(batch_files), "export_file", "left_semi"))
    return merges


def upsert_cleaned_orders(spark: SparkSession, data_dir: str, unit: str = "year") -> DataFrame:
    """Merge the store exports into a persistent cleaned table, file after file.

    Files are merged in order of their first export time; the table as of
    each file equals a full rebuild of the files merged up to it. The
    earliest file is merged a second time at the end, which changes nothing,
    so the result equals ``cleaned_orders``.
    """
    from ordersieve.streaming.merge_table import MergeTable, new_table_dir

    table = MergeTable(spark, new_table_dir(job_dir(spark, "upsert_cleaned_orders")))
    rows = raw_orders(spark, data_dir)
    merge_exports_in_order(table, rows, unit)
    first = export_file_batches(rows, unit).orderBy("first_exported_at").limit(1).select("export_file")
    if table.merge(rows.join(first, "export_file", "left_semi")):
        raise RuntimeError("an export file was merged twice")
    return table.cleaned()


def worst_export_month(table) -> DataFrame:
    """The export files of the month with the most flagged rows in total, the earliest one in a tie."""
    files = table.flagged_rows_by_file().withColumn("month", F.date_trunc("month", "first_exported_at"))
    months = files.groupBy("month").agg(F.sum("flagged_rows").alias("flagged_rows"))
    worst = months.orderBy(F.desc("flagged_rows"), "month").limit(1)
    return files.join(worst.select("month"), "month", "left_semi").select("export_file")


def withdraw_export_files(spark: SparkSession, data_dir: str, choose=worst_export_month) -> DataFrame:
    """Merge all store exports, then take bad export files back out of the persistent table.

    ``choose`` names the files, given the table. The result equals a rebuild
    from all other files.
    """
    from ordersieve.streaming.merge_table import MergeTable, new_table_dir

    folder = new_table_dir(job_dir(spark, "withdraw_export_files"))
    table = MergeTable(spark, folder)
    merge_exports_in_order(table, raw_orders(spark, data_dir), "year")
    # The choice depends on what the table holds, so it is written down before the files go.
    bad = spark.read.parquet(write_table(choose(table), f"{folder}-choice", "withdrawn_files"))
    table.withdraw(bad)
    if table.withdraw(bad):
        raise RuntimeError("an export file was withdrawn twice")
    return table.cleaned()


def expire_customer_data(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Merge all store exports, then remove the identity of customers who have been inactive for ``months`` months.

    All figures stay as they are. The key for recognizing later copies is made
    up for this table and goes with the session.
    """
    from ordersieve.streaming.merge_table import MergeTable, new_table_dir

    table = MergeTable(spark, new_table_dir(job_dir(spark, "expire_customer_data")), identity_key=secrets.token_hex(32))
    merge_exports_in_order(table, raw_orders(spark, data_dir), "year")
    table.expire_customers(months)
    return table.cleaned()


# Reviewed duplicates -----------------------------------------------------------


def settle_reviewed_orders(orders: DataFrame, rulings: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate scanned store exports and settle repeated orders by reviewers' rulings.

    Writes two tables under ``output_dir``: ``reviewed_orders``, which is
    returned, with the cleaned columns and ``review``; and ``rejected_orders``,
    the rows that standing rulings turned down.
    """
    spark = orders.sparkSession
    folder = run_dir(spark, "reviewed_orders")
    audit = OrderAudit(orders, least=["exported_at"]).materialize(folder, rows=["exported_at"])
    in_force = spark.read.parquet(write_table(rulings_on_variants(audit.variant_summary, rulings), folder, "rulings"))
    judged = apply_rulings(cleaned_from_variants(audit.variants, with_flags=True), in_force)
    write_table(judged.where("rejected").select(*CLEANED_COLUMNS), output_dir, "rejected_orders")
    kept = judged.where("not rejected").drop("rejected")
    return spark.read.schema(kept.schema).parquet(write_table(kept, output_dir, "reviewed_orders"))


# History and publication -------------------------------------------------------


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successive versions of every order, when each was valid and what changed."""
    return history.order_versions(lazy_order_audit(spark, data_dir).rows, run_dir(spark, "order_version_history"))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order month's sales as known at the end of every export month."""
    return history.sales_restatement(lazy_order_audit(spark, data_dir).rows)


def cleaned_orders_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as comma-separated text for spreadsheets; returns what the files hold, dates as text."""
    cleaned = cleaned_table(spark, data_dir)
    path = write_csv_table(cleaned, job_dir(spark, "cleaned_orders_text"), "cleaned_orders")
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.dataType == T.DateType() else f.dataType) for f in cleaned.schema])
    return read_csv_table(spark, path, as_text)


def write_status_crosstabs(cleaned: DataFrame, output_dir: str) -> DataFrame:
    """Write orders per region and status, and per region and problem payment, one column per status found.

    Returns the written cells as (table_name, region, status, order_count).
    """
    spark = cleaned.sparkSession
    groups = kpi_groups(cleaned, ["order_status_by_region_long", "payment_status_by_region"])
    groups = spark.read.parquet(write_table(groups, output_dir, "status_counts"))
    sources = {
        "order_status_by_region": (status_counts(groups), "order_status"),
        "payment_status_by_region": (payment_counts(groups), "payment_status"),
    }
    cells = spark.createDataFrame([], "table_name string, region string, status string, order_count bigint")
    for name, (long, key) in sources.items():
        wide, columns = crosstab_of_all(long, "region", key, "order_count")
        written = spark.read.schema(wide.schema).parquet(write_table(wide, output_dir, name))
        if columns:
            pairs = [F.struct(F.lit(status).alias("status"), F.col(f"`{c.replace('`', '``')}`").alias("order_count")) for c, status in columns.items()]
            cells = cells.unionByName(written.select(F.lit(name).alias("table_name"), "region", F.inline(F.array(*pairs))))
    return cells


def status_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and payment status tables by region, with a column for every status in the data."""
    return write_status_crosstabs(cleaned_table(spark, data_dir), job_dir(spark, "status_crosstabs"))
