"""Every job with reference SQL gives the same multiset of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import data_dir, diff, duckdb_rows
from ordersieve.plans import jobs
from ordersieve.plans import reference_sql as ref

PAIRS = {
    "scan_orders": (jobs.scan_orders_job, ref.SCANNED_ORDERS),
    "standardize_text": (jobs.standardize_text_job, ref.STANDARDIZED_TEXT),
    "fill_missing": (jobs.fill_missing_job, ref.FILLED_REGION_AND_SHIP_MODE),
    "parse_discount": (jobs.parse_discount_job, ref.PARSED_DISCOUNT),
    "impute_discount": (jobs.impute_discount_job, ref.IMPUTED_DISCOUNT),
    "validate_discount": (jobs.validate_discount_job, ref.VALIDATED_DISCOUNT),
    "parse_dates": (jobs.parse_dates_job, ref.PARSED_DATES),
    "validate_dates": (jobs.validate_dates_job, ref.VALIDATED_DATES),
    "date_features": (jobs.date_features_job, ref.DATE_FEATURES),
    "recalculate_financials": (jobs.recalculate_financials_job, ref.RECALCULATED_FINANCIALS),
    "reconcile_financials": (jobs.reconcile_financials_job, ref.RECONCILED_FINANCIALS),
    "validate_status": (jobs.validate_status_job, ref.VALIDATED_STATUS),
    "quality_flag": (jobs.quality_flag_job, ref.QUALITY_FLAG),
    "mark_exact_duplicates": (jobs.mark_exact_duplicates_job, ref.EXACT_DUPLICATES),
    "mark_conflicting_ids": (jobs.mark_conflicting_ids_job, ref.CONFLICTING_IDS),
    "drop_exact_duplicates": (jobs.drop_exact_duplicates_job, ref.DROPPED_DUPLICATES),
    "order_audit_rows": (jobs.order_audit_rows, ref.AUDIT_ROWS),
    "cleaned_orders": (jobs.cleaned_orders, ref.CLEANED_ORDERS),
    "completed_orders": (jobs.completed_orders_job, ref.COMPLETED_ORDERS),
    "non_completed_orders": (jobs.non_completed_orders_job, ref.NON_COMPLETED_ORDERS),
    "problem_payments": (jobs.problem_payments_job, ref.PROBLEM_PAYMENT_ORDERS),
    "sales_by_region": (jobs.sales_by_region, ref.SALES_BY_REGION),
    "sales_by_category": (jobs.sales_by_category, ref.SALES_BY_CATEGORY),
    "sales_by_subcategory": (jobs.sales_by_subcategory, ref.SALES_BY_SUBCATEGORY),
    "profit_margin_by_segment": (jobs.profit_margin_by_segment, ref.PROFIT_MARGIN_BY_SEGMENT),
    "sales_by_month": (jobs.sales_by_month, ref.SALES_BY_MONTH),
    "shipping_by_mode": (jobs.shipping_by_mode_job, ref.SHIPPING_BY_MODE),
    "order_status_by_region_long": (jobs.order_status_by_region_long, ref.ORDER_STATUS_BY_REGION_LONG),
    "order_status_by_region": (jobs.order_status_by_region, ref.ORDER_STATUS_BY_REGION),
    "payment_status_by_region": (jobs.payment_status_by_region, ref.PAYMENT_STATUS_BY_REGION),
    "missing_value_summary": (jobs.missing_value_summary, ref.MISSING_VALUE_SUMMARY),
    "duplicate_summary": (jobs.duplicate_summary, ref.DUPLICATE_SUMMARY),
    "invalid_discount_summary": (jobs.invalid_discount_summary, ref.INVALID_DISCOUNT_SUMMARY),
    "date_issue_summary": (jobs.date_issue_summary, ref.DATE_ISSUE_SUMMARY),
    "order_status_issue_summary": (jobs.order_status_issue_summary, ref.ORDER_STATUS_ISSUE_SUMMARY),
    "sales_profit_mismatch_summary": (jobs.sales_profit_mismatch_summary, ref.SALES_PROFIT_MISMATCH_SUMMARY),
    "final_clean_vs_flagged_count": (jobs.final_clean_vs_flagged_count, ref.FINAL_CLEAN_VS_FLAGGED_COUNT),
    "flagged_rows": (jobs.flagged_rows_job, ref.FLAGGED_ROWS),
    "quality_summary": (jobs.quality_summary, ref.QUALITY_SUMMARY),
    "quality_report": (jobs.quality_report_job, ref.QUALITY_REPORT),
    "quality_report_dedup_basis": (jobs.quality_report_dedup_basis, ref.QUALITY_REPORT_DEDUP_BASIS),
    "rule_sheet_audit": (jobs.rule_sheet_audit, ref.QUALITY_SUMMARY),
    "sales_by_region_excluding_failed_refunded": (
        jobs.sales_by_region_excluding_failed_refunded,
        ref.SALES_BY_REGION_EXCLUDING_FAILED_REFUNDED,
    ),
    "unexplained_mismatches": (jobs.unexplained_mismatches, ref.UNEXPLAINED_MISMATCHES),
    "duplicate_overlap": (jobs.duplicate_overlap, ref.DUPLICATE_OVERLAP),
    "conflicting_ids_any_variant": (jobs.conflicting_ids_any_variant, ref.CONFLICTING_IDS_ANY_VARIANT),
    "issue_rates": (jobs.issue_rates, ref.ISSUE_RATES),
    "flag_combinations": (jobs.flag_combinations, ref.FLAG_COMBINATIONS),
    "duplicate_variants": (jobs.duplicate_variants, ref.DUPLICATE_VARIANTS),
    "duplicate_pattern_census": (jobs.duplicate_pattern_census, ref.DUPLICATE_PATTERN_CENSUS),
    "customer_name_consistency": (jobs.customer_name_consistency, ref.CUSTOMER_NAME_CONSISTENCY),
    "reported_vs_calculated_by_region": (jobs.reported_vs_calculated_by_region, ref.REPORTED_VS_CALCULATED_BY_REGION),
    "export_quality_monitor": (jobs.export_quality_monitor, ref.EXPORT_QUALITY_MONITOR),
    "upsert_cleaned_orders": (jobs.upsert_cleaned_orders, ref.CLEANED_ORDERS),
    "date_format_usage": (jobs.date_format_usage, ref.DATE_FORMAT_USAGE),
    "standardization_changes": (jobs.standardization_changes, ref.STANDARDIZATION_CHANGES),
    "ambiguous_dates": (jobs.ambiguous_dates, ref.AMBIGUOUS_DATES),
    "weighted_margin_by_group": (jobs.weighted_margin_by_group, ref.WEIGHTED_MARGIN_BY_GROUP),
    "conflict_evidence": (jobs.conflict_evidence, ref.CONFLICT_EVIDENCE),
    "kpi_extremes": (jobs.kpi_extremes, ref.KPI_EXTREMES),
    "kpi_report": (jobs.kpi_report_job, ref.KPI_REPORT_MANIFEST),
    "full_order_audit": (jobs.full_order_audit, ref.FULL_AUDIT_MANIFEST),
    "late_export_summary": (jobs.late_export_summary, ref.LATE_EXPORTS),
    "expire_customer_data": (jobs.expire_customer_data, ref.WITHOUT_EXPIRED_CUSTOMERS),
    "missing_exports": (jobs.missing_exports, ref.MISSING_EXPORTS),
    "discount_distribution": (jobs.discount_distribution, ref.DISCOUNT_DISTRIBUTION),
}
ODD_DATA = ["cleaned_orders", "order_audit_rows", "quality_report", "flagged_rows", "sales_by_region", "duplicate_pattern_census"]


def check(spark, name: str, scale: str) -> None:
    job, sql = PAIRS[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    problem = diff(rows, expected)
    assert not problem, problem


@pytest.mark.parametrize("name", list(PAIRS))
def test_job_matches_reference(spark, name):
    check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", ODD_DATA)
def test_job_matches_reference_on_odd_rows(spark, name):
    check(spark, name, "odd")
