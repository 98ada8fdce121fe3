"""Quality report: issue counts and the flagged-row detail.

All seven summaries come from one global aggregation over the flagged
variants (see ``operators.duplicates``). Each variant carries per-flag row
counts, so counting over raw rows needs no second pass over them, and a
single-row result is unpivoted into ``(report, Metric, Count)`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.schemas import (
    COMPLETED_STATUS,
    HIGH_DISCOUNT_THRESHOLD,
    LABEL_BAD_ORDER_DATE,
    LABEL_BAD_SHIP_DATE,
    LABEL_CANCELLED,
    LABEL_CLEANED_TOTAL,
    LABEL_COMPLETED,
    LABEL_CONFLICTING_IDS,
    LABEL_DISCOUNT_FILLED,
    LABEL_DISCOUNT_UNRESOLVED,
    LABEL_FLAGGED_ROWS,
    LABEL_MISSING_REGION,
    LABEL_MISSING_SHIP_MODE,
    LABEL_NEGATIVE,
    LABEL_NON_COMPLETED,
    LABEL_OK_ROWS,
    LABEL_PERCENT_TEXT,
    LABEL_PROFIT_MISMATCH,
    LABEL_REMAINING,
    LABEL_REMOVED,
    LABEL_RETURNED,
    LABEL_SALES_MISMATCH,
    LABEL_SHIP_BEFORE,
    LABEL_TOTAL_RAW,
    OK_TEXT,
    ROW_FLAGS,
    high_discount_label,
)

# The seven summaries in report order.
SUMMARY_NAMES = [
    "missing_value_summary",
    "duplicate_summary",
    "invalid_discount_summary",
    "date_issue_summary",
    "order_status_issue_summary",
    "sales_profit_mismatch_summary",
    "final_clean_vs_flagged_count",
]
# The summaries stacked into the printed quality summary.
QUALITY_SUMMARY_PARTS = [
    "missing_value_summary",
    "duplicate_summary",
    "invalid_discount_summary",
    "date_issue_summary",
    "sales_profit_mismatch_summary",
]
# The summaries that count row-level flags only, so copies need not be found first.
ROW_SUMMARIES = [
    "missing_value_summary",
    "invalid_discount_summary",
    "date_issue_summary",
    "order_status_issue_summary",
    "sales_profit_mismatch_summary",
]
BASES = ("raw", "deduplicated")


def _row_count(flag: str, basis: str) -> Column:
    """Rows raising a row-level flag: over all rows, or over kept rows only."""
    if basis == "raw":
        return F.sum(F.col(f"n_{flag}"))
    return F.count_if(F.col("first")[flag])


def _status_count(status: str, basis: str) -> Column:
    match = F.col("order_status") == F.lit(status)
    if basis == "raw":
        return F.sum(F.when(match, F.col("variant_rows")).otherwise(F.lit(0)))
    return F.count_if(match)


def summary_metrics(
    basis: str = "raw",
    high_discount_threshold: float = HIGH_DISCOUNT_THRESHOLD,
    completed_status: str = COMPLETED_STATUS,
) -> list[tuple[str, str, Column]]:
    """(report, label, aggregate) for every metric, over flagged variants."""
    if basis not in BASES:
        raise ValueError(f"unknown basis {basis!r}; use one of {BASES}")
    total_raw = F.sum("variant_rows")
    kept = F.count(F.lit(1))
    duplicate = F.col("exact_duplicate_row") | F.col("conflicting_duplicate_order_id")
    if basis == "raw":
        ok_rows = F.sum(F.when(~duplicate, F.col("n_clean")).otherwise(F.lit(0)))
        percent = F.sum("n_percent_text")
        evaluated = total_raw
    else:
        clean_first = F.col("n_clean_first")
        ok_rows = F.count_if(~duplicate & clean_first)
        percent = F.count_if(F.col("first")["discount_is_percent_text"])
        evaluated = kept
    representative = F.col("first")["_order"] == F.col("id_first_order")
    return [
        ("missing_value_summary", LABEL_MISSING_REGION, _row_count("missing_region", basis)),
        ("missing_value_summary", LABEL_MISSING_SHIP_MODE, _row_count("missing_ship_mode", basis)),
        ("missing_value_summary", LABEL_DISCOUNT_FILLED, _row_count("missing_discount_filled_as_zero", basis)),
        ("missing_value_summary", LABEL_DISCOUNT_UNRESOLVED, _row_count("missing_discount_unresolved", basis)),
        ("duplicate_summary", LABEL_TOTAL_RAW, total_raw),
        ("duplicate_summary", LABEL_REMOVED, total_raw - kept),
        ("duplicate_summary", LABEL_REMAINING, kept),
        (
            "duplicate_summary",
            LABEL_CONFLICTING_IDS,
            F.count_if(F.col("conflicting_duplicate_order_id") & representative),
        ),
        ("invalid_discount_summary", LABEL_NEGATIVE, _row_count("negative_discount", basis)),
        (
            "invalid_discount_summary",
            high_discount_label(high_discount_threshold),
            _row_count("unusually_high_discount", basis),
        ),
        ("invalid_discount_summary", LABEL_PERCENT_TEXT, percent),
        ("date_issue_summary", LABEL_BAD_ORDER_DATE, _row_count("unparseable_order_date", basis)),
        ("date_issue_summary", LABEL_BAD_SHIP_DATE, _row_count("unparseable_ship_date", basis)),
        ("date_issue_summary", LABEL_SHIP_BEFORE, _row_count("ship_before_order", basis)),
        ("order_status_issue_summary", LABEL_COMPLETED, _status_count(completed_status, basis)),
        ("order_status_issue_summary", LABEL_CANCELLED, _status_count("Cancelled", basis)),
        ("order_status_issue_summary", LABEL_RETURNED, _status_count("Returned", basis)),
        ("order_status_issue_summary", LABEL_NON_COMPLETED, _row_count("non_completed_order", basis)),
        ("sales_profit_mismatch_summary", LABEL_SALES_MISMATCH, _row_count("sales_mismatch_vs_reported", basis)),
        ("sales_profit_mismatch_summary", LABEL_PROFIT_MISMATCH, _row_count("profit_mismatch_vs_reported", basis)),
        ("final_clean_vs_flagged_count", LABEL_CLEANED_TOTAL, kept),
        ("final_clean_vs_flagged_count", LABEL_OK_ROWS, ok_rows),
        ("final_clean_vs_flagged_count", LABEL_FLAGGED_ROWS, evaluated - ok_rows),
    ]


def quality_report(
    flagged: DataFrame,
    reports: list[str] | None = None,
    basis: str = "raw",
    high_discount_threshold: float = HIGH_DISCOUNT_THRESHOLD,
    completed_status: str = COMPLETED_STATUS,
) -> DataFrame:
    """The summaries as ``(report, Metric, Count)`` rows, in report order.

    ``flagged`` is the output of ``flag_variants``. ``basis="deduplicated"``
    counts per-row issues over the kept rows only; the duplicate counts keep
    their meaning.
    """
    reports = SUMMARY_NAMES if reports is None else reports
    metrics = [m for m in summary_metrics(basis, high_discount_threshold, completed_status) if m[0] in reports]
    metrics.sort(key=lambda m: reports.index(m[0]))
    source = flagged
    if basis == "deduplicated":
        first_row_flags = [F.col("first")[f] for f in ROW_FLAGS]
        source = flagged.withColumn("n_clean_first", ~reduce(lambda a, b: a | b, first_row_flags))
    one_row = source.agg(*[agg.cast("long").alias(f"m{i}") for i, (_, _, agg) in enumerate(metrics)])
    stacked = F.array(
        *[
            F.struct(
                F.lit(report).alias("report"),
                F.lit(label).alias("Metric"),
                F.coalesce(F.col(f"m{i}"), F.lit(0).cast("long")).alias("Count"),
            )
            for i, (report, label, _) in enumerate(metrics)
        ]
    )
    return one_row.select(F.inline(stacked))


def countable_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows in the form that ``quality_report`` counts for ``ROW_SUMMARIES``, each row on its own."""
    counts = {f"n_{f}": F.col(f) for f in ROW_FLAGS} | {"n_percent_text": F.col("discount_is_percent_text")}
    return rows.select(
        "order_status", F.lit(1).alias("variant_rows"), *[c.cast("int").alias(name) for name, c in counts.items()]
    )


def flagged_rows(flag_texts: DataFrame) -> DataFrame:
    """Distinct (order_id, data_quality_flag) pairs of rows that are not OK."""
    return (
        flag_texts.where(F.col("data_quality_flag") != F.lit(OK_TEXT))
        .select("order_id", "data_quality_flag")
        .distinct()
    )
