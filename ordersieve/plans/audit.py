"""The order-audit preset: scan, clean, flag and deduplicate store exports.

``OrderAudit`` holds the lazily built stages of one audit so that every
output (cleaned table, quality report, KPIs, analyses) is derived from the
same plan:

    scan -> clean + row flags -> group by comparison key (variants)
         -> group variants by order id -> join back: duplicate flags

The variant table has one row per kept row and carries everything the
cleaned table and the quality counts need, so those never touch the raw
rows again. Only row-level outputs (``rows_with_flags``) join the variant
results back to every input row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from ordersieve.operators.cleaning import clean_rows
from ordersieve.operators.duplicates import (
    FINGERPRINT,
    audit_rows,
    cleaned_from_variants,
    flag_texts_of_variants,
    flag_variants,
    summarize_variants,
    with_fingerprint,
)
from ordersieve.operators.kpis import completed_orders, non_completed_orders, problem_payments
from ordersieve.operators.reports import ROW_SUMMARIES, countable_rows, flagged_rows, quality_report
from ordersieve.schemas import ALL_FLAGS, CLEANED_COLUMNS, ROW_FLAGS, VARIANT_KEY
from ordersieve.sources.rules_sheet import RuleParameters


@dataclass
class OrderAudit:
    """All stages of one audit over scanned rows.

    ``scanned`` holds the business columns, already scanned (missing-value
    tokens and NaN as null), plus the column named by ``order_col`` that
    gives source order. ``carry`` names further input columns to keep with
    each variant's first row (for example a source name). ``further_key``
    names columns that have to be equal between copies as well. ``least`` names
    columns whose smallest value among its copies each variant keeps.
    """

    scanned: DataFrame
    params: RuleParameters = field(default_factory=RuleParameters)
    conflict_rule: str = "single_row_variant"
    order_col: str = "row_id"
    carry: list[str] = field(default_factory=list)
    further_key: list[str] = field(default_factory=list)
    least: list[str] = field(default_factory=list)

    @cached_property
    def rows(self) -> DataFrame:
        """Every input row, cleaned, with the twelve row-level flags."""
        return clean_rows(self.scanned, **self.params.for_cleaning())

    @cached_property
    def variant_summary(self) -> DataFrame:
        """One row per variant: size, first row and per-flag row counts."""
        return summarize_variants(self.rows, self.order_col, self.carry, self.further_key, self.least)

    @cached_property
    def variants(self) -> DataFrame:
        """One row per variant with its duplicate and conflict flags."""
        return flag_variants(self.variant_summary, self.conflict_rule)

    def materialize(self, work_dir: str, rows: bool | list[str] = False, flagged: bool = False, whole_keys: bool = True) -> "OrderAudit":
        """Write the variant summary (and with ``rows`` the cleaned rows) and read from it.

        ``rows`` may list the columns that are needed of each row besides its
        order, comparison key and flags; the others are not written.

        Each stage is used by several branches of a plan (the id summary and
        the variants themselves; the variant summary and the join back to
        rows). Spark cannot share the work between branches that the
        optimizer has pruned differently, so without a written copy the scan
        and cleaning would run once per branch. A written table in the
        shared folder also cuts the lineage: a lost executor costs only its
        running tasks. ``work_dir`` must be a new folder for this run.
        With ``flagged`` the flagged variants are written as well, for
        jobs that derive several outputs from them.

        Without ``whole_keys`` copies are told by the fingerprint of their key,
        and of the key itself the variants keep only the order's id and status.
        That is all that flags, counts and reports need, and it spares moving
        every text of every row; ``cleaned`` does not work then. The cleaned
        rows are written in place of the variant summary.
        """
        spark = self.scanned.sparkSession
        base = work_dir.rstrip("/")

        def written(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{base}/{name}")
            return spark.read.parquet(f"{base}/{name}")

        if not whole_keys:
            needed = [self.order_col, "order_id", "order_status", *ROW_FLAGS, "discount_is_percent_text", *FINGERPRINT]
            cleaned = with_fingerprint(self.rows, self.further_key)
            self.rows = written(cleaned if rows is True else cleaned.select(*dict.fromkeys([*needed, *self.carry, *(rows or [])])), "rows")
            known = [*FINGERPRINT, "order_id", "order_status"]
            self.variant_summary = summarize_variants(self.rows, self.order_col, self.carry, least=self.least, key=known)
            self.variants = flag_variants(self.variant_summary, self.conflict_rule)
            if flagged:
                self.variants = written(self.variants, "variants")
            return self
        if rows is not False:
            needed = [self.order_col, *VARIANT_KEY, *self.further_key, *ROW_FLAGS, "discount_is_percent_text"]
            self.rows = written(self.rows if rows is True else self.rows.select(*dict.fromkeys([*needed, *self.carry, *rows])), "rows")
        self.variant_summary = written(summarize_variants(self.rows, self.order_col, self.carry, self.further_key, self.least), "variant_summary")
        # Flagging reads the written summary twice (variants and per-id
        # results). For one output that is cheaper than writing the flagged
        # table too; jobs with several outputs ask for it with ``flagged``.
        self.variants = flag_variants(self.variant_summary, self.conflict_rule)
        if flagged:
            self.variants = written(self.variants, "variants")
        return self

    def cleaned(self) -> DataFrame:
        """The deduplicated table in its 28 columns (plus ``carry``)."""
        return cleaned_from_variants(self.variants, self.carry)

    def rows_with_flags(self) -> DataFrame:
        """Every input row with all 14 flags, the flag text and ``kept``."""
        return audit_rows(self.rows, self.variants, self.order_col, self.further_key)

    def audit_table(self) -> DataFrame:
        """Row id, the 28 cleaned columns and the 14 flags of every input row."""
        return self.rows_with_flags().select(self.order_col, *CLEANED_COLUMNS, *ALL_FLAGS)

    def quality_report(self, reports: list[str] | None = None, basis: str = "raw") -> DataFrame:
        """The quality summaries as (report, Metric, Count).

        When only row-level flags are asked for, one aggregation over the
        cleaned rows counts them, without grouping copies.
        """
        row_level = basis == "raw" and reports is not None and set(reports) <= set(ROW_SUMMARIES)
        return quality_report(
            countable_rows(self.rows) if row_level else self.variants,
            reports,
            basis=basis,
            high_discount_threshold=self.params.high_discount_threshold,
            completed_status=self.params.completed_status,
        )

    def flagged_rows(self) -> DataFrame:
        """Distinct (order_id, flag text) of rows that are not OK."""
        return flagged_rows(flag_texts_of_variants(self.variants))

    def completed(self) -> DataFrame:
        return completed_orders(self.cleaned(), self.params.completed_status)

    def non_completed(self) -> DataFrame:
        return non_completed_orders(self.cleaned(), self.params.completed_status)

    def problem_payments(self) -> DataFrame:
        return problem_payments(self.cleaned())
