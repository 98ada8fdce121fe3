"""What a changed rules sheet would do to the quality flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.cleaning import flag_mask
from ordersieve.plans.audit import OrderAudit
from ordersieve.schemas import ALL_FLAGS
from ordersieve.sources.rules_sheet import RuleParameters, compile_rules


def flags_under(scanned: DataFrame, rules: RuleParameters, flags: list[str], work_dir: str) -> DataFrame:
    """(row_id, mask): the flags of every row under ``rules``, as bits in the order of ``flags``."""
    audit = OrderAudit(scanned, params=rules)
    further = [f for f in flags if f not in ALL_FLAGS and f in audit.rows.columns]
    rows = audit.materialize(work_dir, rows=further, whole_keys=False).rows_with_flags()
    absent = {f: F.lit(False) for f in flags if f not in rows.columns}
    return rows.withColumns(absent).select("row_id", flag_mask(flags).alias("mask"))


def preview_rule_change(scanned: DataFrame, present: DataFrame, changed: DataFrame, work_dir: str) -> DataFrame:
    """Rows per flag under the ``present`` and the ``changed`` rules sheet, and how many gain or lose it.

    All rows are cleaned, flagged and compared with each other under both
    sheets. ``work_dir`` is a new folder.
    """
    before, after = compile_rules(present), compile_rules(changed)
    flags = list(dict.fromkeys([*ALL_FLAGS, *before.further_flags(), *after.further_flags()]))
    old = flags_under(scanned, before, flags, f"{work_dir}/present").withColumnRenamed("mask", "old")
    new = flags_under(scanned, after, flags, f"{work_dir}/changed").withColumnRenamed("mask", "new")
    # Few different pairs of flag sets exist, so the flags are told apart after counting.
    pairs = old.join(new, "row_id").groupBy("old", "new").agg(F.count("*").alias("n"))
    bits = F.array(*[F.struct(F.lit(f).alias("flag"), F.lit(1 << i).alias("bit")) for i, f in enumerate(flags)])
    had, has = (F.col(c).bitwiseAND(F.col("bit")) != 0 for c in ("old", "new"))

    def rows(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    counts = [rows(had).alias("present_rows"), rows(has).alias("changed_rows"), rows(has & ~had).alias("gained_rows"), rows(had & ~has).alias("lost_rows")]
    counted = pairs.select("old", "new", "n", F.inline(bits)).groupBy("flag").agg(*counts)
    return scanned.sparkSession.createDataFrame([(f,) for f in flags], "flag string").join(counted, "flag", "left").fillna(0)
