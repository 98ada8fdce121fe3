"""Reviewers' rulings on repeated orders.

A ruling names the variant of an order id that is right: (``order_id``,
``ruled_at``, ``accepted``), where ``accepted`` is the variant's comparison key
as a struct (``operators.duplicates.variant_key``). It holds only for what the
reviewer could see. When the order changes afterwards, the case is open again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.cleaning import flag_text
from ordersieve.operators.duplicates import variant_key
from ordersieve.schemas import ALL_FLAGS, CLEANED_COLUMNS, VARIANT_KEY


def rulings_in_force(rows: DataFrame, rulings: DataFrame) -> DataFrame:
    """(order_id, accepted, stands): the latest ruling of each order id and whether it still stands.

    A ruling lapses when a variant of its order id was first exported at or
    after ``ruled_at``, or when the accepted variant is gone; copies of known
    variants change nothing. ``rows`` are cleaned rows with ``exported_at``.
    Rulings without an order id, or on ids that have no rows, are left out.
    """
    # Copies are folded before the join, so an id with many of them costs no more than others.
    variants = rows.where(F.col("order_id").isNotNull()).groupBy(*VARIANT_KEY).agg(F.min("exported_at").alias("least_exported_at"))
    return rulings_on_variants(variants, rulings)


def rulings_on_variants(variants: DataFrame, rulings: DataFrame) -> DataFrame:
    """``rulings_in_force`` for variants that are known already, each with its ``least_exported_at``."""
    latest = rulings.groupBy("order_id").agg(F.max(F.struct("ruled_at", "accepted")).alias("ruling"))
    latest = latest.select("order_id", "ruling.ruled_at", "ruling.accepted")
    known = variants.where(F.col("order_id").isNotNull())
    known = known.select("order_id", variant_key().alias("variant"), F.col("least_exported_at").alias("first_exported_at"))
    seen = (F.max("first_exported_at") < F.first("ruled_at")) & F.bool_or(F.col("variant") == F.col("accepted"))
    return known.join(latest, "order_id").groupBy("order_id").agg(F.first("accepted").alias("accepted"), seen.alias("stands"))


def apply_rulings(cleaned: DataFrame, in_force: DataFrame) -> DataFrame:
    """The cleaned rows with ``review`` and ``rejected``.

    ``cleaned`` holds one row per variant with its flag columns; ``in_force``
    comes from ``rulings_in_force``. ``review`` is "settled" on an accepted row,
    "reopened" on all rows of an id whose ruling lapsed, "open" on other rows in
    conflict, else null. ``rejected`` marks rows that a standing ruling turned
    down. A settled row no longer counts as conflicting.
    """
    conflict = F.col("conflicting_duplicate_order_id")
    # Rows without an id can have no ruling; they stay out of the join, where all of them would meet in one task.
    without_id = cleaned.where(F.col("order_id").isNull()).withColumns({"accepted": F.lit(None).cast(in_force.schema["accepted"].dataType), "stands": F.lit(None).cast("boolean")})
    ruled = cleaned.where(F.col("order_id").isNotNull()).join(in_force, "order_id", "left").unionByName(without_id)
    stands = F.coalesce("stands", F.lit(False))
    settled = stands & (variant_key() == F.col("accepted"))
    judged = ruled.withColumns(
        {
            "rejected": stands & ~settled,
            "review": F.when(settled, "settled").when(~F.col("stands"), "reopened").when(conflict & ~stands, "open"),
            "conflicting_duplicate_order_id": conflict & ~settled,
        }
    )
    return judged.withColumn("data_quality_flag", flag_text(ALL_FLAGS)).select(*CLEANED_COLUMNS, "review", "rejected")
