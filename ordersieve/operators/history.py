"""How orders and monthly sales changed from export to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions import round_half_even
from ordersieve.operators.cleaning import date_features, recalculate_financials
from ordersieve.operators.duplicates import variant_key
from ordersieve.operators.kpis import MONEY_DECIMAL, completed_orders
from ordersieve.operators.ordering import BLOCK_ROWS, number_rows, with_neighbours
from ordersieve.schemas import CONFLICT_FIELDS, VARIANT_KEY


def order_versions(rows: DataFrame, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The successive versions of every order id, from cleaned rows with ``exported_at`` and ``row_id``.

    Rows of an id are taken by export time. A version is a longest run of
    equal successive rows, so one that comes back after another counts again.
    ``changed_columns`` names the compared fields that differ from the version
    before. Intermediate tables go to the new ``folder``.
    """
    keyed = rows.where(F.col("order_id").isNotNull()).select("order_id", "exported_at", "row_id", variant_key().alias("key"))
    numbered = number_rows(keyed, ["order_id", "exported_at", "row_id"], f"{folder}/rows")
    compared = with_neighbours(numbered, {"before": F.col("key")}, {}, block_rows)
    # The key holds the order id, so the first row of an id always differs from the row before it.
    starts = compared.where(~F.col("key").eqNullSafe(F.col("before")))
    same_id = F.coalesce(F.col("before.order_id") == F.col("order_id"), F.lit(False))
    changed = [F.when(~F.col(f"key.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CONFLICT_FIELDS]
    starts = starts.select(
        "order_id",
        F.col("exported_at").alias("valid_from"),
        F.col("key.order_status").alias("order_status"),
        F.col("key.sales").alias("sales"),
        F.when(same_id, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("position").alias("first_row"),
    )
    versions = number_rows(starts, ["first_row"], f"{folder}/versions")
    following = {"next_id": F.col("order_id"), "next_from": F.col("valid_from"), "next_row": F.col("first_row")}
    versions = with_neighbours(versions, {}, following, block_rows)
    # The last version of all has no next one; it ends with the last row.
    end = F.coalesce(F.col("next_row"), F.lit(numbered.count() + 1))
    is_current = ~F.col("next_id").eqNullSafe(F.col("order_id"))
    first = versions.groupBy("order_id").agg(F.min("position").alias("first_version"))
    return versions.join(first, "order_id").select(
        "order_id",
        (F.col("position") - F.col("first_version") + 1).cast("int").alias("version_no"),
        (end - F.col("first_row")).alias("row_count"),
        "valid_from",
        F.when(~is_current, F.col("next_from")).alias("valid_to"),
        is_current.alias("is_current"),
        "order_status",
        "sales",
        "changed_columns",
    )


def monthly_additions(rows: DataFrame) -> DataFrame:
    """Completed sales of each order month that each export month brought first, as exact sums.

    A variant counts from the month of its earliest export; later copies add
    nothing. ``*_rest`` hold the sums of amounts that no decimal can hold.
    """
    dated = completed_orders(rows).where(F.col("order_date").isNotNull())
    variants = dated.groupBy(*VARIANT_KEY).agg(F.date_trunc("month", F.min("exported_at")).cast("date").alias("seen_month"))
    measures = [F.count("order_id").alias("order_count")]
    for measure in ("calculated_sales", "calculated_profit"):
        exact = F.col(measure).try_cast(MONEY_DECIMAL)
        measures += [F.sum(exact).alias(measure), F.sum(F.when(exact.isNull(), F.col(measure))).alias(f"{measure}_rest")]
    return recalculate_financials(date_features(variants)).groupBy("seen_month", "order_year", "order_month").agg(*measures)


def sales_restatement(rows: DataFrame) -> DataFrame:
    """Monthly sales as known at the end of every export month, from cleaned rows with ``exported_at``.

    One pass finds what each export month added; the figures as of a month
    are sums of those additions up to it. Only these small monthly tables are
    combined with each other.
    """
    months = rows.select(F.date_trunc("month", "exported_at").cast("date").alias("as_of_month")).distinct()
    all_months = months.agg(F.collect_set("as_of_month").alias("months"))
    added = monthly_additions(rows).join(F.broadcast(all_months))
    later = F.filter("months", lambda m: m >= F.col("seen_month"))
    known = added.withColumn("as_of_month", F.explode(later)).groupBy("as_of_month", "order_year", "order_month")

    def total(measure: str):
        return F.coalesce(F.sum(measure).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(f"{measure}_rest"), F.lit(0.0))

    totals = known.agg(
        total("calculated_sales").alias("total_calculated_sales"),
        total("calculated_profit").alias("total_calculated_profit"),
        F.sum("order_count").alias("order_count"),
    )
    sales = F.col("total_calculated_sales")
    before = F.lag(sales, 1, 0.0).over(Window.partitionBy("order_year", "order_month").orderBy("as_of_month"))
    return totals.withColumn("sales_change", round_half_even(sales - before, 2))
