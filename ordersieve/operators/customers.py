"""Customers followed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.operators.kpis import MONEY_DECIMAL, completed_orders


def customer_retention(cleaned: DataFrame) -> DataFrame:
    """How many customers of each cohort buy again in each later month, and for how much.

    A cohort is the customers whose first completed order falls into the same
    month; ``month_no`` counts months from there. Rows without a customer id or
    a readable order date are left out, and months without any order have no row.

    Orders are summed per customer and month first. The windows then hold one
    row for each month in which a customer bought, or a cohort did.
    """
    orders = completed_orders(cleaned).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    exact = F.col("calculated_sales").try_cast(MONEY_DECIMAL)
    months = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("order_id").alias("order_count"),
        F.sum(exact).alias("sales"),
        # Amounts that no decimal can hold are summed apart.
        F.sum(F.when(exact.isNull(), F.col("calculated_sales"))).alias("sales_rest"),
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    month_no = F.months_between("month", "cohort_month").cast("int")
    cohorts = months.withColumn("cohort_month", cohort_month).groupBy("cohort_month", month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("order_count").alias("order_count"),
        (F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("sales_rest"), F.lit(0.0))).alias("total_calculated_sales"),
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_no",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "order_count",
        "total_calculated_sales",
    )
