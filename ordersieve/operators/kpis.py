"""Sales KPIs over the deduplicated orders.

All KPIs are small grouped aggregations with map-side partial aggregation,
so skewed groups (a wholesale customer, a peak month) cost nothing extra.

Money and margins are summed as decimals and turned back into doubles at
the end. A double sum depends on the order rows arrive in, which differs
between runs and partitionings; a decimal sum of cent amounts does not,
and equals the double result up to float noise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.schemas import COMPLETED_STATUS, PROBLEM_PAYMENTS

# Ten digits narrower than the widest decimal, which a sum of them may fill.
MONEY_DECIMAL = "decimal(28,2)"
MARGIN_DECIMAL = "decimal(28,4)"


def _sum_as_double(col: Column, decimal_type: str) -> Column:
    """The exact decimal sum of the values that fit, plus the double sum of those that do not."""
    exact = col.try_cast(decimal_type)
    rest = F.sum(F.when(exact.isNull(), col))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_sum(col: Column, decimal_type: str = MONEY_DECIMAL) -> Column:
    """Sum of a double column as a double, 0 when every value is null."""
    return F.coalesce(_sum_as_double(col, decimal_type), F.lit(0.0))


def exact_mean(col: Column, decimal_type: str = MARGIN_DECIMAL) -> Column:
    """Plain mean of the non-null values, null when there are none."""
    return F.when(F.count(col) > 0, _sum_as_double(col, decimal_type) / F.count(col).cast("double"))


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose group keys are all present; spreadsheet pivots drop the others."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def completed_orders(cleaned: DataFrame, completed: str = COMPLETED_STATUS) -> DataFrame:
    """Orders whose status is exactly ``completed``, whatever their flags or payment."""
    return cleaned.where(F.col("order_status") == F.lit(completed))


def non_completed_orders(cleaned: DataFrame, completed: str = COMPLETED_STATUS) -> DataFrame:
    """Orders whose status is anything but ``completed``, missing status included."""
    return cleaned.where(~F.col("order_status").eqNullSafe(F.lit(completed)))


def problem_payments(cleaned: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Orders whose payment was refunded, failed or is pending, in any order status."""
    statuses = PROBLEM_PAYMENTS if statuses is None else statuses
    return cleaned.where(F.col("payment_status").isin(statuses))


def without_payments(df: DataFrame, statuses: list[str]) -> DataFrame:
    """Drop rows with one of the given payment statuses; null payments stay."""
    return df.where(~F.col("payment_status").isin(statuses) | F.col("payment_status").isNull())


def sales_measures(with_margin: bool = True) -> list[Column]:
    """Total recalculated sales and profit, row count and mean row margin."""
    measures = [
        exact_sum(F.col("calculated_sales")).alias("total_calculated_sales"),
        exact_sum(F.col("calculated_profit")).alias("total_calculated_profit"),
        F.count("order_id").alias("order_count"),
    ]
    if with_margin:
        measures.append(exact_mean(F.col("profit_margin")).alias("avg_profit_margin"))
    return measures


def grouped_sales(df: DataFrame, keys: list[str], with_margin: bool = True, order: str = "sales") -> DataFrame:
    """Sales measures per group; rows with a null key are dropped.

    ``order="sales"`` sorts by total sales descending, ``order="keys"`` by the
    keys; ties are broken by the keys so the output order is stable.
    """
    result = drop_null_keys(df, keys).groupBy(*keys).agg(*sales_measures(with_margin))
    if order == "sales":
        return result.orderBy(F.desc("total_calculated_sales"), *keys)
    return result.orderBy(*keys)


def grouped_by_each(df: DataFrame, sets: dict[str, list[str]], measures: list[Column], label: str) -> DataFrame:
    """The measures for several sets of keys from one pass over the rows.

    ``label`` names the set a group belongs to; keys outside it are null.
    Groups with a null key in their own set are dropped.
    """
    keys = list(dict.fromkeys(k for own in sets.values() for k in own))
    grouped = df.groupingSets([[F.col(k) for k in own] for own in sets.values()], *keys).agg(F.grouping_id().alias("_set"), *measures)
    names = []
    for name, own in sets.items():
        # grouping_id has a bit for every key that is not in the set, the last key's lowest.
        number = sum(1 << i for i, k in enumerate(reversed(keys)) if k not in own)
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in own])
        names.append(F.when((F.col("_set") == number) & present, F.lit(name)))
    return grouped.withColumn(label, F.coalesce(*names)).where(F.col(label).isNotNull()).drop("_set")


# The keys of each table that groups the cleaned orders.
KPI_KEYS = {
    "sales_by_region": ["region"],
    "sales_by_category": ["category"],
    "sales_by_subcategory": ["category", "sub_category"],
    "profit_margin_by_segment": ["segment"],
    "sales_by_month": ["order_year", "order_month"],
    "shipping_by_mode": ["ship_mode"],
    "order_status_by_region_long": ["region", "order_status"],
    "payment_status_by_region": ["region", "payment_status"],
}


def kpi_sums(cleaned: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Sums and counts per group of all KPI tables (or of those in ``names``), from one scan; see ``add_kpi_sums``.

    Column ``kpi`` names the table. All but ``order_count`` cover completed
    orders only. ``*_rest`` are the double sums of amounts that fit no decimal.
    """
    done = F.col("order_status").eqNullSafe(F.lit(COMPLETED_STATUS))
    measures = []
    for name, decimal_type in (("calculated_sales", MONEY_DECIMAL), ("calculated_profit", MONEY_DECIMAL), ("profit_margin", MARGIN_DECIMAL)):
        value = F.when(done, F.col(name))
        exact = value.try_cast(decimal_type)
        measures += [F.sum(exact).alias(name), F.sum(F.when(exact.isNull(), value)).alias(f"{name}_rest")]
    delay = F.when(done, F.col("shipping_delay_days"))
    measures += [
        F.count(F.when(done, F.col("profit_margin"))).alias("margins"),
        F.sum(delay.cast("long")).alias("delay_days"),
        F.count(delay).alias("delays"),
        F.count_if(done).alias("completed_rows"),
        F.count(F.when(done, F.col("order_id"))).alias("completed_count"),
        F.count("order_id").alias("order_count"),
    ]
    return grouped_by_each(cleaned, {n: KPI_KEYS[n] for n in names or KPI_KEYS}, measures, "kpi")


def add_kpi_sums(*parts: DataFrame) -> DataFrame:
    """The sums of several disjoint sets of orders as those of all of them; all columns are additive."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    keys = ["kpi", *[k for k in union.columns if any(k in own for own in KPI_KEYS.values())]]
    return union.groupBy(*keys).agg(*[F.sum(c).cast(union.schema[c].dataType).alias(c) for c in union.columns if c not in keys])


def kpi_values(sums: DataFrame) -> DataFrame:
    """The KPI measures of every group out of its sums; means are null without values."""

    def total(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0)) + F.coalesce(F.col(f"{name}_rest"), F.lit(0.0))

    measured = [c for c in sums.columns if c == "kpi" or any(c in own for own in KPI_KEYS.values())]
    return sums.select(
        *measured,
        total("calculated_sales").alias("total_calculated_sales"),
        total("calculated_profit").alias("total_calculated_profit"),
        F.when(F.col("margins") > 0, total("profit_margin") / F.col("margins").cast("double")).alias("avg_profit_margin"),
        F.when(F.col("delays") > 0, F.col("delay_days").cast("double") / F.col("delays").cast("double")).alias("avg_shipping_delay_days"),
        "completed_rows",
        "completed_count",
        "order_count",
    )


def kpi_groups(cleaned: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The groups of all KPI tables (or of those in ``names``) in one small table, from one scan.

    Column ``kpi`` names the table. Sales, margins, delays and
    ``completed_count`` cover completed orders, ``order_count`` every order.
    """
    return kpi_values(kpi_sums(cleaned, names))


def sales_kpi(groups: DataFrame, name: str, measures: list[str], order: list[str | Column]) -> DataFrame:
    """One table over completed orders out of ``kpi_groups``."""
    own = groups.where((F.col("kpi") == name) & (F.col("completed_rows") > 0)).drop("order_count")
    return own.withColumnRenamed("completed_count", "order_count").select(*KPI_KEYS[name], *measures).orderBy(*order)


def status_counts(groups: DataFrame) -> DataFrame:
    """Orders per region and status other than completed, out of ``kpi_groups``."""
    own = non_completed_orders(groups.where(F.col("kpi") == "order_status_by_region_long"))
    return own.select("region", "order_status", "order_count").orderBy("region", "order_status")


def payment_counts(groups: DataFrame) -> DataFrame:
    """Orders per region and problem payment, out of ``kpi_groups``."""
    own = problem_payments(groups.where(F.col("kpi") == "payment_status_by_region"))
    return own.select("region", "payment_status", "order_count")


def crosstab(
    df: DataFrame,
    row_key: str,
    column_key: str,
    values: list[str],
    measure: Column | None = None,
) -> DataFrame:
    """A wide table: one row per ``row_key`` value, one column per listed value.

    Cells hold ``measure`` (default: rows with a non-null order id) for the
    pair, 0 when the pair has no row. Rows with a null ``row_key`` are
    dropped; a row whose ``column_key`` is not listed still makes its
    ``row_key`` appear, with zeros.
    """
    measure = F.count("order_id") if measure is None else measure
    wide = drop_null_keys(df, [row_key]).groupBy(row_key).pivot(column_key, values).agg(measure)
    return wide.fillna(0, subset=values).orderBy(row_key)


def crosstab_from_long(long: DataFrame, row_key: str, column_key: str, values: list[str], count_col: str) -> DataFrame:
    """Pivot a long count table into a wide one with 0 for absent pairs."""
    return crosstab(long, row_key, column_key, values, F.sum(count_col))


def crosstab_of_all(long: DataFrame, row_key: str, column_key: str, count_col: str) -> tuple[DataFrame, dict[str, str]]:
    """A wide count table with one column per ``column_key`` value found, sorted, and the value of each column.

    The columns are named after their values. An empty text gives the column
    ``(empty)``, and a name that is taken, upper and lower case being the same
    to Spark, gets a number. Rows with a null key are left out.
    """
    present = drop_null_keys(long, [row_key, column_key])
    values = [r[0] for r in present.select(column_key).distinct().orderBy(column_key).collect()]
    columns: dict[str, str] = {}
    taken = {row_key.lower()}
    for value in values:
        name, n = value or "(empty)", 1
        while name.lower() in taken:
            n += 1
            name = f"{value or '(empty)'} {n}"
        taken.add(name.lower())
        columns[name] = value
    cells = [F.coalesce(F.sum(F.when(F.col(column_key) == F.lit(v), F.col(count_col))), F.lit(0)).cast("long").alias(c) for c, v in columns.items()]
    if not cells:
        return present.select(row_key).distinct(), columns
    return present.groupBy(row_key).agg(*cells).orderBy(row_key), columns
