"""Row-level cleaning and validation operators.

Each operator takes a DataFrame and returns it with cleaned values and
quality flags added. They only look at one row at a time, so they run as
narrow projections inside the scan stage: no shuffle, no Python. Rows are
flagged, never dropped.

The order matters and follows the cleaning rules: standardize text, fill
missing region and ship mode, parse and impute the discount, flag it on its
unrounded value, round it, parse dates, derive date features, recalculate
money, reconcile it against the reported figures, and flag the status.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions import (
    parse_squeezed_date,
    parse_rate,
    parse_squeezed_rate,
    round_half_even,
    squeeze_whitespace,
    standardize,
)
from ordersieve.schemas import (
    COMPLETED_STATUS,
    DISCOUNT_GUARD_COLUMNS,
    FILL_TEXT,
    FLAG_SEPARATOR,
    HIGH_DISCOUNT_THRESHOLD,
    MONEY_TOLERANCE,
    OK_TEXT,
    ROW_FLAGS,
    TEXT_COLUMNS,
)


def standardize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Squeeze whitespace and title-case the descriptive text columns."""
    return each_value(df, TEXT_COLUMNS if columns is None else columns, standardize)


def each_value(df: DataFrame, columns: list[str], *steps: Callable[[Column], Column]) -> DataFrame:
    """Apply ``steps``, one after the other, to the values of several columns of one type.

    The steps are written once for all columns. Spelled out for each column
    they make one method too long for the JVM to compile, which then
    interprets the whole cleaning stage.
    """
    values = F.array(*[F.col(c) for c in columns])
    for step in steps:
        values = F.transform(values, step)
    return df.withColumn("_values", values).withColumns({c: F.col("_values")[i] for i, c in enumerate(columns)}).drop("_values")


def fill_missing(df: DataFrame, region_fill: str = FILL_TEXT, ship_mode_fill: str = FILL_TEXT) -> DataFrame:
    """Fill a null region or ship mode with its fill text and flag the row.

    The empty string is a value, not a missing one: it is neither filled
    nor flagged.
    """
    return df.withColumns(
        {
            "missing_region": F.col("region").isNull(),
            "missing_ship_mode": F.col("ship_mode").isNull(),
        }
    ).withColumns(
        {
            "region": F.coalesce(F.col("region"), F.lit(region_fill)),
            "ship_mode": F.coalesce(F.col("ship_mode"), F.lit(ship_mode_fill)),
        }
    )


def parse_discount(df: DataFrame) -> DataFrame:
    """Add ``parsed_discount``: the discount text read as a fraction, or null."""
    return df.withColumn("parsed_discount", parse_rate(F.col("discount")))


def discount_guards(columns: list[str] | None = None) -> Column:
    """True when every money field needed to trust a zero discount is present."""
    columns = DISCOUNT_GUARD_COLUMNS if columns is None else columns
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def fill_further(df: DataFrame, fills: dict[str, str]) -> DataFrame:
    """Fill nulls of further text columns with their fill text and flag them as ``missing_<column>``."""
    flagged = df.withColumns({f"missing_{c}": F.col(c).isNull() for c in fills})
    return flagged.withColumns({c: F.coalesce(F.col(c), F.lit(text)) for c, text in fills.items()})


def impute_discount(df: DataFrame, fill: float = 0.0) -> DataFrame:
    """Read a missing discount as ``fill`` when the money fields are all present.

    Adds ``imputed_discount`` (unrounded) and the two flags
    ``missing_discount_filled_as_zero`` and ``missing_discount_unresolved``,
    which are never both true. Expects ``parsed_discount``.
    """
    missing = F.col("parsed_discount").isNull()
    guards = discount_guards()
    return df.withColumns(
        {
            "missing_discount_filled_as_zero": missing & guards,
            "missing_discount_unresolved": missing & ~guards,
        }
    ).withColumn(
        "imputed_discount",
        F.when(F.col("missing_discount_filled_as_zero"), F.lit(float(fill))).otherwise(F.col("parsed_discount")),
    )


def validate_discount(df: DataFrame, threshold: float = HIGH_DISCOUNT_THRESHOLD, lowest: float = 0.0) -> DataFrame:
    """Flag discounts below ``lowest`` and above ``threshold``, then round to four places.

    The flags look at the unrounded value, so 0.50004 is flagged though it
    is stored as 0.5. Values are never clipped. Adds ``cleaned_discount``.
    """
    d = F.col("imputed_discount")
    return df.withColumns(
        {
            "negative_discount": F.coalesce(d < F.lit(float(lowest)), F.lit(False)),
            "unusually_high_discount": F.coalesce(d > F.lit(float(threshold)), F.lit(False)),
            "cleaned_discount": round_half_even(d, 4),
        }
    )


def parse_dates(df: DataFrame, layouts: Sequence[str] | None = None) -> DataFrame:
    """Replace the order and ship date texts by dates; unreadable text is null.

    ``layouts`` gives other layouts than the built-in ones, such as
    ``%d/%m/%Y``; the first one that reads a text decides.
    The texts stay available as ``raw_order_date`` and ``raw_ship_date``.
    """
    raw = df.withColumns({"raw_order_date": F.col("order_date"), "raw_ship_date": F.col("ship_date")})
    return each_value(raw, ["order_date", "ship_date"], squeeze_whitespace, lambda text: parse_squeezed_date(text, layouts))


def validate_dates(df: DataFrame) -> DataFrame:
    """Flag unreadable dates and orders shipped before they were placed."""
    order, ship = F.col("order_date"), F.col("ship_date")
    return df.withColumns(
        {
            "unparseable_order_date": order.isNull(),
            "unparseable_ship_date": ship.isNull(),
            "ship_before_order": F.coalesce(ship < order, F.lit(False)),
        }
    )


def date_features(df: DataFrame) -> DataFrame:
    """Add the shipping delay in days and the order's month and year."""
    order, ship = F.col("order_date"), F.col("ship_date")
    return df.withColumns(
        {
            "shipping_delay_days": F.datediff(ship, order),
            "order_month": F.month(order),
            "order_year": F.year(order),
        }
    )


def recalculate_financials(df: DataFrame) -> DataFrame:
    """Recompute sales, profit and margin from quantity, price, discount and cost.

    Double arithmetic in a fixed order: sales are rounded to cents before
    profit is taken from them, and the margin is null when sales are zero
    or null. Invalid discounts are used as they are.
    """
    sales = round_half_even(
        F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("cleaned_discount")), 2
    )
    df = df.withColumn("calculated_sales", sales)
    df = df.withColumn("calculated_profit", round_half_even(F.col("calculated_sales") - F.col("cost"), 2))
    cs, cp = F.col("calculated_sales"), F.col("calculated_profit")
    return df.withColumn("profit_margin", F.when(cs != F.lit(0.0), round_half_even(cp / cs, 4)))


def reconcile_financials(df: DataFrame, sales_tolerance: float = MONEY_TOLERANCE, profit_tolerance: float = MONEY_TOLERANCE) -> DataFrame:
    """Flag rows whose reported sales or profit differ from the recomputed values.

    The gap is taken in double, so a one-cent difference can go either way.
    A null on either side is not a mismatch.
    """
    return df.withColumns(
        {
            "sales_mismatch_vs_reported": F.coalesce(
                F.abs(F.col("calculated_sales") - F.col("sales")) > F.lit(float(sales_tolerance)), F.lit(False)
            ),
            "profit_mismatch_vs_reported": F.coalesce(
                F.abs(F.col("calculated_profit") - F.col("profit")) > F.lit(float(profit_tolerance)), F.lit(False)
            ),
        }
    )


def validate_status(df: DataFrame, completed: str = COMPLETED_STATUS) -> DataFrame:
    """Flag every order whose status is not exactly ``completed``, null included."""
    return df.withColumn("non_completed_order", ~F.col("order_status").eqNullSafe(F.lit(completed)))


def flag_text(flags: list[str]) -> Column:
    """Join the names of the true flags with '; ' in the given order, or 'OK'."""
    text = F.concat_ws(FLAG_SEPARATOR, *[F.when(F.col(f), F.lit(f)) for f in flags])
    return F.when(text == F.lit(""), F.lit(OK_TEXT)).otherwise(text)


def flag_mask(flags: list[str]) -> Column:
    """Encode the given boolean flags as bits of one integer, first flag lowest."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.col(f), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(flags)],
    )


def any_flag(flags: list[str]) -> Column:
    """True when any of the given flags is true."""
    return reduce(lambda a, b: a | b, [F.col(f) for f in flags])


def clean_rows(
    scanned: DataFrame,
    region_fill: str = FILL_TEXT,
    ship_mode_fill: str = FILL_TEXT,
    high_discount_threshold: float = HIGH_DISCOUNT_THRESHOLD,
    sales_tolerance: float = MONEY_TOLERANCE,
    profit_tolerance: float = MONEY_TOLERANCE,
    completed_status: str = COMPLETED_STATUS,
    discount_fill: float = 0.0,
    lowest_discount: float = 0.0,
    date_layouts: Sequence[str] | None = None,
    further_fills: dict[str, str] | None = None,
) -> DataFrame:
    """Apply every row-level rule to scanned rows.

    Adds the cleaned values, derived columns and the twelve row-level flags,
    plus ``discount_is_percent_text`` for the discount report. Other input
    columns (row id, load metadata) pass through.
    """
    df = standardize_text(scanned)
    df = fill_missing(df, region_fill, ship_mode_fill)
    if further_fills:
        df = fill_further(df, further_fills)
    df = df.withColumn("_discount_text", squeeze_whitespace(F.col("discount")))
    df = df.withColumns(
        {
            "discount_is_percent_text": F.coalesce(F.col("_discount_text").endswith("%"), F.lit(False)),
            "parsed_discount": parse_squeezed_rate(F.col("_discount_text")),
        }
    )
    df = impute_discount(df, discount_fill)
    df = validate_discount(df, high_discount_threshold, lowest_discount)
    df = parse_dates(df, date_layouts)
    df = validate_dates(df)
    df = date_features(df)
    df = recalculate_financials(df)
    df = reconcile_financials(df, sales_tolerance, profit_tolerance)
    df = validate_status(df, completed_status)
    return df.drop("_discount_text", "parsed_discount", "imputed_discount")


__all__ = [
    "ROW_FLAGS",
    "any_flag",
    "clean_rows",
    "date_features",
    "discount_guards",
    "fill_missing",
    "flag_mask",
    "flag_text",
    "impute_discount",
    "parse_dates",
    "parse_discount",
    "recalculate_financials",
    "reconcile_financials",
    "standardize_text",
    "validate_dates",
    "validate_discount",
    "validate_status",
]
