"""Declared schemas, column lists and fixed labels of the order-cleaning job.

Everything that must stay fixed for results to be comparable between runs
lives here: the raw export schema, the order of the 28 cleaned columns, the
order of the 14 quality flags (it is part of the flag text) and the exact
report labels.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns of a store export, in their declared order.
BUSINESS_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("ship_date", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("region", T.StringType()),
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("ship_mode", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", T.DoubleType()),
    ("discount", T.StringType()),
    ("sales", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("profit", T.DoubleType()),
    ("payment_status", T.StringType()),
    ("order_status", T.StringType()),
]
BUSINESS_COLUMNS = [name for name, _ in BUSINESS_FIELDS]

# A store export as delivered: load metadata plus the business columns. The
# export time is a wall-clock time without zone, as the exports write it.
RAW_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("export_file", T.StringType(), False),
        T.StructField("exported_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(name, dtype, True) for name, dtype in BUSINESS_FIELDS]
)

# Web-shop CSV exports arrive as raw text lines.
RAW_ORDER_CSV_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("export_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

BUSINESS_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType(), False),
        T.StructField("field", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("parameter", T.StringType(), True),
    ]
)

# Cells that spreadsheet readers treat as missing. Matched exactly and
# case-sensitively, before any trimming.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

STRING_COLUMNS = [n for n, t in BUSINESS_FIELDS if isinstance(t, T.StringType)]
DOUBLE_COLUMNS = [n for n, t in BUSINESS_FIELDS if isinstance(t, T.DoubleType)]

# The descriptive text columns whose whitespace and casing are standardized.
TEXT_COLUMNS = [
    "region", "ship_mode", "segment", "category", "sub_category",
    "payment_status", "order_status", "state", "city", "customer_name",
    "product_name",
]

# The money fields that must all be present before a missing discount may
# be read as zero.
DISCOUNT_GUARD_COLUMNS = ["quantity", "unit_price", "sales", "cost", "profit"]

# Row-level quality flags, in flag-text order.
ROW_FLAGS = [
    "missing_region",
    "missing_ship_mode",
    "missing_discount_filled_as_zero",
    "missing_discount_unresolved",
    "negative_discount",
    "unusually_high_discount",
    "unparseable_order_date",
    "unparseable_ship_date",
    "ship_before_order",
    "sales_mismatch_vs_reported",
    "profit_mismatch_vs_reported",
    "non_completed_order",
]
# Flags that need the whole table: they follow the row-level flags.
DUPLICATE_FLAGS = ["exact_duplicate_row", "conflicting_duplicate_order_id"]
ALL_FLAGS = ROW_FLAGS + DUPLICATE_FLAGS

# Two rows are copies of each other when all of these cleaned values are
# equal (nulls equal nulls). Derived columns follow from these and are left
# out; raw discount and date texts, row ids and load metadata never count.
VARIANT_KEY = [
    "order_id", "customer_id", "customer_name", "segment", "region", "state",
    "city", "category", "sub_category", "product_name", "ship_mode",
    "quantity", "unit_price", "cleaned_discount", "sales", "cost", "profit",
    "payment_status", "order_status", "order_date", "ship_date",
]

# Fields whose differences explain a conflicting order id, in report order.
CONFLICT_FIELDS = [
    "customer_id", "customer_name", "segment", "region", "state", "city",
    "category", "sub_category", "product_name", "ship_mode", "quantity",
    "unit_price", "cleaned_discount", "sales", "cost", "profit",
    "payment_status", "order_status", "order_date", "ship_date",
]

# The cleaned table, in output order.
CLEANED_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("shipping_delay_days", T.IntegerType()),
    ("order_month", T.IntegerType()),
    ("order_year", T.IntegerType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("region", T.StringType()),
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("ship_mode", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", T.DoubleType()),
    ("cleaned_discount", T.DoubleType()),
    ("sales", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("profit", T.DoubleType()),
    ("calculated_sales", T.DoubleType()),
    ("calculated_profit", T.DoubleType()),
    ("profit_margin", T.DoubleType()),
    ("payment_status", T.StringType()),
    ("order_status", T.StringType()),
    ("data_quality_flag", T.StringType()),
]
CLEANED_COLUMNS = [name for name, _ in CLEANED_FIELDS]

# Default rule parameters.
FILL_TEXT = "Unknown"
HIGH_DISCOUNT_THRESHOLD = 0.50
MONEY_TOLERANCE = 0.01
COMPLETED_STATUS = "Completed"
PROBLEM_PAYMENTS = ["Refunded", "Failed", "Pending"]
OK_TEXT = "OK"
FLAG_SEPARATOR = "; "

# Report labels, exactly as the quality report prints them.
LABEL_MISSING_REGION = "Missing region (filled as Unknown)"
LABEL_MISSING_SHIP_MODE = "Missing ship_mode (filled as Unknown)"
LABEL_DISCOUNT_FILLED = "Missing discount filled as 0"
LABEL_DISCOUNT_UNRESOLVED = "Missing discount unresolved (other fields also invalid)"
LABEL_TOTAL_RAW = "Total raw rows"
LABEL_REMOVED = "Exact duplicate rows removed"
LABEL_REMAINING = "Rows remaining after dedup"
LABEL_CONFLICTING_IDS = "Conflicting duplicate order_ids (same ID, different data)"
LABEL_NEGATIVE = "Negative discount values flagged"
LABEL_PERCENT_TEXT = "Discount stored as percent-string (e.g. '70%') normalized"
LABEL_BAD_ORDER_DATE = "Unparseable order_date"
LABEL_BAD_SHIP_DATE = "Unparseable ship_date"
LABEL_SHIP_BEFORE = "Ship date earlier than order date (flagged)"
LABEL_COMPLETED = "Completed orders"
LABEL_CANCELLED = "Cancelled orders"
LABEL_RETURNED = "Returned orders"
LABEL_NON_COMPLETED = "Non-completed orders excluded from completed-sales KPIs"
LABEL_SALES_MISMATCH = "Rows where reported sales != calculated_sales"
LABEL_PROFIT_MISMATCH = "Rows where reported profit != calculated_profit"
LABEL_CLEANED_TOTAL = "Total rows in cleaned_orders.xlsx"
LABEL_OK_ROWS = "Rows with no quality flag (OK)"
LABEL_FLAGGED_ROWS = "Rows with at least one quality flag"


def high_discount_label(threshold: float) -> str:
    """The high-discount metric label, which shows the threshold in percent."""
    return f"Unusually high discount (>{threshold * 100:.0f}%) flagged"
