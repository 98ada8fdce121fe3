"""Reference SQL for the audit jobs, in DuckDB's dialect.

An independent formulation of what the jobs compute, written as plain SQL
over the input tables (``raw_orders``, ``raw_order_csv``,
``business_rules`` registered as views). Tests run it in DuckDB and compare
the result with the Spark job of the same name. It uses windows where the
Spark jobs use aggregations and joins, so the two share no logic.

``ORDER_AUDIT`` is a chain of common table expressions ending in
``audit`` (every input row with all flags and ``kept``) and ``cleaned``;
each constant below appends one final SELECT to it.
"""

from __future__ import annotations

from ordersieve.schemas import (
    ALL_FLAGS,
    CLEANED_COLUMNS,
    NULL_TOKENS,
    TEXT_COLUMNS,
    VARIANT_KEY,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _squeeze(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{_WS}', ' ', 'g'), ' ')"


def _title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '{_CASED}'), "
        f"lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _date(expr: str) -> str:
    t = _squeeze(expr)
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN try_strptime({t}, '%d %b %Y')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%m-%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END)"
    )


def _round(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0::DOUBLE)"


def _flag_text(flags: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in flags)
    return f"COALESCE(NULLIF(concat_ws('; ', {parts}), ''), 'OK')"


_STRING_COLS = [
    "order_id", "order_date", "ship_date", "customer_id", "customer_name", "segment", "region", "state", "city",
    "category", "sub_category", "product_name", "ship_mode", "discount", "payment_status", "order_status",
]
_DOUBLE_COLS = ["unit_price", "sales", "cost", "profit"]

_SCANNED = ",\n    ".join(
    ["row_id", "export_file", "exported_at", "quantity"]
    + [f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _STRING_COLS]
    + [f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}" for c in _DOUBLE_COLS]
)

_STANDARDIZED = ",\n    ".join(
    ["* EXCLUDE (" + ", ".join(TEXT_COLUMNS) + ")"]
    + [f"{_title(_squeeze(c))} AS {c}" for c in TEXT_COLUMNS]
)

_KEY = ", ".join(VARIANT_KEY)

ORDER_AUDIT = f"""
WITH scanned AS (
  SELECT
    {_SCANNED}
  FROM raw_orders
),
standardized AS (
  SELECT
    {_STANDARDIZED}
  FROM scanned
),
parsed AS (
  SELECT *,
    region IS NULL AS missing_region,
    ship_mode IS NULL AS missing_ship_mode,
    COALESCE(region, 'Unknown') AS region_filled,
    COALESCE(ship_mode, 'Unknown') AS ship_mode_filled,
    COALESCE(ends_with({_squeeze('discount')}, '%'), false) AS discount_is_percent_text,
    CASE WHEN ends_with({_squeeze('discount')}, '%')
         THEN {_number(f"trim(regexp_replace({_squeeze('discount')}, '%+$', ''), ' ')")} / 100.0::DOUBLE
         ELSE {_number(_squeeze('discount'))} END AS parsed_discount,
    (quantity IS NOT NULL AND unit_price IS NOT NULL AND sales IS NOT NULL AND cost IS NOT NULL
     AND profit IS NOT NULL) AS guards,
    {_date('order_date')} AS order_day,
    {_date('ship_date')} AS ship_day
  FROM standardized
),
imputed AS (
  SELECT *,
    parsed_discount IS NULL AND guards AS missing_discount_filled_as_zero,
    parsed_discount IS NULL AND NOT guards AS missing_discount_unresolved,
    CASE WHEN parsed_discount IS NULL AND guards THEN 0.0::DOUBLE ELSE parsed_discount END AS imputed_discount
  FROM parsed
),
money AS (
  SELECT *,
    COALESCE(imputed_discount < 0.0::DOUBLE, false) AS negative_discount,
    COALESCE(imputed_discount > 0.5::DOUBLE, false) AS unusually_high_discount,
    {_round('imputed_discount', 4)} AS cleaned_discount
  FROM imputed
),
calc AS (
  SELECT *,
    {_round('quantity * unit_price * (1.0::DOUBLE - cleaned_discount)', 2)} AS calculated_sales
  FROM money
),
calc2 AS (
  SELECT *,
    {_round('calculated_sales - cost', 2)} AS calculated_profit
  FROM calc
),
rows AS (
  SELECT
    row_id, export_file, exported_at, order_id,
    order_day AS order_date, ship_day AS ship_date,
    CAST(ship_day - order_day AS INTEGER) AS shipping_delay_days,
    CAST(month(order_day) AS INTEGER) AS order_month,
    CAST(year(order_day) AS INTEGER) AS order_year,
    customer_id, customer_name, segment, region_filled AS region, state, city, category, sub_category,
    product_name, ship_mode_filled AS ship_mode, quantity, unit_price, cleaned_discount, sales, cost, profit,
    calculated_sales, calculated_profit,
    CASE WHEN calculated_sales <> 0.0::DOUBLE THEN {_round('calculated_profit / calculated_sales', 4)} END
      AS profit_margin,
    payment_status, order_status, discount, discount_is_percent_text,
    missing_region, missing_ship_mode, missing_discount_filled_as_zero, missing_discount_unresolved,
    negative_discount, unusually_high_discount,
    order_day IS NULL AS unparseable_order_date,
    ship_day IS NULL AS unparseable_ship_date,
    COALESCE(ship_day < order_day, false) AS ship_before_order,
    COALESCE(abs(calculated_sales - sales) > 0.01::DOUBLE, false) AS sales_mismatch_vs_reported,
    COALESCE(abs(calculated_profit - profit) > 0.01::DOUBLE, false) AS profit_mismatch_vs_reported,
    order_status IS DISTINCT FROM 'Completed' AS non_completed_order
  FROM calc2
),
variants AS (
  SELECT *,
    count(*) OVER (PARTITION BY {_KEY}) AS variant_rows,
    min(row_id) OVER (PARTITION BY {_KEY}) AS first_row_id
  FROM rows
),
id_stats AS (
  SELECT order_id, count(*) AS id_rows, min(variant_rows) AS smallest_variant,
    count(DISTINCT first_row_id) AS variant_count
  FROM variants WHERE order_id IS NOT NULL GROUP BY order_id
),
flagged AS (
  SELECT v.*,
    v.variant_rows > 1 AS exact_duplicate_row,
    COALESCE(s.id_rows > 1 AND s.smallest_variant = 1, false) AS conflicting_duplicate_order_id,
    v.row_id = v.first_row_id AS kept,
    s.id_rows, s.variant_count
  FROM variants v LEFT JOIN id_stats s ON v.order_id = s.order_id
),
audit AS (
  SELECT *, {_flag_text(ALL_FLAGS)} AS data_quality_flag FROM flagged
),
cleaned AS (
  SELECT {", ".join(CLEANED_COLUMNS)} FROM audit WHERE kept
),
completed AS (
  SELECT * FROM cleaned WHERE order_status = 'Completed'
)
"""


def _measures(with_margin: bool = True) -> str:
    parts = [
        "COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_sales",
        "COALESCE(sum(calculated_profit::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_profit",
        "count(order_id) AS order_count",
    ]
    if with_margin:
        parts.append(
            "CASE WHEN count(profit_margin) > 0 THEN sum(profit_margin::DECIMAL(38,4))::DOUBLE"
            " / count(profit_margin)::DOUBLE END AS avg_profit_margin"
        )
    return ", ".join(parts)


def _grouped(keys: list[str], source: str = "completed", with_margin: bool = True) -> str:
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return ORDER_AUDIT + f"SELECT {k}, {_measures(with_margin)} FROM {source} WHERE {not_null} GROUP BY {k}"


SCANNED_ORDERS = ORDER_AUDIT + "SELECT row_id, " + ", ".join(
    c for c in ["order_id", "order_date", "ship_date", "customer_id", "customer_name", "segment", "region", "state",
                "city", "category", "sub_category", "product_name", "ship_mode", "quantity", "unit_price",
                "discount", "sales", "cost", "profit", "payment_status", "order_status"]
) + " FROM scanned"

STANDARDIZED_TEXT = ORDER_AUDIT + "SELECT row_id, " + ", ".join(
    c for c in ["customer_name", "segment", "region", "state", "city", "category", "sub_category", "product_name",
                "ship_mode", "payment_status", "order_status"]
) + " FROM standardized"

FILLED_REGION_AND_SHIP_MODE = ORDER_AUDIT + (
    "SELECT row_id, region, ship_mode, missing_region, missing_ship_mode FROM rows"
)

PARSED_DISCOUNT = ORDER_AUDIT + "SELECT row_id, discount, parsed_discount FROM parsed"

IMPUTED_DISCOUNT = ORDER_AUDIT + (
    "SELECT row_id, cleaned_discount, missing_discount_filled_as_zero, missing_discount_unresolved FROM rows"
)

VALIDATED_DISCOUNT = ORDER_AUDIT + "SELECT row_id, negative_discount, unusually_high_discount FROM rows"

PARSED_DATES = ORDER_AUDIT + "SELECT row_id, order_date, ship_date FROM rows"

VALIDATED_DATES = ORDER_AUDIT + (
    "SELECT row_id, unparseable_order_date, unparseable_ship_date, ship_before_order FROM rows"
)

DATE_FEATURES = ORDER_AUDIT + "SELECT row_id, shipping_delay_days, order_month, order_year FROM rows"

RECALCULATED_FINANCIALS = ORDER_AUDIT + (
    "SELECT row_id, calculated_sales, calculated_profit, profit_margin FROM rows"
)

RECONCILED_FINANCIALS = ORDER_AUDIT + (
    "SELECT row_id, sales_mismatch_vs_reported, profit_mismatch_vs_reported FROM rows"
)

VALIDATED_STATUS = ORDER_AUDIT + "SELECT row_id, non_completed_order FROM rows"

QUALITY_FLAG = ORDER_AUDIT + "SELECT row_id, data_quality_flag FROM audit"

EXACT_DUPLICATES = ORDER_AUDIT + "SELECT row_id, exact_duplicate_row FROM audit"

CONFLICTING_IDS = ORDER_AUDIT + "SELECT row_id, conflicting_duplicate_order_id FROM audit"

DROPPED_DUPLICATES = ORDER_AUDIT + (
    "SELECT first_row_id, count(*) - 1 AS removed_rows FROM audit GROUP BY first_row_id"
)

AUDIT_ROWS = ORDER_AUDIT + "SELECT row_id, " + ", ".join(CLEANED_COLUMNS + ALL_FLAGS) + " FROM audit"

CLEANED_ORDERS = ORDER_AUDIT + "SELECT * FROM cleaned"

COMPLETED_ORDERS = ORDER_AUDIT + "SELECT * FROM completed"

NON_COMPLETED_ORDERS = ORDER_AUDIT + "SELECT * FROM cleaned WHERE order_status IS DISTINCT FROM 'Completed'"

PROBLEM_PAYMENT_ORDERS = ORDER_AUDIT + (
    "SELECT * FROM cleaned WHERE payment_status IN ('Refunded', 'Failed', 'Pending')"
)

SALES_BY_REGION = _grouped(["region"])
SALES_BY_CATEGORY = _grouped(["category"])
SALES_BY_SUBCATEGORY = _grouped(["category", "sub_category"])
PROFIT_MARGIN_BY_SEGMENT = _grouped(["segment"])
SALES_BY_MONTH = _grouped(["order_year", "order_month"], with_margin=False)

SALES_BY_REGION_EXCLUDING_FAILED_REFUNDED = ORDER_AUDIT + (
    f"SELECT region, {_measures()} FROM completed WHERE region IS NOT NULL"
    " AND (payment_status IS NULL OR payment_status NOT IN ('Failed', 'Refunded')) GROUP BY region"
)

SHIPPING_BY_MODE = ORDER_AUDIT + (
    "SELECT ship_mode, CASE WHEN count(shipping_delay_days) > 0 THEN"
    " sum(shipping_delay_days)::DOUBLE / count(shipping_delay_days)::DOUBLE END AS avg_shipping_delay_days,"
    " count(order_id) AS order_count FROM completed WHERE ship_mode IS NOT NULL GROUP BY ship_mode"
)

_STATUS_LONG = (
    "SELECT region, order_status, count(order_id) AS order_count FROM cleaned"
    " WHERE order_status IS DISTINCT FROM 'Completed' AND region IS NOT NULL AND order_status IS NOT NULL"
    " GROUP BY region, order_status"
)

ORDER_STATUS_BY_REGION_LONG = ORDER_AUDIT + _STATUS_LONG

ORDER_STATUS_BY_REGION = ORDER_AUDIT + (
    "SELECT region,"
    " COALESCE(sum(CASE WHEN order_status = 'Cancelled' THEN order_count END), 0)::BIGINT AS Cancelled,"
    " COALESCE(sum(CASE WHEN order_status = 'Returned' THEN order_count END), 0)::BIGINT AS Returned"
    f" FROM ({_STATUS_LONG}) GROUP BY region"
)

PAYMENT_STATUS_BY_REGION = ORDER_AUDIT + (
    "SELECT region,"
    " count(CASE WHEN payment_status = 'Failed' THEN order_id END) AS Failed,"
    " count(CASE WHEN payment_status = 'Pending' THEN order_id END) AS Pending,"
    " count(CASE WHEN payment_status = 'Refunded' THEN order_id END) AS Refunded"
    " FROM cleaned WHERE payment_status IN ('Refunded', 'Failed', 'Pending') AND region IS NOT NULL"
    " GROUP BY region"
)


def _metric_rows(basis: str) -> list[tuple[str, str, str]]:
    """(report, label, SQL count over the audit) for each metric."""
    where = "" if basis == "raw" else " AND kept"

    def c(cond: str) -> str:
        return f"(SELECT count(*) FROM audit WHERE {cond}{where})"

    return [
        ("missing_value_summary", "Missing region (filled as Unknown)", c("missing_region")),
        ("missing_value_summary", "Missing ship_mode (filled as Unknown)", c("missing_ship_mode")),
        ("missing_value_summary", "Missing discount filled as 0", c("missing_discount_filled_as_zero")),
        ("missing_value_summary", "Missing discount unresolved (other fields also invalid)", c("missing_discount_unresolved")),
        ("duplicate_summary", "Total raw rows", "(SELECT count(*) FROM audit)"),
        ("duplicate_summary", "Exact duplicate rows removed", "(SELECT count(*) FROM audit WHERE NOT kept)"),
        ("duplicate_summary", "Rows remaining after dedup", "(SELECT count(*) FROM audit WHERE kept)"),
        (
            "duplicate_summary",
            "Conflicting duplicate order_ids (same ID, different data)",
            "(SELECT count(DISTINCT order_id) FROM audit WHERE conflicting_duplicate_order_id)",
        ),
        ("invalid_discount_summary", "Negative discount values flagged", c("negative_discount")),
        ("invalid_discount_summary", "Unusually high discount (>50%) flagged", c("unusually_high_discount")),
        ("invalid_discount_summary", "Discount stored as percent-string (e.g. '70%') normalized", c("discount_is_percent_text")),
        ("date_issue_summary", "Unparseable order_date", c("unparseable_order_date")),
        ("date_issue_summary", "Unparseable ship_date", c("unparseable_ship_date")),
        ("date_issue_summary", "Ship date earlier than order date (flagged)", c("ship_before_order")),
        ("order_status_issue_summary", "Completed orders", c("order_status = 'Completed'")),
        ("order_status_issue_summary", "Cancelled orders", c("order_status = 'Cancelled'")),
        ("order_status_issue_summary", "Returned orders", c("order_status = 'Returned'")),
        ("order_status_issue_summary", "Non-completed orders excluded from completed-sales KPIs", c("non_completed_order")),
        ("sales_profit_mismatch_summary", "Rows where reported sales != calculated_sales", c("sales_mismatch_vs_reported")),
        ("sales_profit_mismatch_summary", "Rows where reported profit != calculated_profit", c("profit_mismatch_vs_reported")),
        ("final_clean_vs_flagged_count", "Total rows in cleaned_orders.xlsx", "(SELECT count(*) FROM audit WHERE kept)"),
        ("final_clean_vs_flagged_count", "Rows with no quality flag (OK)", c("data_quality_flag = 'OK'")),
        ("final_clean_vs_flagged_count", "Rows with at least one quality flag", c("data_quality_flag <> 'OK'")),
    ]


def _report(reports: list[str] | None, basis: str = "raw", with_report: bool = True) -> str:
    rows = [r for r in _metric_rows(basis) if reports is None or r[0] in reports]
    if reports is not None:
        rows.sort(key=lambda r: reports.index(r[0]))
    selects = []
    for report, label, count in rows:
        lab = label.replace("'", "''")
        head = f"'{report}' AS report, " if with_report else ""
        selects.append(f"SELECT {head}'{lab}' AS Metric, {count}::BIGINT AS Count")
    return ORDER_AUDIT + " UNION ALL ".join(selects)


MISSING_VALUE_SUMMARY = _report(["missing_value_summary"], with_report=False)
DUPLICATE_SUMMARY = _report(["duplicate_summary"], with_report=False)
INVALID_DISCOUNT_SUMMARY = _report(["invalid_discount_summary"], with_report=False)
DATE_ISSUE_SUMMARY = _report(["date_issue_summary"], with_report=False)
ORDER_STATUS_ISSUE_SUMMARY = _report(["order_status_issue_summary"], with_report=False)
SALES_PROFIT_MISMATCH_SUMMARY = _report(["sales_profit_mismatch_summary"], with_report=False)
FINAL_CLEAN_VS_FLAGGED_COUNT = _report(["final_clean_vs_flagged_count"], with_report=False)
QUALITY_SUMMARY = _report(
    [
        "missing_value_summary",
        "duplicate_summary",
        "invalid_discount_summary",
        "date_issue_summary",
        "sales_profit_mismatch_summary",
    ],
    with_report=False,
)
QUALITY_REPORT = _report(None)
QUALITY_REPORT_DEDUP_BASIS = _report(None, basis="deduplicated")

FLAGGED_ROWS = ORDER_AUDIT + "SELECT DISTINCT order_id, data_quality_flag FROM audit WHERE data_quality_flag <> 'OK'"

UNEXPLAINED_MISMATCHES = ORDER_AUDIT + (
    "SELECT row_id, order_id, cleaned_discount, sales, calculated_sales, profit, calculated_profit FROM audit"
    " WHERE (sales_mismatch_vs_reported OR profit_mismatch_vs_reported) AND NOT (missing_discount_filled_as_zero"
    " OR missing_discount_unresolved OR negative_discount OR unusually_high_discount)"
)

DUPLICATE_OVERLAP = ORDER_AUDIT + (
    "SELECT order_id FROM audit WHERE order_id IS NOT NULL GROUP BY order_id"
    " HAVING bool_or(exact_duplicate_row) AND bool_or(conflicting_duplicate_order_id)"
)

CONFLICTING_IDS_ANY_VARIANT = ORDER_AUDIT + (
    "SELECT order_id, count(DISTINCT first_row_id) AS variant_count, count(*) AS row_count FROM audit"
    " WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT first_row_id) >= 2"
)

ISSUE_RATES = ORDER_AUDIT + " UNION ALL ".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS flagged_rows,"
    f" (count(*) FILTER (WHERE {f}))::DOUBLE / count(*)::DOUBLE AS share FROM audit"
    for f in ALL_FLAGS
)

FLAG_COMBINATIONS = ORDER_AUDIT + (
    "SELECT data_quality_flag, count(*) AS rows,"
    " count(*)::DOUBLE / (SELECT count(*) FROM audit)::DOUBLE AS share FROM audit GROUP BY data_quality_flag"
)

DUPLICATE_VARIANTS = ORDER_AUDIT + (
    "SELECT order_id, CAST(dense_rank() OVER (PARTITION BY order_id ORDER BY first_row_id) AS INTEGER) AS variant_no,"
    " first_row_id, count(*) AS row_count FROM audit WHERE order_id IS NOT NULL AND id_rows > 1"
    " GROUP BY order_id, first_row_id"
)

CUSTOMER_NAME_CONSISTENCY = ORDER_AUDIT + (
    "SELECT customer_id, count(DISTINCT customer_name) AS name_count,"
    " list_sort(list_distinct(list(customer_name))) AS names, count(*) AS row_count"
    " FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2"
)

REPORTED_VS_CALCULATED_BY_REGION = ORDER_AUDIT + (
    "SELECT region,"
    " COALESCE(sum(sales::DECIMAL(38,2))::DOUBLE, 0.0) AS reported_sales,"
    " COALESCE(sum(profit::DECIMAL(38,2))::DOUBLE, 0.0) AS reported_profit,"
    " COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_sales,"
    " COALESCE(sum(calculated_profit::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_profit,"
    " COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0)"
    " - COALESCE(sum(sales::DECIMAL(38,2))::DOUBLE, 0.0) AS sales_gap,"
    " count(*) FILTER (WHERE sales_mismatch_vs_reported OR profit_mismatch_vs_reported) AS mismatch_rows"
    " FROM audit WHERE kept AND order_status = 'Completed' AND region IS NOT NULL GROUP BY region"
)

EXPORT_QUALITY_MONITOR = ORDER_AUDIT + (
    "SELECT export_file, count(*) AS rows,"
    " count(*) FILTER (WHERE data_quality_flag = 'OK') AS ok_rows,"
    " count(*) FILTER (WHERE data_quality_flag <> 'OK') AS flagged_rows,"
    " count(*) FILTER (WHERE exact_duplicate_row) AS exact_duplicate_rows,"
    " count(*) FILTER (WHERE conflicting_duplicate_order_id) AS conflicting_rows,"
    " count(*) FILTER (WHERE NOT kept) AS removed_rows,"
    " min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at"
    " FROM audit GROUP BY export_file"
)

DUPLICATE_PATTERN_CENSUS = ORDER_AUDIT + (
    "SELECT pattern, count(*) AS order_ids, sum(id_rows) AS rows, bool_or(has_single) AS flagged_conflicting FROM ("
    " SELECT order_id, array_to_string(list_transform(list(variant_rows ORDER BY variant_rows DESC),"
    " lambda x: x::VARCHAR), '+')"
    " AS pattern, sum(variant_rows) AS id_rows, bool_or(variant_rows = 1) AS has_single FROM ("
    " SELECT DISTINCT order_id, first_row_id, variant_rows FROM audit WHERE order_id IS NOT NULL AND id_rows > 1)"
    " GROUP BY order_id) GROUP BY pattern"
)


_LAYOUT_CASES = [
    ("d MMM yyyy", "[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", "%d %b %Y"),
    ("M/d/yyyy", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("d-M-yyyy", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    ("yyyy-M-d", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
]


def _layout_name(column: str) -> str:
    t = _squeeze(column)
    cases = " ".join(
        f"WHEN regexp_full_match({t}, '{shape}') AND try_strptime({t}, '{fmt}') IS NOT NULL THEN '{name}'"
        for name, shape, fmt in _LAYOUT_CASES
    )
    return f"CASE WHEN {column} IS NULL THEN 'missing' {cases} ELSE 'unreadable' END"


DATE_FORMAT_USAGE = ORDER_AUDIT + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_layout_name(c)} AS layout, count(*) AS rows FROM scanned GROUP BY 2"
    for c in ("order_date", "ship_date")
)

STANDARDIZATION_CHANGES = ORDER_AUDIT + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name,"
    f" count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> {_title(_squeeze(c))}) AS changed_rows,"
    f" count(*) FILTER (WHERE {_title(_squeeze(c))} = '') AS empty_rows,"
    f" count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM scanned"
    for c in TEXT_COLUMNS
)

AMBIGUOUS_DATES = ORDER_AUDIT + " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, {c} AS raw_value, {_date(c)} AS parsed_date,"
    f" make_date(year({_date(c)}), day({_date(c)}), month({_date(c)})) AS swapped_date FROM scanned"
    f" WHERE ({_layout_name(c)}) IN ('M/d/yyyy', 'd-M-yyyy') AND day({_date(c)}) <= 12"
    f" AND month({_date(c)}) <= 12 AND day({_date(c)}) <> month({_date(c)})"
    for c in ("order_date", "ship_date")
)

WEIGHTED_MARGIN_BY_GROUP = ORDER_AUDIT + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS group_value,"
    " COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_sales,"
    " COALESCE(sum(calculated_profit::DECIMAL(38,2))::DOUBLE, 0.0) AS total_calculated_profit,"
    " CASE WHEN COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0) <> 0"
    " THEN COALESCE(sum(calculated_profit::DECIMAL(38,2))::DOUBLE, 0.0)"
    " / COALESCE(sum(calculated_sales::DECIMAL(38,2))::DOUBLE, 0.0) END AS weighted_margin"
    f" FROM completed WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in ("region", "category", "segment")
)

_CONFLICT_FIELD_LIST = [
    "customer_id", "customer_name", "segment", "region", "state", "city", "category", "sub_category",
    "product_name", "ship_mode", "quantity", "unit_price", "cleaned_discount", "sales", "cost", "profit",
    "payment_status", "order_status", "order_date", "ship_date",
]

CONFLICT_EVIDENCE = ORDER_AUDIT + (
    "SELECT order_id, count(*) AS row_count, count(DISTINCT first_row_id) AS variant_count, "
    "list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT {{'v': {c}}}) > 1 THEN '{c}' END" for c in _CONFLICT_FIELD_LIST
    )
    + "], lambda x: x IS NOT NULL) AS differing_columns"
    " FROM audit WHERE conflicting_duplicate_order_id GROUP BY order_id"
)

_KPI_GROUPS = [("sales_by_region", "region"), ("sales_by_category", "category"), ("profit_margin_by_segment", "segment")]


def _kpi_values() -> str:
    parts = []
    for source, group in _KPI_GROUPS:
        grouped = (
            f"SELECT {group} AS g, {_measures()} FROM completed WHERE {group} IS NOT NULL GROUP BY {group}"
        )
        for measure in ("total_calculated_sales", "avg_profit_margin"):
            parts.append(
                f"SELECT '{source}' AS source, '{measure}' AS measure, g AS group_value,"
                f" {measure}::DOUBLE AS value, true AS both_ends FROM ({grouped})"
            )
    parts.append(
        "SELECT 'order_status_by_region_long' AS source, 'order_count:' || order_status AS measure,"
        f" region AS group_value, order_count::DOUBLE AS value, false AS both_ends FROM ({_STATUS_LONG})"
    )
    return " UNION ALL ".join(parts)


KPI_EXTREMES = ORDER_AUDIT + (
    f", kpi_values AS ({_kpi_values()}),"
    " bounds AS (SELECT source, measure, max(value) AS hi, min(value) AS lo FROM kpi_values"
    " WHERE value IS NOT NULL GROUP BY source, measure)"
    " SELECT v.source, v.measure, 'highest' AS extreme, v.group_value, v.value FROM kpi_values v"
    " JOIN bounds b USING (source, measure) WHERE v.value = b.hi"
    " UNION ALL SELECT v.source, v.measure, 'lowest' AS extreme, v.group_value, v.value FROM kpi_values v"
    " JOIN bounds b USING (source, measure) WHERE v.both_ends AND v.value = b.lo"
)


def _row_counts(outputs: list[tuple[str, str]], name_column: str) -> str:
    """Row counts of several outputs, each given by its full statement above."""
    parts = []
    for name, statement in outputs:
        body = statement[len(ORDER_AUDIT):]
        parts.append(f"SELECT '{name}' AS {name_column}, (SELECT count(*) FROM ({body})) AS row_count")
    return ORDER_AUDIT + " UNION ALL ".join(parts)


_KPI_OUTPUTS = [
    ("sales_by_region", SALES_BY_REGION),
    ("sales_by_category", SALES_BY_CATEGORY),
    ("sales_by_subcategory", SALES_BY_SUBCATEGORY),
    ("profit_margin_by_segment", PROFIT_MARGIN_BY_SEGMENT),
    ("sales_by_month", SALES_BY_MONTH),
    ("shipping_by_mode", SHIPPING_BY_MODE),
    ("order_status_by_region", ORDER_STATUS_BY_REGION),
    ("order_status_by_region_long", ORDER_STATUS_BY_REGION_LONG),
    ("payment_status_by_region", PAYMENT_STATUS_BY_REGION),
]

KPI_REPORT_MANIFEST = _row_counts(_KPI_OUTPUTS, "table_name")

FULL_AUDIT_MANIFEST = _row_counts(
    [
        ("cleaned_orders", CLEANED_ORDERS),
        ("missing_value_summary", MISSING_VALUE_SUMMARY),
        ("duplicate_summary", DUPLICATE_SUMMARY),
        ("invalid_discount_summary", INVALID_DISCOUNT_SUMMARY),
        ("date_issue_summary", DATE_ISSUE_SUMMARY),
        ("order_status_issue_summary", ORDER_STATUS_ISSUE_SUMMARY),
        ("sales_profit_mismatch_summary", SALES_PROFIT_MISMATCH_SUMMARY),
        ("final_clean_vs_flagged_count", FINAL_CLEAN_VS_FLAGGED_COUNT),
        ("flagged_rows", FLAGGED_ROWS),
        *_KPI_OUTPUTS,
    ],
    "output_name",
)

LATE_EXPORTS = ORDER_AUDIT + """
SELECT year(exported_at) AS export_year, month(exported_at) AS export_month, split_part(export_file, '_', 1) AS store,
  count(*) AS exported_rows,
  count(*) FILTER (exported_at::DATE > order_date + INTERVAL 1 MONTH) AS late_rows,
  count(*) FILTER (order_date IS NULL) AS undated_rows
FROM rows GROUP BY ALL"""

MISSING_EXPORTS = """
WITH days AS (SELECT DISTINCT split_part(export_file, '_', 1) AS store, exported_at::DATE AS day FROM raw_orders),
calendar AS (
  SELECT store, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days GROUP BY store
),
missing AS (
  SELECT store, day, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS run
  FROM (SELECT * FROM calendar EXCEPT SELECT * FROM days)
)
SELECT store, min(day) AS first_missing_day, max(day) AS last_missing_day, count(*)::INTEGER AS missing_days
FROM missing GROUP BY store, run"""

DISCOUNT_DISTRIBUTION = ORDER_AUDIT + """
SELECT bucket, count(found) AS row_count
FROM (VALUES ('negative'), ('0'), ('up to 0.25'), ('up to 0.50'), ('above 0.50'), ('missing')) AS buckets(bucket)
LEFT JOIN (
  SELECT CASE WHEN cleaned_discount IS NULL THEN 'missing' WHEN cleaned_discount < 0 THEN 'negative'
    WHEN cleaned_discount = 0 THEN '0' WHEN cleaned_discount <= 0.25 THEN 'up to 0.25'
    WHEN cleaned_discount <= 0.5 THEN 'up to 0.50' ELSE 'above 0.50' END AS found
  FROM completed
) ON found = bucket
GROUP BY bucket"""

_CHANGED_FIELDS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER seen THEN '{c}' END" for c in _CONFLICT_FIELD_LIST)
ORDER_VERSIONS = ORDER_AUDIT + f"""
, compared AS (
  SELECT *, row_number() OVER seen AS row_no, list_filter([{_CHANGED_FIELDS}], lambda x: x IS NOT NULL) AS changes
  FROM rows WHERE order_id IS NOT NULL WINDOW seen AS (PARTITION BY order_id ORDER BY exported_at, row_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN row_no = 1 OR len(changes) > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY order_id ORDER BY row_no) AS version_no
  FROM compared
),
versions AS (
  SELECT order_id, version_no, count(*) AS row_count, min(exported_at) AS valid_from, any_value(order_status) AS order_status,
    any_value(sales) AS sales, CASE WHEN version_no = 1 THEN [] ELSE arg_min(changes, row_no) END AS changed_columns
  FROM numbered GROUP BY order_id, version_no
)
SELECT order_id, version_no, row_count, valid_from, lead(valid_from) OVER later AS valid_to,
  lead(version_no) OVER later IS NULL AS is_current, order_status, sales, changed_columns
FROM versions WINDOW later AS (PARTITION BY order_id ORDER BY version_no)
"""

SALES_RESTATEMENT = ORDER_AUDIT + f"""
, as_of AS (SELECT DISTINCT date_trunc('month', exported_at)::DATE AS as_of_month FROM rows),
known AS (
  SELECT DISTINCT as_of_month, {_KEY}, order_year, order_month, calculated_sales, calculated_profit
  FROM as_of JOIN rows ON date_trunc('month', exported_at) <= as_of_month
  WHERE order_status = 'Completed' AND order_date IS NOT NULL
),
totals AS (
  SELECT as_of_month, order_year, order_month, {_measures(with_margin=False)}
  FROM known GROUP BY as_of_month, order_year, order_month
)
SELECT *, {_round('total_calculated_sales - lag(total_calculated_sales, 1, 0.0::DOUBLE) OVER (PARTITION BY order_year, order_month ORDER BY as_of_month)', 2)}
  AS sales_change
FROM totals
"""

CLEANED_ORDERS_TEXT = (
    "SELECT * REPLACE (strftime(order_date, '%Y-%m-%d') AS order_date, strftime(ship_date, '%Y-%m-%d') AS ship_date)"
    f" FROM ({CLEANED_ORDERS})"
)


def _cells(table_name: str, key: str, condition: str) -> str:
    source = f"(SELECT region, {key} AS status, order_id FROM cleaned WHERE region IS NOT NULL AND {key} IS NOT NULL AND {condition})"
    return (
        f"SELECT '{table_name}' AS table_name, r.region, s.status, count(o.order_id) AS order_count"
        f" FROM (SELECT DISTINCT region FROM {source}) r CROSS JOIN (SELECT DISTINCT status FROM {source}) s"
        f" LEFT JOIN {source} o ON o.region = r.region AND o.status = s.status GROUP BY r.region, s.status"
    )


STATUS_CROSSTABS = (
    ORDER_AUDIT
    + _cells("order_status_by_region", "order_status", "order_status <> 'Completed'")
    + " UNION ALL "
    + _cells("payment_status_by_region", "payment_status", "payment_status IN ('Refunded', 'Failed', 'Pending')")
)

_WORST_MONTH_FILES = ORDER_AUDIT + """
, files AS (
  SELECT export_file, date_trunc('month', min(exported_at)) AS month, count_if(data_quality_flag <> 'OK') AS flagged_rows
  FROM audit GROUP BY export_file
)
SELECT export_file FROM files
WHERE month = (SELECT month FROM files GROUP BY month ORDER BY sum(flagged_rows) DESC, month LIMIT 1)
"""
WITHOUT_WORST_EXPORT_MONTH = CLEANED_ORDERS.replace(
    "FROM raw_orders", f"FROM (SELECT * FROM raw_orders WHERE export_file NOT IN ({_WORST_MONTH_FILES}))"
)

WITHOUT_EXPIRED_CUSTOMERS = ORDER_AUDIT + """
, expired AS (
  SELECT customer_id AS expired_id FROM rows WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING max(exported_at) < (SELECT max(exported_at) - INTERVAL 12 MONTH FROM rows)
)
SELECT cleaned.* REPLACE (
  CASE WHEN expired_id IS NULL THEN customer_id END AS customer_id, CASE WHEN expired_id IS NULL THEN customer_name END AS customer_name
)
FROM cleaned LEFT JOIN expired ON customer_id = expired_id
"""
