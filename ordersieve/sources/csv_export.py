"""Web-shop CSV exports, delivered as raw text lines.

Each weekly file starts with a header naming the 21 business columns in its
own order. Lines are parsed with RFC 4180 rules as native regular
expressions, mapped to columns by their file's header and typed like the
store exports. Lines that do not parse are set aside with a reason, so no
line is lost silently: every line is a header, a repeated header, an empty
line, a parsed row or a quarantined row.

The header of each file is joined to its lines; there is one header row per
file, so adaptive execution broadcasts that side when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.numbers import parse_decimal_text, parse_integer_text
from ordersieve.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS, RAW_ORDER_CSV_SCHEMA
from ordersieve.sources.orders import null_token, read_table
from ordersieve.sources.sinks import table_path

FIELD_COUNT = len(BUSINESS_FIELDS)

# RFC 4180 fields. Possessive quantifiers keep matching linear and stop the
# regex engine from recursing once per character on long quoted fields.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'
UNQUOTED_FIELD = '[^",]*+'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
VALID_LINE = f"^{FIELD}(?:,{FIELD}){{{FIELD_COUNT - 1}}}\\z"
# The longest run of well-formed fields, each followed by a comma.
_PREFIX = f"^(?:{FIELD},)*+"
UNTERMINATED_QUOTE = _PREFIX + '"(?:[^"]++|"")*+\\z'
BAD_QUOTE = _PREFIX + f'(?:[^",]++"|{QUOTED_FIELD}[^,])'
# One field and the separator after it, for splitting a well-formed line.
FIELD_WITH_SEPARATOR = f"({QUOTED_FIELD}|{UNQUOTED_FIELD})(?:,|\\z)"

BYTE_ORDER_MARK = "\ufeff"

REASON_UNTERMINATED = "unterminated_quote"
REASON_BAD_QUOTE = "bad_quote"
REASON_FIELD_COUNT = "field_count"
REASON_NO_HEADER = "missing_header"


def read_raw_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export lines with their declared schema."""
    return read_table(spark, path, RAW_ORDER_CSV_SCHEMA, "raw_order_csv")


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of a well-formed line, unquoted."""
    raw = F.slice(F.regexp_extract_all(line, F.lit(FIELD_WITH_SEPARATOR), 1), 1, count)
    return F.transform(raw, unquote)


def fault_reason(line: Column) -> Column:
    """Why a line is not a valid data line; null when it is valid."""
    return (
        F.when(line.rlike(VALID_LINE), F.lit(None).cast("string"))
        .when(line.rlike(UNTERMINATED_QUOTE), F.lit(REASON_UNTERMINATED))
        .when(line.rlike(BAD_QUOTE), F.lit(REASON_BAD_QUOTE))
        .otherwise(F.lit(REASON_FIELD_COUNT))
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (without byte-order mark) and column names."""
    text = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    headers = lines.where(F.col("line_no") == 1).select("export_file", text.alias("header"))
    return headers.withColumn("header_names", split_fields(F.col("header"), FIELD_COUNT + 1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header names and a fault reason (null if valid).

    Headers, repeats of the file's header and empty lines are left out.
    """
    headers = file_headers(lines)
    data = lines.where(F.col("line_no") != 1).join(headers, "export_file", "left")
    data = data.where(~F.col("line").eqNullSafe(F.col("header")) & (F.col("line") != F.lit("")))
    reason = F.when(F.col("header").isNull(), F.lit(REASON_NO_HEADER)).otherwise(fault_reason(F.col("line")))
    return data.withColumn("reason", reason)


def typed_field(value: Column, dtype) -> Column:
    """Type one text field like the store exports: tokens null, numbers strict."""
    name = dtype.simpleString()
    if name == "bigint":
        return parse_integer_text(value)
    if name == "double":
        return parse_decimal_text(value)
    return null_token(value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fault ``reason``; valid lines also as a typed order row, mapped by their file's header."""
    classified = classify_lines(lines)
    fields = F.when(F.col("reason").isNull(), split_fields(F.col("line"), FIELD_COUNT))
    classified = classified.withColumn("fields", fields)
    columns = []
    for name, dtype in BUSINESS_FIELDS:
        position = F.array_position(F.col("header_names"), F.lit(name)).cast("int")
        value = F.try_element_at(F.col("fields"), F.when(position > 0, position))
        columns.append(typed_field(value, dtype).alias(name))
    return classified.select("line_id", "export_file", "line_no", "line", "reason", *columns)


def valid_orders(parsed: DataFrame) -> DataFrame:
    """The valid lines as order rows: line_id, export_file and the 21 business columns."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "export_file", *BUSINESS_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that do not parse, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "export_file", "line_no", "line", "reason")


def write_csv_scan(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows and quarantined lines side by side, from one pass over the lines.

    Returns both tables as read back from storage: the valid rows are under
    ``lines/quarantined=false``, the others under ``lines/quarantined=true``.
    """
    parsed = parse_lines(lines).withColumn("quarantined", F.col("reason").isNotNull())
    # The text of a valid line is in its columns already.
    parsed = parsed.withColumn("line", F.when(F.col("quarantined"), F.col("line")))
    path = table_path(output_dir, "lines")
    parsed.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    written = spark.read.schema(parsed.schema).parquet(path)
    return valid_orders(written.where(~F.col("quarantined"))), quarantined_lines(written.where("quarantined"))
