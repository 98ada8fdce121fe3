"""Reading store exports.

Store exports are read with a declared schema. A file whose columns are
missing or of another type is refused up front instead of yielding silent
nulls. Spreadsheet missing-value tokens and NaN become SQL nulls; nothing
else is trimmed or re-cased at this stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersieve.functions.numbers import nan_to_null
from ordersieve.schemas import (
    BUSINESS_COLUMNS,
    DOUBLE_COLUMNS,
    NULL_TOKENS,
    RAW_ORDERS_SCHEMA,
    STRING_COLUMNS,
)


class SchemaMismatchError(ValueError):
    """The input lacks a declared column or holds it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatchError unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str, partitions: int | None = None) -> DataFrame:
    """Read a Parquet table, check it against ``schema`` and return the declared columns.

    Only the file footers are read for the check; the scan itself still
    prunes columns and pushes filters down. ``partitions`` deals the rows out
    anew, for a table written as one row group that one core would clean.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    df = df.select(*[f.name for f in schema.fields])
    return df.repartition(partitions) if partitions else df


def read_raw_orders(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read store exports with their load metadata (row_id, export_file, exported_at).

    Without ``partitions``, the session's ``ordersieve.input.partitions`` is
    used if it is set, so that any job can be told to deal out its input.
    """
    partitions = partitions or int(spark.conf.get("ordersieve.input.partitions", "0"))
    return read_table(spark, path, RAW_ORDERS_SCHEMA, "raw_orders", partitions or None)


def null_token(col: Column, tokens: list[str] | None = None) -> Column:
    """Null when the text equals a missing-value token exactly, else the text."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when(~col.isin(tokens), col)


def scan_orders(raw: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Map missing-value tokens in text columns and NaN in double columns to null.

    Other columns (row_id and load metadata) pass through unchanged, so the
    caller keeps source order and lineage.
    """
    replaced = {c: null_token(F.col(c), tokens) for c in STRING_COLUMNS}
    replaced.update({c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS})
    return raw.withColumns(replaced)


def scanned_orders(raw: DataFrame) -> DataFrame:
    """The scanned business rows: row_id and the 21 business columns."""
    return scan_orders(raw).select("row_id", *BUSINESS_COLUMNS)
