"""Writing output tables.

Each output is its own Parquet table under one directory, named after the
output. Writing replaces the table of an earlier run, so a rerun leaves the
same set of outputs. Dates stay dates; Parquet keeps every type as is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, output_dir: str, name: str) -> str:
    """Write one output table, replacing an earlier one of the same name."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write every table under its name and return a manifest of (name, rows).

    Row counts are taken from the written tables, so the manifest describes
    what is on storage.
    """
    counts = []
    for name, df in tables.items():
        path = write_table(df, output_dir, name)
        counts.append((name, spark.read.schema(df.schema).parquet(path).count()))
    schema = T.StructType(
        [T.StructField("output_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)


# Fields are quoted as RFC 4180 says: quotes double inside quotes, and a backslash is an ordinary character.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_table(df: DataFrame, output_dir: str, name: str, rows_per_file: int = 1_000_000) -> str:
    """Write one table as comma-separated text with a header in every file, dates as yyyy-MM-dd.

    Nothing is trimmed or replaced. A null is an empty field and an empty text
    a pair of quotes. Fields may hold line breaks, so a file can only be read
    as a whole; ``rows_per_file`` keeps files small enough for that.
    """
    path = table_path(output_dir, name)
    writer = df.write.mode("overwrite").options(**CSV_FORMAT, dateFormat="yyyy-MM-dd", nullValue="", emptyValue='""')
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that ``write_csv_table`` wrote; a file whose header or values do not fit ``schema`` is an error."""
    # Spark reads any field equal to the null text as null, quoted ones too. One that no file holds keeps "" apart.
    null_text = f"null-{uuid.uuid4().hex}"
    reader = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST", dateFormat="yyyy-MM-dd")
    return reader.options(nullValue=null_text, emptyValue="", maxCharsPerColumn=-1).csv(path)
