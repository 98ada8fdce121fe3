"""Folders of export files that carry no row numbers and may differ in their columns.

A row's place is taken from the files alone: the file's name, then the row's
index in the file, which Parquet readers report whatever way a file is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersieve.operators.ordering import number_rows
from ordersieve.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS
from ordersieve.sources.orders import check_schema

ROWS_PER_FILE = 1 << 36
FURTHER_COLUMNS = "further_columns"


def list_files(rows: DataFrame, work_dir: str) -> DataFrame:
    """(file_path, source_file, file_no): the files of ``rows``, numbered by name; the name goes without its ending."""
    files = rows.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name")).distinct()
    numbered = number_rows(files, ["file_name", "file_path"], f"{work_dir}/files")
    name = F.regexp_replace("file_name", r"\.[^.]*$", "")
    return numbered.select("file_path", name.alias("source_file"), F.col("position").alias("file_no"))


def read_export_folder(spark: SparkSession, path: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """The business columns of all files under ``path`` with their ``source_order``, and the list of files.

    Columns that no business column explains are packed into
    ``further_columns``, null where a file lacks them. ``work_dir`` is a new
    folder.
    """
    rows = spark.read.option("mergeSchema", True).parquet(path)
    check_schema(rows.schema, T.StructType([T.StructField(n, t) for n, t in BUSINESS_FIELDS]), "export folder")
    further = [F.col(f"`{c}`") for c in rows.columns if c not in BUSINESS_COLUMNS]
    files = list_files(rows, work_dir)
    row_index = F.col("_metadata.row_index").alias("row_index")
    packed = [F.struct(*further).alias(FURTHER_COLUMNS)] if further else []
    placed = rows.select(*BUSINESS_COLUMNS, *packed, F.col("_metadata.file_path").alias("file_path"), row_index)
    # The short list goes to the rows: shuffled by file, all rows of a file would meet in one task.
    placed = placed.join(F.broadcast(files), "file_path")
    order = F.col("file_no") * ROWS_PER_FILE + F.col("row_index")
    return placed.withColumn("source_order", order).drop("file_path", "source_file", "file_no", "row_index"), files


def source_place(order_col: str) -> tuple:
    """The file number and the row number from 1, as columns, out of a source order."""
    return F.floor(F.col(order_col) / ROWS_PER_FILE).alias("file_no"), (F.pmod(F.col(order_col), F.lit(ROWS_PER_FILE)) + 1).alias("source_row")
