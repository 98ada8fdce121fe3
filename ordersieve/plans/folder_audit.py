"""Clean a folder of export files and trace every kept row to its place in a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators.duplicates import cleaned_from_variants
from ordersieve.plans.audit import OrderAudit
from ordersieve.schemas import CLEANED_COLUMNS
from ordersieve.sources.export_folder import FURTHER_COLUMNS, read_export_folder, source_place
from ordersieve.sources.orders import scan_orders


def clean_export_folder(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """The cleaned table of all files under ``path``, with ``source_file`` and ``source_row`` of each kept row.

    Of copies, the first by file name and place in the file stays. Rows that
    differ in any further column of the files are not copies of each other.
    ``work_dir`` is a new folder.
    """
    rows, files = read_export_folder(spark, path, work_dir)
    further = [FURTHER_COLUMNS] if FURTHER_COLUMNS in rows.columns else []
    audit = OrderAudit(scan_orders(rows), order_col="source_order", further_key=further).materialize(f"{work_dir}/audit")
    cleaned = cleaned_from_variants(audit.variants, extra=["_order"])
    placed = cleaned.select(*source_place("_order"), *CLEANED_COLUMNS).join(F.broadcast(files.drop("file_path")), "file_no")
    return placed.select("source_file", "source_row", *CLEANED_COLUMNS)
