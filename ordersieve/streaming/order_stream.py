"""The audit as a stream: export rows arrive as files and the tables stay current.

A Structured Streaming query reads export files as they land and hands each
micro-batch to a ``MergeTable`` through ``foreachBatch``. The stream's
checkpoint records which files were read; the merge table's log records
which batches and which landed files were merged, so a batch replayed after a
failure is skipped and no row is lost or counted twice, even if a stream with
a new checkpoint reads its landing folder from the start. There is no watermark: rows
that arrive months after their order date, and copies re-sent weeks later,
are merged like any other row.

With every batch the job writes, under the table folder, the cleaned rows
whose flags the batch can change (``changes/<part>``) and the quality report
with the batch in it (``metrics/<part>``). The batch counts only once both
are written; after a stop before that, the whole batch is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.schemas import RAW_ORDERS_SCHEMA
from ordersieve.sources.orders import scan_orders
from ordersieve.streaming.merge_table import MergeTable


def merge_batch(table: MergeTable, rows: DataFrame, stream_id: str, batch_id: int) -> None:
    """Merge one micro-batch of raw export rows and write what it changes."""
    batch = (stream_id, batch_id)
    part = table.stage(scan_orders(rows), batch)
    if part is None:
        return
    table.changed_rows(part).write.parquet(f"{table.table_dir}/changes/{part}")
    table.quality_report(pending=part).write.parquet(f"{table.table_dir}/metrics/{part}")
    table.commit(part, batch)


def start_order_stream(
    spark: SparkSession,
    landing_path: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the streaming audit over Parquet export files under ``landing_path``.

    With ``available_now`` the query merges every file present and stops;
    otherwise it keeps running and merges files as they arrive. Returns the
    StreamingQuery.
    """
    table = MergeTable(spark, table_dir)
    stream = (
        spark.readStream.schema(RAW_ORDERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .select("*", F.col("_metadata.file_path").alias("landed_file"))
    )
    writer = (
        stream.writeStream.foreachBatch(lambda rows, batch_id: merge_batch(table, rows, checkpoint_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"order_stream_{abs(hash(table_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_order_stream(spark: SparkSession, landing_path: str, table_dir: str, checkpoint_dir: str, **options) -> MergeTable:
    """Run the streaming audit over the files present now, then return its table."""
    query = start_order_stream(spark, landing_path, table_dir, checkpoint_dir, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return MergeTable(spark, table_dir)


def latest_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality report written with the most recent batch."""
    table = MergeTable(spark, table_dir)
    latest = table.log().where(F.col("stream_id").isNotNull()).agg(F.max_by("part", "merged_at").alias("part")).first()
    if latest.part is None:
        raise ValueError(f"no batch has been merged into {table_dir}")
    return spark.read.parquet(f"{table.table_dir}/metrics/{latest.part}")
