"""Exact duplicate texts by an extendible-hash index on shared files.

Texts are addressed by the leading bits of their 64-bit key. The directory
starts with one bucket and doubles while any bucket holds more keys than its
capacity, so bucket sizes follow the data. Owner tasks take ranges of keys,
chain different texts that share a key, and compare bytes. Copies that meet
in one record batch are folded into one page entry first, so a text with very
many copies reaches its owner once per batch, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.plans.workspace import run_dir

BUCKET_KEYS = 8192
MAX_DEPTH = 24


def split_buckets(counts: DataFrame, bits: int, capacity: int) -> DataFrame:
    """(slot, bucket) of every directory slot in use; ``counts`` has the keys ``n`` per slot of ``bits`` leading bits.

    A bucket is named by its first slot. One that holds more than ``capacity``
    keys is split by the next bit until it fits or the bits are used up, so
    every slot belongs to the largest bucket around it that fits.
    """
    every = counts.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    placed = every.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)"))
    fits = placed.groupBy("depth", "bucket").agg(F.sum("n").alias("keys")).where((F.col("keys") <= capacity) | (F.col("depth") == bits))
    return placed.join(fits, ["depth", "bucket"]).groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"))


def page_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per different text of a batch, with the ids of the rows that have it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        coded = batch.column(1).dictionary_encode()
        codes = coded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        sizes = np.bincount(codes, minlength=len(coded.dictionary))
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        members = pa.ListArray.from_arrays(offsets, batch.column(0).take(pa.array(order)))
        yield pa.RecordBatch.from_arrays([coded.dictionary, members], ["text", "members"])


def chain_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts of each key; entries arrive sorted by key."""
    key, chain = None, []
    for batch in batches:
        places = np.zeros(batch.num_rows, np.int32)
        texts = batch.column(batch.schema.get_field_index("text"))
        for i, k in enumerate(batch.column(batch.schema.get_field_index("key")).to_pylist()):
            text = texts[i].as_buffer()
            if k != key:
                key, chain = k, []
            place = next((n for n, other in enumerate(chain) if other.equals(text)), len(chain))
            if place == len(chain):
                chain.append(pa.py_buffer(text.to_pybytes()))
            places[i] = place
        kept = [n for n in batch.schema.names if n != "text"]
        columns = [batch.column(batch.schema.get_field_index(n)) for n in kept]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(places)], [*kept, "chain"])


def build_index(docs: DataFrame, folder: str, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Write and return the index: one row per page entry with bucket, key, chain, text_sha256, page and members."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = texts.select(F.xxhash64("text").alias("key")).distinct()
    keys.write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    bits = min(MAX_DEPTH, max(1, (4 * keys.count() // capacity).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits)
    split_buckets(keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")), bits, capacity).write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory")

    entries = texts.mapInArrow(page_entries, f"text string, members array<{dict(docs.dtypes)['doc_id']}>")
    keyed = entries.withColumns({"key": F.xxhash64("text"), "text_sha256": F.sha2("text", 256)}).withColumn("slot", slot)
    owned = keyed.join(directory, "slot").drop("slot").repartition("bucket").sortWithinPartitions("bucket", "key")
    chained = owned.mapInArrow(chain_entries, owned.drop("text").withColumn("chain", F.lit(0)).schema)
    chained.withColumn("page", F.monotonically_increasing_id()).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def text_groups(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, key), one row per row of ``docs``.

    Texts are equal when their bytes are; null counts as the empty text. The
    row with the largest doc_id stays, and exactly one row of a group has
    ``kept``, also when rows repeat an id. Null ids sort lowest, so a row
    without an id stays only where no copy has one.
    """
    index = build_index(docs, run_dir(docs.sparkSession, "exact_copies"), capacity)
    # Copies stay folded in their page entries until the result is known, so a very common text is a few rows here.
    last = F.array_max(F.transform("members", lambda doc_id, at: F.struct(doc_id.alias("doc_id"), F.col("page").alias("page"), at.alias("at"))))
    totals = index.groupBy("key", "chain").agg(F.max(last).alias("best"), F.sum(F.size("members")).alias("group_size"))
    rows = index.join(totals, ["key", "chain"]).select("*", F.posexplode("members").alias("at", "doc_id"))
    return rows.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("page") == F.col("best.page")) & (F.col("at") == F.col("best.at"))).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_copies(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that stay when every text is kept once."""
    kept = text_groups(docs, capacity).where("kept").select(F.col("doc_id").alias("__id"), F.col("key").alias("__key"))
    keyed = docs.withColumn("__own", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__key"))
    return keyed.join(kept, same).dropDuplicates(["doc_id", "__own"]).select(*docs.columns)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and the text's digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return text_groups(docs).drop("key")
