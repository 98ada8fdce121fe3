"""Find training documents that contain benchmark passages, changed words included.

Spaced seeds sample a few of the tokens under a mask and ignore the others, so
a replaced word breaks only the seeds that use it. Equal seeds of a document
and a benchmark item give an alignment, which is then checked token by token
around the hit: it counts when most tokens of a stretch agree.

Short items leave little room for masks, so they have further ones. Those of
10 to 13 tokens are found wherever any two words are replaced; shorter ones are
found word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.buffers import lower_ascii, mix, pieces, span_hashes, words
from ordersieve.plans.workspace import run_dir

MASKS = ("1101100101", "1011010011", "11100010101")
SHORT_MASKS = {10: ("111011", "110001011"), 11: ("111011", "110001011"), 12: ("111111",), 13: ("111111",)}
SHORTEST_CHANGED = 10
SHORTEST_QUOTED = 5
STRETCH = 13
MIN_AGREE = 0.8
FILTER_BITS = 1 << 24
REACH = 24


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens (runs of letters and digits in lower case) and the number before each row."""
    low = lower_ascii(data)
    plain = ((low >= 97) & (low <= 122)) | (low >= 128) | ((low >= 48) & (low <= 57))
    starts, ends, before = words(np.where(plain, low, np.uint8(32)), offsets)
    return (span_hashes(low, starts, ends) if len(starts) else np.zeros(0, np.uint64)), before


def masks_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of ``size`` tokens."""
    if size < SHORTEST_CHANGED:
        return ("1" * size,) if size else ()
    return MASKS + SHORT_MASKS.get(size, ())


def seeds(hashes: np.ndarray, before: np.ndarray, masks: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """(seed, position of its first token) under every mask, never across rows.

    Masks under five tokens apply only to rows of just that size: so few words stand in any text.
    """
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(before[1:], np.diff(before))
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask in masks:
        if len(mask) < SHORTEST_QUOTED:
            at = before[:-1][np.diff(before) == len(mask)]
        else:
            at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= last)
        total = np.full(len(at), int(f"1{mask}", 2), np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
        found.append(mix(total))
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def slots(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each seed."""
    return (seed & np.uint64(FILTER_BITS - 1)).astype(np.int64), ((seed >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, tokens, hits) of the different benchmark texts; of equal texts the smallest item_id stands for all."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(batches, "text"):
            hashes, before = tokens(data, offsets)
            rows, hits = [], []
            for a, b in zip(before[:-1], before[1:], strict=True):
                seed, at = seeds(hashes[a:b], np.array([0, b - a]), masks_for(int(b - a)))
                rows.append(hashes[a:b].view(np.int64))
                hits.append(list(zip(seed.view(np.int64).tolist(), at.tolist(), strict=True)))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(rows, pa.list_(pa.int64())), pa.array(hits, pa.list_(pa.struct([("seed", pa.int64()), ("item_at", pa.int32())])))],
                ["item_id", "item_tokens", "hits"],
            )

    texts = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text")
    return texts.mapInArrow(read, f"item_id {dict(benchmark.dtypes)['item_id']}, item_tokens array<long>, hits array<struct<seed:long,item_at:int>>")


def seed_filter(known: DataFrame) -> np.ndarray:
    """A Bloom filter of the benchmark's seeds: always 2 MB, however many there are."""
    both = known.select(F.explode(F.array(F.col("seed").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("seed", 32).bitwiseAND(FILTER_BITS - 1))).alias("slot"))
    rows = both.groupBy(F.call_function("bitmap_bucket_number", "slot").alias("part")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", "slot")).alias("bits")
    )
    out = np.zeros(FILTER_BITS + (1 << 15), bool)
    for part, bits in rows.collect():
        # Bucket 1 holds slots 1 to 32768, and slot 0 falls into bucket 0.
        start = (part - 1) * 32768 + 1 if part else 0
        flags = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        out[max(start, 0) : max(start, 0) + len(flags)] |= flags[: len(out) - max(start, 0)].astype(bool)
    return np.packbits(out)


def agreement(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep alignments in which some stretch agrees well enough; report the longest such run of stretches."""
    for frame in rows:
        found = []
        for doc, start, item, shift, mine, theirs in zip(
            frame["doc_id"], frame["region_at"], frame["item_id"], frame["shift"], frame["tokens"], frame["item_tokens"], strict=True
        ):
            first = max(0, shift)
            last = min(len(mine), len(theirs) + shift)
            equal = np.asarray(mine[first:last]) == np.asarray(theirs[first - shift : last - shift])
            size = min(STRETCH, len(theirs))
            if len(equal) < size:
                continue
            sums = np.convolve(equal, np.ones(size, int), "valid")
            good = np.flatnonzero(sums >= MIN_AGREE * size)
            if len(good):
                runs = np.split(good, np.flatnonzero(np.diff(good) > size) + 1)
                longest = max(runs, key=lambda run: run[-1] - run[0])
                a, b = longest[0], longest[-1] + size
                found.append((doc, item, start + first + a, b - a, int(equal[a:b].sum())))
        yield pd.DataFrame(found, columns=["doc_id", "item_id", "first_token", "n_tokens", "n_equal"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_token, n_tokens, n_equal): benchmark passages found in documents.

    A passage counts from 13 tokens on, with at least 80 % of the tokens equal.
    Shorter items count as a whole: from 10 tokens on with 80 % equal, from 5 on
    word for word, and below that where they are all that a document says. Null and
    empty texts match nothing; equal benchmark texts are reported under their
    smallest item_id; rows without doc_id are reported with a null id.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "decontamination")
    benchmark_items(benchmark).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    known = items.select("item_id", F.explode("hits").alias("hit")).select("item_id", "hit.*")
    wanted = seed_filter(known)
    sizes = items.select(F.least(F.size("item_tokens"), F.lit(STRETCH + 1)).alias("size")).distinct().collect()
    masks = sorted({mask for r in sizes for mask in masks_for(r["size"])})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(batches, "text"):
            hashes, before = tokens(data, offsets)
            seed, at = seeds(hashes, before, masks)
            passes = np.ones(len(seed), bool)
            for slot in slots(seed):
                passes &= (wanted[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
            seed, at = seed[passes], at[passes]
            order = np.argsort(at, kind="stable")
            seed, at = seed[order], at[order]
            row = np.searchsorted(before, at, "right") - 1
            # Hits of one document that are near each other share a region, so its tokens are sent once.
            cuts = np.flatnonzero((np.diff(at) > REACH) | (np.diff(row) > 0)) + 1
            bounds = [0, *cuts.tolist(), len(at)] if len(at) else [0]
            out = {"doc": [], "region_at": [], "tokens": [], "hits": []}
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                low = max(before[row[a]], at[a] - REACH)
                high = min(before[row[a] + 1], at[b - 1] + REACH + len(MASKS[0]))
                out["doc"].append(row[a])
                out["region_at"].append(int(low - before[row[a]]))
                out["tokens"].append(hashes[low:high].view(np.int64))
                out["hits"].append(list(zip(seed[a:b].view(np.int64).tolist(), (at[a:b] - low).tolist(), strict=True)))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0).take(pa.array(out["doc"], pa.int64())),
                    pa.array(out["region_at"], pa.int32()),
                    pa.array(out["tokens"], pa.list_(pa.int64())),
                    pa.array(out["hits"], pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
                ],
                ["doc_id", "region_at", "tokens", "hits"],
            )

    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.where("text is not null").select("doc_id", "text")
    texts.mapInArrow(scan, f"doc_id {id_type}, region_at int, tokens array<long>, hits array<struct<seed:long,at:int>>").withColumn(
        "region", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")
    hits = regions.select("region", F.explode("hits").alias("hit")).select("region", "hit.*")
    aligned = hits.join(known, "seed").select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    checked = (
        aligned.join(regions.drop("hits"), "region")
        .join(items.drop("hits"), "item_id")
        .select("doc_id", "region_at", "item_id", "shift", "tokens", "item_tokens")
        .mapInPandas(agreement, f"doc_id {id_type}, item_id {dict(benchmark.dtypes)['item_id']}, first_token int, n_tokens int, n_equal int")
    )
    return checked.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_tokens", -F.col("first_token"))).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col3")).alias("first_token"), "best.n_tokens", "best.n_equal"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns as they are, that contain no benchmark passage; rows without doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the item and the place."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
