"""Resampling documents towards a target distribution.

Documents and target texts are described by hashed runs of words. A bucket
that is more common in the target than in the corpus has a positive gain, and
a document's weight is the mean gain of its features. Adding a fixed random
number to each weight and taking the highest sums draws documents without
replacement, with a chance that grows with their weight.

The cut between drawn and other documents is found without sorting them all:
every partition names the median of the keys that are still in question, the
median of those medians, weighted by how many keys each stands for, splits
them, and the side that cannot hold the cut is dropped. At least a quarter of
the keys goes each time, whatever their distribution. Only the drawn documents
are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.buffers import lower_ascii, pieces
from ordersieve.plans.workspace import run_dir

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
LONG_WORD = 64

# The checksum of every single byte, from which the checksum of any text is built (the reflected polynomial of CRC-32).
CRC_TABLE = np.array([zlib.crc32(bytes([b ^ 0xFF])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of earlier texts (0 for none) followed by data[start:end]."""
    out = crc.astype(np.uint32, copy=True)
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(out[i]))
    left = np.flatnonzero(lengths <= LONG_WORD)
    left = left[np.argsort(-lengths[left], kind="stable")]
    state, at, lengths = ~out[left], starts[left], lengths[left]
    # Longest words first, so that those with a further byte are always the first ones.
    further = np.searchsorted(-lengths, -np.arange(1, LONG_WORD + 1), "right")
    for i, n in enumerate(further[: lengths[0] if len(lengths) else 0]):
        state[:n] = CRC_TABLE[(state[:n] ^ data[at[:n] + i]) & np.uint32(0xFF)] ^ (state[:n] >> np.uint32(8))
    out[left] = ~state
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every run of 1 to ``longest`` words, and the number of words of each row.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    """
    low = lower_ascii(data)
    solid = ((low >= 48) & (low <= 57)) | ((low >= 97) & (low <= 122)) | (low >= 128)
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])))
    last = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1
    row = np.searchsorted(offsets, first, "right") - 1
    n_words = np.bincount(row, minlength=len(offsets) - 1)
    crc = extend_crc(np.zeros(len(first), np.uint32), low, first, last)
    rows, hashes = [row], [crc]
    space = np.frombuffer(b" ", np.uint8)
    for length in range(2, longest + 1):
        n = max(len(first) - length + 1, 0)
        crc = extend_crc(crc[:n], space, np.zeros(n, int), np.ones(n, int))
        crc = extend_crc(crc, low, first[length - 1 :], last[length - 1 :])
        inside = row[:n] == row[length - 1 :]
        rows.append(row[:n][inside])
        hashes.append(crc[inside])
    return np.concatenate(rows), (np.concatenate(hashes) % np.uint32(buckets)).astype(np.int64), n_words


def count_buckets(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in pieces(batches, "text"):
            total += np.bincount(feature_buckets(data, offsets, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    parts = texts.select("text").where("text is not null").mapInArrow(count, "bucket long, n long")
    table = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[table["bucket"].to_numpy(int)] = table["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth-exact log ratio of the buckets' smoothed shares in target and corpus."""
    all_corpus, all_target, n = float(corpus.sum()), float(target.sum()), float(len(corpus))
    ratios = [((t + 1.0) * (all_corpus + n)) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per row; the weight is the floored mean gain, 0 without features."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(batches, "text"):
            row, bucket, n_words = feature_buckets(data, offsets, longest, len(gains))
            n = np.bincount(row, minlength=piece.num_rows)
            order = np.argsort(row, kind="stable")
            sums = np.append(0, np.cumsum(gains[bucket[order]]))
            ends = np.cumsum(n)
            total = sums[ends] - sums[ends - n]
            columns = [piece.column(0), pa.array(n_words), pa.array(n), pa.array(np.where(n > 0, total // np.maximum(n, 1), 0))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(measure, schema)


def add_chance(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus a Gumbel-distributed number that depends on ``seed`` and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return weighed.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))))


def median_key(score: np.ndarray, doc_id: np.ndarray) -> tuple[int, int, int]:
    """(number of keys, score and id of the middle one), the highest score first and smaller ids first in a tie."""
    order = np.lexsort((doc_id, -score))
    middle = order[len(order) // 2]
    return len(order), int(score[middle]), int(doc_id[middle])


def cutoff_key(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The (score, doc_id) of the last of the ``wanted`` highest keys; ``keys`` must be stored and hold that many."""
    above = F.lit(True)  # keys that may still be the cut
    pivot: tuple[int, int] | None = None

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
        for batch in batches:
            for column, values in zip(columns, batch.columns):
                column.append(values.to_numpy())
        score, doc_id = (np.concatenate(c) for c in columns)
        # The pivot itself and its repeats are a side of their own.
        side = np.zeros(len(score), int) if pivot is None else np.sign(np.where(score != pivot[0], pivot[0] - score, doc_id - pivot[1]))
        rows = [(s, *median_key(score[side == s], doc_id[side == s])) for s in (-1, 0, 1) if (side == s).any()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, ["side", "n", "score", "doc_id"])

    while True:
        found = keys.select("score", "doc_id").where(above).mapInArrow(split, "side long, n long, score long, doc_id long").toPandas()
        if pivot is None:
            left = found
        else:
            before, equal = int(found["n"][found["side"] < 0].sum()), int(found["n"][found["side"] == 0].sum())
            if before < wanted <= before + equal:
                return pivot
            higher = wanted <= before
            after = (F.col("score") < pivot[0]) | ((F.col("score") == pivot[0]) & (F.col("doc_id") > pivot[1]))
            same = (F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])
            above = above & (~after & ~same if higher else after)
            left = found[found["side"] == (-1 if higher else 1)]
            wanted -= 0 if higher else before + equal
        left = left.sort_values(["score", "doc_id"], ascending=[False, True])
        middle = int(np.searchsorted(np.cumsum(left["n"].to_numpy()) * 2, left["n"].sum()))
        pivot = int(left["score"].iloc[middle]), int(left["doc_id"].iloc[middle])


def reaches(cut: tuple[int, int]) -> Column:
    """Whether a row's (score, doc_id) comes no later than ``cut``."""
    return (F.col("score") > cut[0]) | ((F.col("score") == cut[0]) & (F.col("doc_id") <= cut[1]))


def rank_rows(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1, the highest score first and smaller ids first in a tie."""
    spark = rows.sparkSession
    # The number gives the sorted partition in its upper and the place within it in its lower 33 bits.
    numbered = rows.orderBy(F.desc("score"), F.asc("doc_id")).withColumn("place", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/ranked")
    numbered = spark.read.parquet(f"{folder}/ranked").withColumn("part", F.shiftright("place", 33))
    sizes = numbered.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.append(0, np.cumsum([r.n for r in sizes], dtype=np.int64))
    before = spark.createDataFrame([(r.part, int(s)) for r, s in zip(sizes, starts)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(F.broadcast(before), "part").select(*rows.columns, rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``; the rank is null for rows that are not drawn.

    ``percent`` of the rows with at least ``least_words`` words are drawn, the
    number rounded down. Null texts are empty. A row without an id has no
    score and cannot be drawn. Of repeated rows with the score of the cut, as
    many are drawn as fit. ``folder`` is a new one.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs, longest), count_buckets(target, longest))
    add_chance(weigh(docs, gains, longest), seed).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    columns = ["doc_id", "n_features", "weight", "score"]
    wanted = scored.where(eligible).count() * percent // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = cutoff_key(scored.where(eligible), wanted)
    drawn = F.coalesce(eligible & reaches(cut), F.lit(False))
    ranked = rank_rows(scored.where(drawn).select(*columns), folder)
    others = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return others.unionByName(ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that resemble the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, run_dir(spark, "importance_sample"))
