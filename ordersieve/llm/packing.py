"""Best-fit packing of documents into fixed-size training sequences.

Documents are spread over shards of bounded size and packed longest first.
Open bins are kept in order of the room they have left. A document goes to
the first bin, from the tightest fit upward, that it is compatible with: a
bin never holds two texts of one duplicate cluster, and a source may take
only a few places in it. Both conditions are single tests on bitmaps that
every bin carries.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 16_384
SOURCE_PLACES = 4
SHARD_ROWS = 4096
SHARD_CHARS = 1 << 24


def place_documents(lengths: list[int], sources: list[int], clusters: list[int], capacity: int, source_places: int) -> list[int]:
    """The bin of each document; lengths are at most ``capacity``, sources and clusters are small numbers."""
    room: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    bins = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        # A source's places fill from the lowest bit, so its last bit tells that none is left.
        first, last = 1 << sources[i] * source_places, 1 << (sources[i] + 1) * source_places - 1
        cluster = 1 << clusters[i]
        at = bisect_left(room, (lengths[i], 0))
        while at < len(room) and (source_bits[room[at][1]] & last or cluster_bits[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        while source_bits[chosen] & first:
            first <<= 1
        source_bits[chosen] |= first
        cluster_bits[chosen] |= cluster
        insort(room, (left - lengths[i], chosen))
        bins[i] = chosen
    return bins


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, source_places: int = SOURCE_PLACES, cluster: str | None = None) -> DataFrame:
    """(bin_id, n_chars, doc_ids, starts, texts): one row per packed sequence of at most ``capacity`` characters.

    ``docs`` needs doc_id, text and source; other columns are not read.
    ``cluster`` names a column with duplicate-cluster ids; without it, texts
    that are equal but for case and spacing form a cluster. Texts longer than
    the capacity are cut into pieces that fill sequences of their own, and
    the rest is packed like any document; ``starts`` has each piece's first
    character. Null and empty texts take no room but stay in the result, so
    every row appears. Null sources count as one source.
    """
    size = docs.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    shards = max(1, -(-size.n // SHARD_ROWS), -(-size.chars // SHARD_CHARS))
    same = F.col(cluster) if cluster else F.lower(F.regexp_replace("text", r"\s+", " "))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("source").alias("source"), F.xxhash64(same).alias("cluster"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "cluster"], kind="stable").reset_index(drop=True)
        full, rest = [], []
        for row, text in enumerate(shard["text"]):
            whole = len(text) // capacity if len(text) > capacity else 0
            full += [(row, k * capacity, text[k * capacity : (k + 1) * capacity]) for k in range(whole)]
            if not whole or len(text) > whole * capacity:
                rest.append((row, whole * capacity, text[whole * capacity :]))
        picked = shard.iloc[[row for row, _, _ in rest]]
        numbers = [pd.factorize(picked[c])[0].tolist() for c in ("source", "cluster")]
        bins = place_documents([len(text) for _, _, text in rest], *numbers, capacity, source_places)
        members: dict[int, list[tuple[int, int, str]]] = {}
        for number, piece in zip(bins, rest, strict=True):
            members.setdefault(number, []).append(piece)
        number = int(shard["shard"].iloc[0])
        packed = [*members.values(), *([piece] for piece in full)]
        ids = shard["doc_id"].astype(object).where(shard["doc_id"].notna(), None)
        return pd.DataFrame(
            {
                "bin_id": [f"{number}-{k}" for k in range(len(packed))],
                "n_chars": [sum(len(text) for _, _, text in group) for group in packed],
                "doc_ids": [[ids[row] for row, _, _ in group] for group in packed],
                "starts": [[start for _, start, _ in group] for group in packed],
                "texts": [[text for _, _, text in group] for group in packed],
            }
        )

    return rows.groupBy("shard").applyInPandas(pack, f"bin_id string, n_chars long, doc_ids array<{dict(docs.dtypes)['doc_id']}>, starts array<long>, texts array<string>")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
