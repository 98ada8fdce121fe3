"""Centroid clustering of embeddings over a vector-approximation file.

Every vector is stored with its components as whole numbers and, beside them,
one cell number of 8 bits a component. For each centroid a lookup table gives
the least and the greatest share that a cell can add to the distance, so
adding up 64 entries bounds the distance without looking at the vector. Where
the bounds of one centroid lie below those of all others, the cluster is
certain; only where they overlap is the full vector decoded and measured.

Distances are taken relative to the middle of all centroids. That takes the
same amount from a vector's distance to each of them, keeps their order and
makes the bounds far narrower: on text embeddings about 85 of 100 vectors are
decided by their cells.

A round reads both sets of centroids, the last and the present one, and adds
up only the vectors that changed sides. Nothing but the centroids is kept
between rounds, so a lost task is simply run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.plans.workspace import run_dir

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
CELLS = 256
SPREAD = 3.0  # inner cells cover the mean and so many standard deviations on either side
CHUNK = 2048
LARGEST = 8192.0  # larger components would overflow the exact sums of squares


class Bounds(NamedTuple):
    """Centroids, and what each cell adds at least and at most to the relative distance to each of them."""

    centers: np.ndarray
    least: np.ndarray
    most: np.ndarray


def usable_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding) of vectors with exactly ``dimensions`` components, none null, NaN, infinite or beyond ``LARGEST``."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= F.lit(LARGEST)))
    return embeddings.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & fits)


def whole_numbers(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """floor(SCALE * component) of every vector of a batch."""
    parts = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts * SCALE).astype(np.int64).reshape(-1, dimensions)


def cell_edges(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """First whole number of each cell per dimension, and the number after the last cell's; from one pass over all vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = whole_numbers(batch, dimensions)
                columns = [np.arange(dimensions), np.full(dimensions, float(len(v))), v.sum(0) * 1.0, (v * 1.0 * v).sum(0), v.min(0), v.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["d", "n", "total", "squares", "low", "high"])

    parts = vectors.mapInArrow(measure, "d long, n double, total double, squares double, low long, high long")
    sums = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    t = parts.groupBy("d").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").toPandas()
    mean = t["total"] / t["n"]
    reach = SPREAD * np.sqrt(np.maximum(t["squares"] / t["n"] - mean**2, 1.0))
    inner = np.ceil(np.linspace(mean - reach, mean + reach, CELLS - 1, axis=1)).astype(np.int64)
    low, high = t["low"].to_numpy(np.int64)[:, None], t["high"].to_numpy(np.int64)[:, None]
    return np.hstack([low, np.clip(inner, low, high + 1), high + 1])


def approximate(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """(vec_id, cells, parts): one byte per component, and the components as 32-bit whole numbers."""
    dimensions = len(edges)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = whole_numbers(batch, dimensions)
                cells = np.stack([np.searchsorted(edges[d, 1:-1], v[:, d], "right") for d in range(dimensions)], axis=1).astype(np.uint8)
                rows = [batch.column(0), pa.array([c.tobytes() for c in cells], pa.binary()), pa.array([p.tobytes() for p in v.astype(np.int32)], pa.binary())]
                yield pa.RecordBatch.from_arrays(rows, ["vec_id", "cells", "parts"])

    return vectors.mapInArrow(encode, f"vec_id {dict(vectors.dtypes)['vec_id']}, cells binary, parts binary")


def bounds(centers: np.ndarray, edges: np.ndarray) -> Bounds:
    """Lookup tables of (dimension * CELLS + cell, centroid)."""
    middle = centers.sum(0) // len(centers)

    def share(values: np.ndarray) -> np.ndarray:
        return (values[:, :, None] - centers.T[:, None, :]) ** 2 - ((values - middle[:, None]) ** 2)[:, :, None]

    # The share is linear in the component, so it is least and greatest at the ends of a cell.
    first, last = share(edges[:, :-1]), share(edges[:, 1:] - 1)
    return Bounds(centers, np.minimum(first, last).reshape(-1, len(centers)), np.maximum(first, last).reshape(-1, len(centers)))


def column_bytes(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A binary column whose values all have ``width`` bytes, as a matrix without copying."""
    start = column.offset * width
    return np.frombuffer(column.buffers()[2], np.uint8)[start : start + len(column) * width].view(kind).reshape(len(column), -1)


def squared_distances(parts: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack([((parts - c) ** 2).sum(axis=1) for c in centers], axis=1)


def nearest(cells: np.ndarray, parts: np.ndarray, table: Bounds) -> np.ndarray:
    """The nearest centroid of every vector, the smaller number in a tie."""
    places = cells + np.arange(cells.shape[1]) * CELLS
    least, most = table.least[places].sum(axis=1), table.most[places].sum(axis=1)
    possible = least <= most.min(axis=1, keepdims=True)
    cluster = possible.argmax(axis=1)
    overlap = np.flatnonzero(possible.sum(axis=1) > 1)
    cluster[overlap] = squared_distances(parts[overlap].astype(np.int64), table.centers).argmin(axis=1)
    return cluster


def chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, cells, parts) of at most ``CHUNK`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(at, CHUNK)
            yield rows.column(0), column_bytes(rows.column(1), dimensions, np.uint8), column_bytes(rows.column(2), 4 * dimensions, np.int32)


def changed_sums(vectors: DataFrame, before: Bounds | None, after: Bounds) -> np.ndarray:
    """How row counts (first column) and component sums of the clusters change from ``before`` to ``after``."""
    k, dimensions = after.centers.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, dimensions + 1), np.int64)
        for _, cells, parts in chunks(batches, dimensions):
            new = nearest(cells, parts, after)
            old = np.full(len(new), -1) if before is None else nearest(cells, parts, before)
            moved = np.flatnonzero(new != old)
            full = np.hstack([np.ones((len(moved), 1), np.int64), parts[moved]])
            for c in range(k):
                change[c] += full[new[moved] == c].sum(axis=0) - full[old[moved] == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(change.size)), pa.array(change.ravel())], ["place", "change"])

    out = np.zeros(k * (dimensions + 1), np.int64)
    table = vectors.mapInArrow(add, "place long, change long").groupBy("place").agg(F.sum("change").alias("change")).toPandas()
    out[table["place"].to_numpy(int)] = table["change"].to_numpy(np.int64)
    return out.reshape(k, dimensions + 1)


def find_centers(vectors: DataFrame, edges: np.ndarray, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids of approximated vectors after ``rounds`` rounds; fewer than ``clusters`` if there are fewer vectors.

    They start as the vectors whose ids have the smallest hashes. Each round
    replaces a centroid by the floor of its vectors' mean; one without
    vectors stays. Rounds end early once nothing changes any more.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(F.asc_nulls_last(key), "parts").limit(clusters).select("parts").collect()
    centers = np.stack([np.frombuffer(r.parts, np.int32) for r in first]).astype(np.int64)
    before, sums = None, np.zeros((len(centers), len(edges) + 1), np.int64)
    for _ in range(rounds):
        table = bounds(centers, edges)
        sums += changed_sums(vectors, before, table)
        n = sums[:, :1]
        following = np.where(n > 0, sums[:, 1:] // np.maximum(n, 1), centers)
        if (following == centers).all():
            break
        before, centers = table, following
    return centers


def assign(vectors: DataFrame, table: Bounds) -> DataFrame:
    """(vec_id, cluster, distance) of every approximated vector; the distance is squared and exact."""
    dimensions = table.centers.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, cells, parts in chunks(batches, dimensions):
            cluster = nearest(cells, parts, table)
            distance = ((parts - table.centers[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(measure, f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance long")


def cluster_vectors(embeddings: DataFrame, folder: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Clusters of all usable rows of ``embeddings`` (vec_id, embedding), written to the new ``folder``, and the centroids.

    Repeated rows count as often as they occur. Rows that
    ``usable_vectors`` leaves out are not in the result; without any usable
    row it is empty and there are no centroids.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings, dimensions)
    if usable.isEmpty():
        return usable.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), np.zeros((0, dimensions), np.int64)
    edges = cell_edges(usable, dimensions)
    approximate(usable, edges).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    centers = find_centers(vectors, edges, clusters, rounds)
    assign(vectors, bounds(centers, edges)).write.parquet(f"{folder}/clusters")
    return spark.read.parquet(f"{folder}/clusters"), centers


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance, sums of distances and centroid fingerprint of every usable embedding."""
    assigned, centers = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), run_dir(spark, "embedding_clusters"))
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centers]
    rows = [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
