"""Remove every passage of 100 bytes or more that already occurred earlier.

All 100-byte strings of the corpus are sorted, so that repeats become
neighbours, without ever moving a string on its own:

* Each string is routed by its smallest 16-byte gram. Neighbouring strings of
  a text mostly share that gram and travel as one segment, so about three
  times the text is moved instead of a hundred times. Grams that a bounded
  sample shows to be very common rank behind all others: a string is routed
  by a common phrase only if it holds nothing else, and such strings are
  copies of each other that fold into one.
* A bucket's owner sorts its strings by deep-shallow sorting: a multikey
  radix pass over the first bytes, then, for groups that still agree, blind
  tries, which jump to the next position where a group differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.buffers import BASE, _TABLE, mix, pieces, powers, runs, segments, span_hashes

LENGTH = 100
GRAM = 16
SHALLOW = 24
BUCKET_BYTES = 24_000_000
CHUNK_STRINGS = 1_000_000
SAMPLE_BYTES = 16_000_000
SLOTS = 1 << 22
COMMON = 24
TOP = np.uint64(1 << 63)


def gram_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of the 16 bytes from every position on, and prefix sums that give one for any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLE[data] * powers(len(data)), out=sums[1:])
    back = powers(len(data) + 1, pow(BASE, -1, 1 << 64))
    n = max(0, len(data) - GRAM + 1)
    return mix((sums[GRAM : GRAM + n] - sums[:n]) * back[:n]) >> np.uint64(1), sums


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def routed_segments(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(route, start, strings, self_repeats, fingerprint) of each run of strings with the same smallest gram."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool, np.uint64))
    grams, sums = gram_hashes(data)
    grams = np.where(common[(grams & np.uint64(SLOTS - 1)).astype(np.int64)], grams | TOP, grams)
    least = sliding_min(grams, LENGTH - GRAM + 1)
    row_ends = np.repeat(offsets[1:], np.diff(offsets))
    inside = np.arange(len(least)) + LENGTH <= row_ends[: len(least)]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    fresh = offsets[1:-1][offsets[1:-1] < len(least)]
    new[fresh] = inside[fresh]
    start = np.flatnonzero(new)
    if not len(start):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool, np.uint64))
    strings = np.add.reduceat(inside, start, dtype=np.int64)
    span = strings + LENGTH - GRAM
    at = np.repeat(start, span) + segments(span)
    again = np.add.reduceat(grams[at] == np.repeat(least[start], span), np.cumsum(span) - span, dtype=np.int64) > 1
    back = powers(len(data) + 1, pow(BASE, -1, 1 << 64))
    return least[start], start, strings, again, mix((sums[start + strings + LENGTH - 1] - sums[start]) * back[start] + strings.astype(np.uint64))


def later_copies(route: np.ndarray, print_: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, later): positions of the earliest of each group of equal segments, and of those behind it."""
    order = np.lexsort((start, doc, print_, route))
    edges = runs(mix(route[order]) ^ print_[order])
    first = np.repeat(order[edges[:-1]], np.diff(edges))
    later = (doc[order] != doc[first]) | (start[order] != start[first])
    return order[edges[:-1]], order[later]


def sort_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(strings, group): the strings that equal another one, by number, sorted, with the number of their group of equals.

    ``at`` has the place of each string in ``data``; only strings of the same
    starting ``group`` are compared.
    """
    wide = np.zeros(len(data), np.uint64)
    for k in range(8):
        wide[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    depths = [*range(0, LENGTH - 8, 8), LENGTH - 8]

    def split(which: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((key, group))
        which, group, key = which[order], group[order], key[order]
        edges = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])))
        sizes = np.diff(np.append(edges, len(group)))
        kept = np.repeat(sizes > 1, sizes)
        return which[kept], np.repeat(np.arange(len(sizes)), sizes)[kept]

    which = np.arange(len(at))
    for depth in depths[: SHALLOW // 8]:
        if not len(which):
            return which, group[:0]
        which, group = split(which, group, wide[at[which] + depth])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    marks = 0
    while len(which):
        # The branching depth of each group's trie node: the first place where a member differs from the group's head.
        edges = runs(group)
        head = np.repeat(which[edges[:-1]], np.diff(edges))
        branch = np.full(len(edges) - 1, len(depths))
        for k in range(len(depths) - 1, SHALLOW // 8 - 1, -1):
            differs = np.logical_or.reduceat(wide[at[which] + depths[k]] != wide[at[head] + depths[k]], edges[:-1])
            branch[differs] = k
        branch = np.repeat(branch, np.diff(edges))
        equal = branch == len(depths)
        done.append((which[equal], group[equal] + marks))
        marks += int(group.max()) + 1
        which, group, branch = which[~equal], group[~equal], branch[~equal]
        if len(which):
            which, group = split(which, group, wide[at[which] + np.array(depths)[branch]])
    return (np.concatenate([w for w, _ in done]), np.concatenate([g for _, g in done])) if done else (which, group)


def repeated_spans(data: np.ndarray, place: np.ndarray, route: np.ndarray, doc: np.ndarray, start: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of the bytes under strings that occur earlier; ``place`` has each segment's text in ``data``."""
    segment = np.repeat(np.arange(len(strings)), strings)
    inner = segments(strings)
    which, group = sort_strings(data, place[segment] + inner, np.unique(route, return_inverse=True)[1][segment])
    if not len(which):
        return doc[:0], start[:0], start[:0]
    own_doc, own_at = doc[segment[which]], start[segment[which]] + inner[which]
    order = np.lexsort((own_at, own_doc, group))
    edges = runs(group[order])
    first = np.repeat(order[edges[:-1]], np.diff(edges))
    later = order[(own_doc[order] != own_doc[first]) | (own_at[order] != own_at[first])]
    hit = np.sort(which[later])
    if not len(hit):
        return doc[:0], start[:0], start[:0]
    joined = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(segment[hit]) != 0)))
    low, high = hit[joined], hit[np.append(joined[1:], len(hit)) - 1]
    return doc[segment[low]], start[segment[low]] + inner[low], start[segment[high]] + inner[high] + LENGTH


def common_grams(docs: DataFrame, n_bytes: int) -> np.ndarray:
    """Which slots of gram fingerprints are crowded in a sample of about 16 MB. It only guides the routing, never the result."""
    share = max(1, n_bytes // SAMPLE_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, _ in pieces(batches, "text"):
            slot, n = np.unique(gram_hashes(data)[0] & np.uint64(SLOTS - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot[n > 1].astype(np.int32)), pa.array(n[n > 1])], ["slot", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    crowded = sample.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON).select("slot").toPandas()
    out = np.zeros(SLOTS, bool)
    out[crowded["slot"].to_numpy(np.int64)] = True
    return out


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte spans of ``docs`` (long doc_id, text) covered by strings that occur earlier; spans may overlap."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = np.packbits(common_grams(docs, n_bytes))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded, codec = np.unpackbits(common).astype(bool), pa.Codec("zstd", compression_level=3)
        for piece, data, offsets in pieces(batches, "text"):
            route, start, strings, again, prints = routed_segments(data, offsets, crowded)
            if not len(route):
                continue
            row = np.searchsorted(offsets, start, "right") - 1
            doc, inner = piece.column(0).to_numpy()[row], start - offsets[row]
            first, later = later_copies(route, prints, doc, inner)
            settled = np.stack([doc[later], inner[later], inner[later] + strings[later] + LENGTH - 1]).astype(np.int64)
            bucket = (mix(route[first]) % np.uint64(buckets)).astype(np.int64)
            first = first[np.argsort(bucket, kind="stable")]
            bucket = np.sort(bucket)
            edges = runs(bucket)
            out = []
            for n, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                own = first[a:b]
                size = strings[own] + LENGTH - 1
                text = data[np.repeat(start[own], size) + segments(size)]
                # 32 bits of the route are enough: segments that agree by chance are told apart when they are sorted.
                head = np.stack([doc[own], inner[own], strings[own], again[own]]).astype(np.int64)
                known = settled if n == 0 else settled[:, :0]
                raw = head.tobytes() + known.tobytes() + (route[own] >> np.uint64(20)).astype(np.uint32).tobytes() + text.tobytes()
                out.append((int(bucket[a]), len(own), known.shape[1], len(raw), codec.compress(raw, asbytes=True)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["bucket", "n", "n_settled", "size", "packed"])

    def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (doc, start, end)], ["doc_id", "start", "end"])

    def settle(heads: list[np.ndarray], routes: list[np.ndarray], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        (doc, start, strings, again), route = np.concatenate(heads, axis=1), np.concatenate(routes).astype(np.uint64)
        prints = np.concatenate([span_hashes(t, *bounds(h[2])) for h, t in zip(heads, texts, strict=True)])
        data = np.concatenate(texts)
        size = strings + LENGTH - 1
        place = np.cumsum(size) - size
        first, later = later_copies(route, prints, doc, start)
        yield spans(doc[later], start[later], start[later] + size[later])
        first = first[np.argsort(route[first], kind="stable")]
        edges = runs(route[first])
        first = first[np.repeat(np.diff(edges) > 1, np.diff(edges)) | (again[first] > 0)]
        # Whole groups of one route are sorted together, about a million strings at a time.
        total = np.cumsum(strings[first])
        edges = runs(route[first])
        a = 0
        while a < len(first):
            until = np.searchsorted(total, (total[a - 1] if a else 0) + CHUNK_STRINGS, "right")
            b = int(edges[min(np.searchsorted(edges, max(until, a + 1)), len(edges) - 1)])
            own = first[a:b]
            text = data[np.repeat(place[own], size[own]) + segments(size[own])]
            yield spans(*repeated_spans(text, np.cumsum(size[own]) - size[own], route[own], doc[own], start[own], strings[own]))
            a = b

    def bounds(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(strings + LENGTH - 1)
        return ends - (strings + LENGTH - 1), ends

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, heads, routes, texts = None, [], [], []
        for batch in batches:
            for i in range(batch.num_rows):
                number, n, n_settled, size, packed = (batch.column(k)[i] for k in range(5))
                if number.as_py() != bucket and heads:
                    yield from settle(heads, routes, texts)
                    heads, routes, texts = [], [], []
                bucket, n, n_settled = number.as_py(), n.as_py(), n_settled.as_py()
                raw = np.frombuffer(pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True), np.uint8)
                at = 32 * n + 24 * n_settled
                heads.append(raw[: 32 * n].view(np.int64).reshape(4, n))
                known = raw[32 * n : at].view(np.int64).reshape(3, n_settled)
                routes.append(raw[at : at + 4 * n].view(np.uint32))
                texts.append(raw[at + 4 * n :])
                if n_settled:
                    yield spans(*known)
        if heads:
            yield from settle(heads, routes, texts)

    cuts = docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(cut, "bucket long, n long, n_settled long, size long, packed binary")
    return cuts.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(sort, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, spans): what is left of each text, as bytes, and the removed byte spans.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document with a smaller doc_id, or before in the same one. ``docs`` needs
    a long doc_id and text. Null texts count as empty. Rows with equal id and
    text are one document and get equal results; rows without an id are kept
    whole and take no part. The cut may fall inside a multi-byte character.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    repeats = find_repeats(texts).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for piece, data, offsets in pieces(batches, "text"):
            packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())], ["doc_id", "size", "packed"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [pa.decompress(t.as_buffer(), n.as_py(), codec="zstd", asbytes=True) for n, t in zip(part.column(1), part.column(2), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary()), part.column(3)], ["doc_id", "text", "found"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(unpacked(batches), "text"):
            found = piece.column(2)
            inner = found.flatten()
            sizes = np.diff(offsets)
            counts = found.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(counts)), counts)
            edges = np.zeros(len(data) + 1, np.int64)
            if len(row):
                low, high = (np.minimum(inner.field(k).to_numpy(), sizes[row]) + offsets[row] for k in (0, 1))
                np.add.at(edges, low, 1)
                np.add.at(edges, high, -1)
            gone = np.cumsum(edges)[:-1] > 0
            begins, ends = gone.copy(), gone.copy()
            begins[1:] &= ~gone[:-1]
            ends[:-1] &= ~gone[1:]
            borders = offsets[1:-1][(offsets[1:-1] < len(data)) & (offsets[1:-1] > 0)]
            begins[borders] = gone[borders]
            ends[borders - 1] = gone[borders - 1]
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            owner = np.searchsorted(offsets, begins, "right") - 1
            lists = pa.array(np.searchsorted(begins, offsets), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array(begins - offsets[owner]), pa.array(ends - offsets[owner])], ["start", "end"])
            left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(left), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sizes), kept, pa.ListArray.from_arrays(lists, pairs)], ["doc_id", "n_bytes", "kept", "spans"])

    packed = texts.mapInArrow(squeeze, "doc_id long, size long, packed binary")
    joined = packed.join(repeats, "doc_id", "left").select("doc_id", "size", "packed", "found")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes, removed spans and digest of what is left, for every document."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
