"""Whole-column text arithmetic on Arrow buffers.

Tasks see a text column as one byte array plus row offsets, so splitting
into words and fingerprinting costs a few array passes instead of a Python
loop over rows. Record batches are cut into pieces of bounded text size to
keep the arrays small; a single longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
TABLE_POWERS = PIECE_BYTES + 1
BASE = 0x9E3779B97F4A7C15 | 1
_WORD = (1 << 64) - 1
_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their bytes, their n+1 offsets) for pieces of about ``limit`` text bytes; null texts are empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; read-only, since pieces of text share one table."""
    n = max(n, 1)
    if n > TABLE_POWERS:
        return _powers(n, base)
    return _power_table(base)[:n]


@lru_cache(maxsize=4)
def _power_table(base: int) -> np.ndarray:
    table = _powers(TABLE_POWERS, base)
    table.flags.writeable = False
    return table


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base & _WORD, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of data[start:end] for each span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _TABLE[data]
    values *= powers(len(data))
    np.cumsum(values, out=sums[1:])
    back = powers(len(data) + 1, pow(BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes and the number of such words before each row (n+1 entries)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)
    last = np.zeros(len(data) + 1, bool)
    first[:-1] = solid
    first[1:-1] &= ~solid[:-1]
    last[1:] = solid
    last[1:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = solid[inner]
    last[inner] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal neighbours, and the length of the array at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. within each of consecutive segments of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
