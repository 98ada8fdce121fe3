"""Language identification by mixture inference.

A document may mix languages, so it is modelled as a mixture: every word
comes from one language of an unknown set. Letter-trigram counts of the
labelled documents give each word's likelihood per language;
expectation-maximisation then estimates the document's language proportions.
Sets of one language and more are compared by their likelihood less a penalty
for every further language, and the best set is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.buffers import pieces

GRAMS = 1 << 16
SMOOTHING = 0.5
EM_STEPS = 8
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept aside from training, decided by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions of letter bytes, their trigram numbers, whether a word begins there); rows are apart."""
    low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    low = np.where(after_c3 & (low >= 0x80) & (low <= 0x9E) & (low != 0x97), low + np.uint8(32), low)
    letter = ((low >= 97) & (low <= 122)) | (low >= 128)
    low = np.where(letter, low, np.uint8(0)).astype(np.uint32)
    before, after = np.zeros_like(low), np.zeros_like(low)
    before[1:], after[:-1] = low[:-1], low[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[edges] = 0
    after[edges[edges > 0] - 1] = 0
    at = np.flatnonzero(letter)
    grams = (before * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    grams = (grams ^ (grams >> np.uint32(15))) & np.uint32(GRAMS - 1)
    return at, grams[at].astype(np.int64), before[at] == 0


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities from (text, lang) rows; 65,536 numbers per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece, data, offsets in pieces(batches, "text"):
            at, grams, _ = letter_grams(data, offsets)
            coded = piece.column(1).dictionary_encode()
            rows = np.searchsorted(offsets, at, "right") - 1
            flat = coded.indices.to_numpy().astype(np.int64)[rows] * GRAMS + grams
            sums = np.bincount(flat, minlength=len(coded.dictionary) * GRAMS).reshape(-1, GRAMS)
            for name, row in zip(coded.dictionary.to_pylist(), sums, strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()), "gram": pa.array(seen, pa.int32()), "n": pa.array(row[seen], pa.int64())})

    counts = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(count, "lang string, gram int, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counted = np.full((len(names), GRAMS), SMOOTHING)
    counted[pd.Categorical(table["lang"], names).codes, table["gram"]] += table["n"]
    return names, np.log(counted / counted.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language set's proportions per document and the winning language.

    ``words`` has the log-likelihood of each word per language, ``first`` the
    first word of each document; every document has a word.
    """
    n_docs, n_langs = len(first), words.shape[1]
    sizes = np.diff(np.append(first, len(words)))
    doc = np.repeat(np.arange(n_docs), sizes)
    top = words.max(axis=1, keepdims=True)
    likely = np.exp(words - top)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(EM_STEPS):
            joint = likely * share[doc]
            joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
            share = np.add.reduceat(joint, first, axis=0) / sizes[:, None]
        fitted = np.log(np.maximum((likely * share[doc]).sum(axis=1), 1e-300))
        return share, np.add.reduceat(fitted, first)

    share, _ = fit(np.ones((n_docs, n_langs)))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1, kind="stable")
    best_share, best = np.zeros_like(share), np.full(n_docs, -np.inf)
    for size in range(1, n_langs + 1):
        fitted, total = fit((rank < size).astype(float))
        value = total - 0.5 * (size - 1) * np.log(sizes + 1.0)
        better = value > best
        if not better.any():
            break
        best_share[better], best[better] = fitted[better], value[better]
    return best_share, best_share.argmax(axis=1)


def usable(text: str = "text") -> Column:
    """Whether the text holds a letter of any script."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def decide(data: np.ndarray, offsets: np.ndarray, lettered: np.ndarray, names: list[str], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """(language, its share, shares of the chosen set) of each row."""
    predicted, score = np.full(len(lettered), UNKNOWN, object), np.zeros(len(lettered))
    shares: list = [None] * len(lettered)
    at, grams, begins = letter_grams(data, offsets)
    if len(at) and names:
        first_letter = np.flatnonzero(begins)
        likely = np.stack([np.add.reduceat(row[grams], first_letter) for row in logs], axis=1)
        rows, first = np.unique(np.searchsorted(offsets, at[first_letter], "right") - 1, return_index=True)
        share, winner = mixtures(likely.astype(float), first)
        for row, part, k in zip(rows, share, winner, strict=True):
            if lettered[row]:
                predicted[row], score[row] = names[k], min(part[k], 1.0)
                shares[row] = [(names[i], float(part[i])) for i in np.flatnonzero(part > 0)]
    return predicted, score, shares


def identify_languages(docs: DataFrame, names: list[str], logs: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, shares): main language, its proportion, and the proportions of the chosen set.

    One row per row of ``docs``. Texts that are null or hold no letter get
    ``und`` with score 0 and no shares, as does everything when no language
    was learned. The decision uses the text alone.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(batches, "text"):
            predicted, score, shares = decide(data, offsets, piece.column(2).to_numpy(zero_copy_only=False), names, logs)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(predicted, pa.string()), pa.array(score), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), usable())
    return texts.mapInArrow(predict, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, shares map<string,double>")


def drop_unidentified(docs: DataFrame, names: list[str], logs: np.ndarray) -> DataFrame:
    """The rows of ``docs``, columns as they are, for which a language was found.

    When no language was learned, as from an unlabelled corpus, every text with a letter stays.
    """
    if not names:
        return docs.where(usable())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in pieces(batches, "text"):
            lettered = piece.column(piece.num_columns - 1).to_numpy(zero_copy_only=False)
            predicted, _, _ = decide(data, offsets, lettered, names, logs)
            yield piece.select(piece.schema.names[:-1]).filter(pa.array(predicted != UNKNOWN))

    return docs.select("*", usable().alias("__usable")).mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    names, logs = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, names, logs)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
