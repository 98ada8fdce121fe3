"""Toxicity scores that see through disguised spelling.

Writers hide insults behind look-alike characters (``1d10t``), spacing
(``i.d.i.o.t``) and repetition (``idiooot``). Such spellings are treated as
the output of a noisy channel: every character is a set of letters it may
stand for, and a Viterbi search picks the letters and word ends that a
character trigram model, counted over the whole corpus, finds likeliest. The
restored text is then scored by words that labelled documents show to mark
toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.buffers import lower_ascii, pieces, span_hashes, words
from ordersieve.llm.languages import held_out

# What a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
JOINED = str.maketrans("", "", " .-_*")
# Characters with separators between them, or a run of letters and look-alikes with one of each or a letter three times.
DISGUISED = re.compile(
    r"(?<![A-Za-z0-9@$])[A-Za-z0-9@$](?:[ .\-_*][A-Za-z0-9@$!|+]){2,}(?![A-Za-z0-9@$])"
    r"|(?<![A-Za-z0-9@$!|+])(?=[0-9@$!|+]*[A-Za-z])(?=[A-Za-z]*(?:[0-9@$!|+]|([A-Za-z])\1\1))[A-Za-z0-9@$!|+]+"
)
LETTERS = 27
PATHS = 16
NEARLY = 6.0
TRAINING_ROWS = 20_000
MIN_EVIDENCE = 0.5
TOXIC_FROM = 0.3


class ToxicityModel(NamedTuple):
    """Log trigram probabilities of letters, and word fingerprints with their share of toxic documents."""

    trigrams: np.ndarray
    word_hashes: np.ndarray
    word_shares: np.ndarray
    base_share: float


def letter_numbers(data: np.ndarray) -> np.ndarray:
    """1-26 for a-z in either case, 0 for all other bytes."""
    low = lower_ascii(data)
    return np.where((low >= 97) & (low <= 122), low - np.uint8(96), np.uint8(0)).astype(np.int64)


def learn_trigrams(docs: DataFrame) -> np.ndarray:
    """log P(letter | two before) over all texts; 27 ** 3 counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for _, data, _ in pieces(batches, "text"):
            n = letter_numbers(data)
            total += np.bincount((n[:-2] * LETTERS + n[1:-1]) * LETTERS + n[2:], minlength=LETTERS**3) if len(n) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["gram", "n"])

    table = docs.select("text").where("text is not null").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(LETTERS**3, 0.1)
    counts[table["gram"].to_numpy(int)] += table["n"].to_numpy(float)
    counts = counts.reshape(-1, LETTERS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel().astype(np.float32)


def readings(spelling: str, costs: list[float]) -> str:
    """The words a disguised spelling may stand for: its likeliest reading and those nearly as likely.

    A state is the last two letters, 0 for a space, and keeps its ``PATHS``
    best readings. A character adds a letter it may stand for, or nothing if it
    repeats the letter before it. A separator adds nothing or ends a word.
    """
    paths: dict[tuple[int, int], dict[str, float]] = {(0, 0): {"": 0.0}}
    for char in spelling.lower():
        options = [ord(c) - 96 for c in (char if "a" <= char <= "z" else "") + LOOKALIKES.get(char, "")]
        following: dict[tuple[int, int], dict[str, float]] = {}
        for (a, b), known in paths.items():
            at = (a * LETTERS + b) * LETTERS
            moves = [((b, c), costs[at + c], chr(96 + c)) for c in options]
            if not options and b:
                moves.append(((b, 0), costs[at], " "))
            if not options or b in options:
                moves.append(((a, b), 0.0 if not options else 0.5, ""))
            for state, cost, letter in moves:
                kept = following.setdefault(state, {})
                for word, total in known.items():
                    kept[word + letter] = min(total + cost, kept.get(word + letter, np.inf))
        paths = {state: dict(sorted(kept.items(), key=lambda x: x[1])[:PATHS]) if len(kept) > PATHS else kept for state, kept in following.items()}
    ended = [(total + costs[(a * LETTERS + b) * LETTERS], word) for (a, b), known in paths.items() for word, total in known.items()]
    best = min(ended)[0]
    return " ".join(dict.fromkeys(w for total, word in sorted(ended) if total <= best + NEARLY for w in word.split()))


def restorer(trigrams: np.ndarray) -> Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that returns the bytes and offsets of a piece with disguised spellings decoded."""
    known: dict[str, str] = {}
    costs = (-trigrams).tolist()

    def clear(match: re.Match) -> str:
        spelling = match.group()
        if spelling not in known:
            if len(known) > 100_000:
                known.clear()
            # Digits and marks may be just that, as in "word!", and double letters right, so the spelling itself counts, too.
            known[spelling] = readings(spelling, costs) + " " + spelling.translate(JOINED)
        return known[spelling]

    def restore(piece: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Only rows that show a sign of disguise are searched: a look-alike beside a letter, a letter three times, lone letters.
        n = letter_numbers(data)
        symbol = np.isin(data, np.frombuffer("".join(LOOKALIKES).encode(), np.uint8))
        word = (n > 0) | symbol
        sign = np.zeros(len(data), bool)
        sign[:-1] |= symbol[:-1] & (n[1:] > 0) | (n[:-1] > 0) & symbol[1:]
        sign[2:] |= (n[2:] > 0) & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        sign[4:] |= word[4:] & ~word[3:-1] & word[2:-2] & ~word[1:-3] & word[:-4]
        rows = np.unique(np.searchsorted(offsets, np.flatnonzero(sign), "right") - 1)
        if not len(rows):
            return data, offsets
        parts = [data[offsets[i] : offsets[i + 1]] for i in range(piece.num_rows)]
        for i in rows:
            parts[i] = np.frombuffer(DISGUISED.sub(clear, parts[i].tobytes().decode()).encode(), np.uint8)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    return restore


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, fingerprint) of every different word of every row; words are runs of letters in lower case."""
    low = lower_ascii(data)
    starts, ends, before = words(np.where(((low >= 97) & (low <= 122)) | (low >= 128), low, np.uint8(32)), offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    hashes = span_hashes(low, starts, ends)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))
    return rows[new], hashes[new]


def training_texts(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of at most ``most_rows`` labelled documents, copies once; a copy marked toxic makes all of them toxic.

    The rows are chosen by their ids alone, so only the texts of those documents are moved.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from all texts in ``docs`` (doc_id, text) and at most ``training_rows`` rows (doc_id, toxic) of ``labels``.

    Copies count once. A word is evidence if the lower end of the 95 %
    interval of its share of toxic documents reaches ``MIN_EVIDENCE``.
    """
    trigrams = learn_trigrams(docs)
    sample = training_texts(docs, labels, training_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(trigrams)
        for piece, data, offsets in pieces(batches, "text"):
            toxic = piece.column(1).to_numpy() > 0
            row, word = word_rows(*restore(piece, data, offsets))
            found, code = np.unique(np.append(word, np.uint64(0)), return_inverse=True)  # word 0 counts documents
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.view(np.int64)),
                    pa.array(np.bincount(code[:-1], toxic[row], len(found)) + (found == 0) * toxic.sum()),
                    pa.array(np.bincount(code[:-1], minlength=len(found)) + (found == 0) * len(toxic) * 1.0),
                ],
                ["word", "bad", "docs"],
            )

    counts = sample.mapInArrow(count, "word long, bad double, docs double").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("docs").alias("docs"))
    n, share = F.col("docs"), F.col("bad") / F.col("docs")
    low = (share + 2 / n - 2 * F.sqrt((share * (1 - share) + 1 / n) / n)) / (1 + 4 / n)
    table = counts.withColumn("low", low).where((F.col("word") == 0) | (F.col("low") >= MIN_EVIDENCE)).toPandas()
    total = table[table["word"] == 0]
    overall = (total["bad"].sum() + 1) / (total["docs"].sum() + 2)
    table = table[table["word"] != 0]
    hashes = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(trigrams, hashes[order], table["low"].to_numpy(float)[order], float(min(overall, TOXIC_FROM) / 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score), one row per row of ``docs``; null texts count as empty and get the base score.

    Words of evidence are combined as independent causes: the score is the
    chance that at least one of them, or the base rate, makes the text toxic.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model.trigrams)
        for piece, data, offsets in pieces(batches, "text"):
            row, word = word_rows(*restore(piece, data, offsets))
            clean = np.full(piece.num_rows, np.log1p(-model.base_share))
            if len(model.word_hashes) and len(word):
                at = np.minimum(np.searchsorted(model.word_hashes, word), len(model.word_hashes) - 1)
                hit = model.word_hashes[at] == word
                clean += np.bincount(row[hit], np.log1p(-model.word_shares[at[hit]]), piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(-np.expm1(clean))], ["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document; labels of held-out documents are not used."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
