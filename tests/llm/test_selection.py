"""Resampling, quality rules and clustering against plain-Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersieve.llm import centroid_clusters, importance, quality_rules


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


# Importance resampling --------------------------------------------------------


def features(text: str | None, longest: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    spans = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(s.encode()) % importance.BUCKETS for s in spans]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, odd_docs, longest):
    docs = odd_docs.withColumnsRenamed({"source": "weight", "key": "score", "bucket": "rank"})
    target = odd_docs.where("doc_id in (1, 4, 9)").select("text")
    got = importance.resample(docs, target, folder(), percent=30, longest=longest).collect()
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    corpus = Counter(b for _, t in rows for b in features(t, longest))
    wanted = Counter(b for r in target.collect() for b in features(r.text, longest))
    s, t, n = sum(corpus.values()), sum(wanted.values()), importance.BUCKETS
    expected, keys = [], []
    for doc_id, text in rows:
        own = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n)))) for b in own) // max(len(own), 1)
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            if len(features(text, 1)) >= importance.LEAST_WORDS:
                keys.append((-score, doc_id))
        expected.append((doc_id, len(own), weight, score))
    assert Counter(tuple(r)[:4] for r in got) == Counter(expected)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank is not None)
    assert drawn == [(i + 1, *key) for i, key in enumerate(sorted(keys)[: len(keys) * 30 // 100])]


def test_cut_is_found_among_ties_and_repeats(spark):
    rows = [(s, i) for i, s in enumerate([5] * 40 + [7] * 3 + [-2] * 20 + [9])] + [(5, 3)] * 4
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(5)
    ordered = sorted((-s, i) for s, i in rows)
    for wanted in (1, 2, 4, 7, 8, 12, 44, len(rows)):
        score, doc_id = ordered[wanted - 1]
        assert importance.cutoff_key(keys, wanted) == (-score, doc_id)


def test_resampling_of_an_empty_table(no_docs):
    assert importance.resample(no_docs, no_docs.select("text"), folder()).count() == 0


def test_checksums_of_words_of_any_length():
    texts = [b"", b"a", b"word", bytes(range(256)), b"x" * 64, b"y" * 65]
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    crc = importance.extend_crc(np.zeros(len(texts), np.uint32), data, ends - [len(t) for t in texts], ends)
    assert crc.tolist() == [zlib.crc32(t) for t in texts]


# Quality rules ------------------------------------------------------------------


def measured(text: str | None) -> tuple:
    words = re.findall("[^ \\t-\r]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_plain_version(spark, odd_docs):
    more = ["a b c d e f g h " * 2, "a b c d e f g h", "l1\nl1\n\n \nl2\r\nl1", "# $5 | x<y>", "q " * 20_000, "a b c d e f g h i a b c d e f g h x y z b c d e f g h i"]
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("words"), F.lit(2).alias("failed"))
    docs = docs.unionByName(spark.createDataFrame([(100 + i, t, 1, 2) for i, t in enumerate(more)], docs.schema))
    got = quality_rules.ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_rules_policies_and_ablations(spark):
    rows = [(0b001,), (0b001,), (0b011,), (0b100,), (0b000,), (0b110,)]
    rules = [quality_rules.Rule(n, b, "true") for b, n in enumerate("abc")]
    entries = spark.createDataFrame(rows, "failed long")
    both = quality_rules.Policy("both", ("a", "b"))
    assert entries.where(~quality_rules.breaks(both, rules)).count() == 2
    got = {tuple(r) for r in quality_rules.ablations(entries, [both, quality_rules.Policy("c", ("c",))], rules).collect()}
    assert got == {("both", "a", 3, 2, 2), ("both", "b", 2, 1, 2), ("c", "c", 2, 2, 4)}


def test_each_rule_fails_its_text(spark, no_docs):
    plain = " ".join(f"plain{i}" for i in range(60))
    texts = {0: plain, 1: "too short", 2: "the same eight words come again and again " * 9, 4: plain.replace(" ", "# "), 8: plain.upper(), 16: "\n".join([plain, *["a line"] * 4]), 32: " ".join("abcdefghijklmnopqrstuvwxyz")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert all(r.failed == r.doc_id for r in quality_rules.ledger(docs).collect())
    assert quality_rules.ledger(no_docs).count() == 0


# Clustering -----------------------------------------------------------------------


def test_clusters_equal_plain_version(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in draw.normal(draw.integers(3), 0.4, 6)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 6] * 3
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[1])]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [float("nan")] * 6), (905, [float("inf")] + [0.0] * 5), (906, [1e30] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    assigned, centers = centroid_clusters.cluster_vectors(table, folder(), clusters=5, rounds=4, dimensions=6)
    v = np.floor(1024 * np.array([x for _, x in rows])).astype(int)
    key = lambda i: (rows[i][0] is None, hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    expected = v[sorted(range(len(rows)), key=key)[:5]]
    nearest = lambda: np.stack([((v - c) ** 2).sum(1) for c in expected], 1)
    for _ in range(4):
        own = nearest().argmin(1)
        expected = np.stack([v[own == c].sum(0) // (own == c).sum() if (own == c).any() else expected[c] for c in range(5)])
    assert (centers == expected).all()
    d = nearest()
    assert Counter(map(tuple, assigned.collect())) == Counter((i, int(x.argmin()), int(x.min())) for (i, _), x in zip(rows, d))


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assigned, centers = centroid_clusters.cluster_vectors(table, folder(), dimensions=2)
    assert len(centers) == 2 and {tuple(r) for r in assigned.collect()} == {(1, 0, 0), (2, 0, 0)}
    assigned, centers = centroid_clusters.cluster_vectors(table.limit(0), folder(), dimensions=2)
    assert assigned.isEmpty() and not len(centers)
