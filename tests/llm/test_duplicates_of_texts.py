"""Duplicate operators against plain-Python versions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from ordersieve.llm.buffers import BASE, TABLE_POWERS, powers
from ordersieve.llm.exact_copies import drop_exact_copies, split_buckets, text_groups
from ordersieve.llm.repeated_passages import LENGTH, remove_repeats


def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_repeated_passages_match_a_set_of_all_strings(odd_docs):
    seen, expected = set(), {}
    for doc, text in sorted(by_id(odd_docs).items()):
        data = text.encode()
        gone = set()
        for i in range(len(data) - LENGTH + 1):
            part = data[i : i + LENGTH]
            gone.update(range(i, i + LENGTH) if part in seen else ())
            seen.add(part)
        expected[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.kept) == expected[r.doc_id] for r in rows if r.doc_id is not None)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in rows)
    assert any(r.spans for r in rows)


def test_text_groups_keep_one_row_of_each_text(odd_docs):
    ids = defaultdict(list)
    for r in odd_docs.collect():
        ids[r.text or ""].append(r.doc_id)
    rows = text_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sum(r.kept for r in rows) == len(ids)
    largest = {d: (max(i for i in g if i is not None), len(g)) for g in ids.values() for d in g if d is not None}
    assert all((r.keep_id, r.group_size) == largest[r.doc_id] for r in rows if r.doc_id is not None)
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(ids)


def test_overfull_buckets_split_until_they_fit(spark):
    counts = spark.createDataFrame([(0, 5), (1, 5), (2, 1), (3, 1)], "slot long, n long")
    assert {r.slot: r.bucket for r in split_buckets(counts, 2, 6).collect()} == {0: 0, 1: 1, 2: 2, 3: 2}
    assert {r.bucket for r in split_buckets(counts, 2, 12).collect()} == {0}
    assert {r.bucket for r in split_buckets(counts, 2, 1).collect()} == {0, 1, 2, 3}


def test_pieces_share_one_table_of_powers():
    """The powers behind the fingerprints depend on nothing in the text, so they are not worked out per piece."""
    assert np.shares_memory(powers(10), powers(20))
    assert powers(5).tolist() == [pow(BASE, i, 1 << 64) for i in range(5)]
    longer = powers(TABLE_POWERS + 2)
    assert longer[:-2].tolist() == powers(TABLE_POWERS).tolist() and int(longer[-1]) == pow(BASE, TABLE_POWERS + 1, 1 << 64)
