"""Small invented texts with the irregular rows that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, key string, spans string, bucket long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: copies, near copies, nulls, empty and long texts, and columns named like results."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 7)))
    base = [[word() for _ in range(draw.choice([3, 40, 90, 200]))] for _ in range(14)]
    texts = [" ".join(w) for w in base]
    for w in base[:8]:
        edited = list(w)
        edited[len(edited) // 2] = "changed"
        texts += [" ".join(w), " ".join(edited), "intro " + " ".join(w[: len(w) // 2])]
    texts += [None, "", " \n ", "12 34", "ab ab " * 300, "x" * 5000, "één über " * 30]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "k", "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, texts[1], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
