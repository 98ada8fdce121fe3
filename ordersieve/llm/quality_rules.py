"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so that a policy, a named and versioned choice of
rules, is a bit mask: changing it, or asking what a single rule removes, never
reads the texts again. Measuring works within one document and uses only
DataFrame functions; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8


class Rule(NamedTuple):
    """``fails`` is a condition over the measurements. A rule keeps its bit for good; new ones get new bits."""

    name: str
    bit: int
    fails: str


class Policy(NamedTuple):
    """A version of the decision: documents that fail any of ``rules`` are not kept."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule("few_words", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("mostly_capitals", 3, "2 * n_capitals > word_chars"),
    Rule("repeated_lines", 4, "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", 5, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)
BASE_POLICY = Policy("base", ("few_words", "repeated_passages"))
# Repeated lines are recorded only: licence lines and headings repeat in good documents, too.
POLICY = Policy("1", ("few_words", "repeated_passages", "many_symbols", "mostly_capitals", "odd_word_length"))


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words) per row; null texts are empty.

    Words are runs of non-space characters and lines without a word do not
    count. ``n_repeat_words`` counts the words in windows of ``WINDOW`` words
    that occur more than once in the text; windows are compared by 64-bit
    fingerprints.
    """
    text = F.col("text")
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumns(
        {
            "words": F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), ""),
            "lines": F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != ""),
        }
    )
    n = F.size("words")
    windows = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    df = df.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        count_of(text, CAPITALS).alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, windows).alias("windows"),
    )
    # Only texts with a repeated window are sorted. Equal windows are then neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("placed", F.when(repeats, F.sort_array(placed))).drop("windows")

    def repeated(window: Column, k: Column) -> Column:
        near = [F.coalesce(F.get("placed", at)["h"] == window["h"], F.lit(False)) for at in (k - 1, k + 1)]
        return near[0] | near[1]

    df = df.withColumn("starts", F.array_sort(F.transform(F.filter("placed", repeated), lambda w: w["i"]))).drop("placed")
    new_words = F.transform("starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measurements of every row and ``failed``, with the bit of each failed rule set."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    return measure(docs).withColumn("failed", reduce(Column.bitwiseOR, bits, F.lit(0).cast("long")))


def mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(names))


def breaks(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails a rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy.rules, rules))) != 0


def ablations(entries: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """(version, rule, failed, removed_alone, kept): what each rule of each policy does to the documents of a ledger.

    ``failed`` documents break the rule, ``removed_alone`` break no other rule
    of the policy and would stay without it, and ``kept`` stay with all rules.
    """
    # One row per different set of failed rules, however many documents there are.
    sets = entries.groupBy("failed").agg(F.count("*").alias("n"))
    cases = [(p.version, r.name, 1 << r.bit, mask(p.rules, rules)) for p in policies for r in rules if r.name in p.rules]
    masks = F.array(*[F.struct(F.lit(v).alias("version"), F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit"), F.lit(m).cast("long").alias("mask")) for v, r, b, m in cases])
    own = F.col("failed").bitwiseAND(F.col("mask"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))
    return (
        sets.select("failed", "n", F.inline(masks))
        .groupBy("version", "rule")
        .agg(
            count(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failed"),
            count(own == F.col("bit")).alias("removed_alone"),
            count(own == 0).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and decision for every document."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select("doc_id", *measured, breaks(BASE_POLICY).alias("base_failed"), (~breaks(POLICY)).alias("kept"), "n_capitals", "n_lines", F.col("failed").alias("failed_rules"))
