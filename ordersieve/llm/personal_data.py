"""Personal data: exact identifiers, and the words that give them away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.
Words that stand next to such an identifier can reveal it even after it is
masked. How strongly is estimated from the whole corpus: for word t beside
identifier e, P(e | t) is the share of all occurrences of t that stand beside
e, and log2(P(e | t) / P(e)) the information t gives about e. The same is
estimated for e as any identifier of a kind, since most identifiers are rare.
Words over both thresholds are removed wherever they stand, or generalised to
a label when the link is weaker.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.plans.workspace import run_dir

# Possessive repeats never change a match here, since what follows a repeat
# cannot occur in it; they keep long runs of characters linear and free of
# recursion. An email may only begin where a run of its characters begins or
# where the last email ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"\p{L}{3,}+"
KINDS = ("email", "ip", "card", "phone")
BYTE_VALUE = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"

MIN_JOINT = 3
GENERALISE_AT = 0.5
REMOVE_AT = 0.9
MIN_BITS = 4.0
CONTEXT_CHARS = 80
CONTEXT_WORDS = 4


def matches(text: str, pattern: str, wanted: str = "true") -> Column:
    """array<struct<start, end, value>> of the matches in column ``text``, in code points, end exclusive.

    ``wanted`` is an SQL condition on a match, x.`1`.

    The gaps between matches come from splitting at the same pattern, so the
    lengths of gaps and matches add up to the positions.
    """
    sql = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(
        f"""aggregate(
            arrays_zip(split({text}, '{sql}', -1), regexp_extract_all({text}, '{sql}', 0)),
            named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>)),
            (acc, x) -> if(x.`1` is null, acc, named_struct(
                'at', acc.at + length(x.`0`) + length(x.`1`),
                'found', if({wanted}, concat(acc.found, array(named_struct(
                    'start', acc.at + length(x.`0`), 'end', acc.at + length(x.`0`) + length(x.`1`), 'value', x.`1`))), acc.found))),
            acc -> acc.found)"""
    )


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: str) -> Column:
    """array<struct<kind, start, end, value>> of valid identifiers, by kind and position."""

    def of(kind: str, pattern: str, hint: Column, valid) -> Column:
        found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
        tagged = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
        return F.when(hint, tagged).otherwise(F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"))

    column = F.col(text)
    return F.concat(
        of("email", EMAIL, F.contains(column, F.lit("@")), lambda v: F.lit(True)),
        of("ip", IP, F.rlike(column, F.lit(r"[0-9]\.[0-9]")), lambda v: F.forall(F.split(v, r"\."), lambda p: F.rlike(p, F.lit(BYTE_VALUE)))),
        of("card", CARD, F.rlike(column, F.lit(r"[0-9][\x20-]?[0-9]")), lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v))),
        of("phone", PHONE, F.contains(column, F.lit("+")), lambda v: F.length(digits(v)).between(8, 15)),
    )


def neighbours(entities: DataFrame) -> DataFrame:
    """The nearest words on both sides of each identifier, with their places in the text."""
    left = F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0))
    sides = entities.withColumns(
        {
            # A letter at a window's edge is blanked: its word is cut there, and words beside a dash are passed over.
            "before": F.regexp_replace(
                F.expr(f"substring(text, greatest(start - {CONTEXT_CHARS}, 0) + 1, least(start, {CONTEXT_CHARS}))"), rf"(?s)^\p{{L}}(?=.{{{CONTEXT_CHARS - 1}}}$)", "-"
            ),
            "after": F.regexp_replace(F.expr(f"substring(text, end + 1, {CONTEXT_CHARS})"), rf"(?s)(?<=^.{{{CONTEXT_CHARS - 1}}})\p{{L}}$", "-"),
            "left": left,
        }
    )
    found = sides.withColumns({"b": matches("before", r"(?<![\p{L}-])" + WORD), "a": matches("after", r"(?<!\p{L})" + WORD + r"(?!-)")})
    shift = lambda by: lambda m: F.struct((m["start"] + F.col(by)).alias("start"), F.lower(m["value"]).alias("term"))
    near = F.concat(
        F.transform(F.slice(F.reverse("b"), 1, CONTEXT_WORDS), shift("left")),
        F.transform(F.slice("a", 1, CONTEXT_WORDS), shift("end")),
    )
    return found.select("row", "kind", "value", F.explode(near).alias("n")).select("row", "kind", "value", "n.*")


def disclosing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(about, term, share, bits) of the pairs over the disclosure thresholds; ``about`` is an identifier or a kind.

    Most identifiers are too rare for an estimate of their own, but words that give away their kind show beside all of it.
    """
    about = near.select("row", "start", "term", F.explode(F.array("kind", "value")).alias("about"))
    # A word between two identifiers of a kind is one use of it.
    joint = about.distinct().groupBy("about", "term").agg(F.count("*").alias("joint"))
    terms = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    marginal = terms.groupBy(F.lower("word").alias("term")).agg(F.count("*").alias("uses"))
    total = marginal.agg(F.sum("uses").alias("all_uses"))
    by_about = joint.groupBy("about").agg(F.sum("joint").alias("about_near"))
    return (
        joint.where(F.col("joint") >= MIN_JOINT)
        .join(marginal, "term")
        .join(by_about, "about")
        .crossJoin(total)
        .withColumn("share", F.col("joint") / F.col("uses"))
        .withColumn("bits", F.log2(F.col("share") / (F.col("about_near") / F.col("all_uses"))))
        .where((F.col("share") >= GENERALISE_AT) & (F.col("bits") >= MIN_BITS))
        .select("about", "term", "share", "bits")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with ``spans``: array<struct<kind, start, end, action>>.

    Identifier spans come first, by kind and position, with action ``mask``;
    all uses of disclosing words outside them follow with kind ``term`` and action ``generalise`` or
    ``remove``. Null texts count as empty and have no spans. Repeated rows get
    equal spans; rows without doc_id keep their identifier spans but get no
    term spans. A column named ``spans`` is replaced.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "personal_data")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumn("ids", identifiers("text")).where(F.size("ids") > 0).withColumn("row", F.monotonically_increasing_id())
    entities = found.select("row", "text", F.explode("ids").alias("id")).select("row", "text", "id.*")
    neighbours(entities).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    action = F.when(F.col("share") >= REMOVE_AT, "remove").otherwise("generalise")
    disclosing_terms(near, texts).groupBy("term").agg(F.max(action).alias("action")).write.parquet(f"{folder}/terms")
    used = texts.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    terms = (
        used.withColumn("term", F.lower("word"))
        .join(spark.read.parquet(f"{folder}/terms"), "term")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "action"))).alias("__terms"))
    )
    uses = F.transform(
        matches("__text", WORD, "map_contains_key(__terms, x.`1`)"),
        lambda m: F.struct(F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.col("__terms")[m["value"]].alias("action")),
    )
    apart = F.filter(uses, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    base = F.transform(identifiers("__text"), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit("mask").alias("action")))
    return (
        docs.withColumn("__text", F.coalesce("text", F.lit("")))
        .withColumn("spans", base)
        .join(terms, "doc_id", "left")
        .withColumn("spans", F.when(F.col("__terms").isNull(), F.col("spans")).otherwise(F.concat("spans", apart)))
        .drop("__text", "__terms")
    )


def sanitised_text(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced: identifiers and generalised words by a label, removed words by nothing.

    Of overlapping spans the one that starts first decides, the longer one on a tie.
    """
    return F.expr(
        f"""aggregate(
            array_sort({spans}, (a, b) -> case when a.start != b.start then a.start - b.start else b.end - a.end end),
            named_struct('at', 0, 'done', ''),
            (acc, s) -> if(s.start < acc.at, acc, named_struct(
                'at', s.end,
                'done', concat(acc.done, substring({text}, acc.at + 1, s.start - acc.at),
                    if(s.action = 'remove', '', concat('[', upper(s.kind), ']'))))),
            acc -> concat(acc.done, substring({text}, acc.at + 1)))"""
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal-data spans of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        of("term").alias("n_terms"),
    )
