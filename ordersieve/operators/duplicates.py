"""Exact duplicates and conflicting order ids.

Two rows are *copies* when their cleaned comparison key (``VARIANT_KEY``) is
equal, nulls equal to nulls. A *variant* is the set of rows sharing one key.
Every row of a variant with two or more rows is an exact duplicate; only
the first row (smallest source order) of each variant is kept. An order id
on two or more rows is *conflicting* when at least one of its variants has
exactly one row (``rule="single_row_variant"``, the default): with
variants A and B, ``AB``, ``AAB`` and ``ABB`` conflict, ``AA`` does not, and
``AABB`` is missed. ``rule="any_variant"`` flags every id with more than
one variant instead.

Everything here is built from aggregations instead of windows. A window
partitioned by order id or by the key puts a hot key (a wholesale customer
re-sending the same rows, or thousands of rows without an id) into one
task. Grouping by the key combines copies map-side before the shuffle, so
a variant's size no longer matters; the per-id step then works on variants,
one row each, and the joins that bring the results back are left to
adaptive execution, which splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.cleaning import (
    any_flag,
    date_features,
    flag_mask,
    flag_text,
    recalculate_financials,
)
from ordersieve.schemas import ALL_FLAGS, CLEANED_COLUMNS, ROW_FLAGS, VARIANT_KEY

VARIANT_RULES = ("single_row_variant", "any_variant")

# Row flags that copies of one variant can disagree on: they depend on how a
# value was typed (a blank region and a typed "unknown" both clean to
# Unknown; a blank discount and "0" both clean to 0; 0.50004 and 0.5 both
# round to 0.5). Every other row flag is a function of the comparison key,
# so all copies share it.
VARYING_FLAGS = [
    "missing_region",
    "missing_ship_mode",
    "missing_discount_filled_as_zero",
    "negative_discount",
    "unusually_high_discount",
]


def _bit(position: Column) -> Column:
    """The long with only bit ``position`` set (positions below 53 are exact)."""
    return F.pow(F.lit(2.0), position).cast("long")


def variant_key(further: list[str] | None = None) -> Column:
    """The comparison key (and ``further`` columns) as one struct value; struct equality treats nulls as equal."""
    return F.struct(*[F.col(c) for c in [*VARIANT_KEY, *(further or [])]])


FINGERPRINT = ["key_1", "key_2"]


def fingerprint(further: list[str] | None = None) -> dict[str, Column]:
    """Two 64-bit hashes of the comparison key (and ``further`` columns), which stand for it where rows are only matched.

    They spare sending the whole key through every shuffle. Hashing passes over
    nulls, so which values are null is hashed as well.
    """
    key = [*VARIANT_KEY, *(further or [])]
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in key])
    return {name: F.xxhash64(F.lit(i), nulls, *order) for i, (name, order) in enumerate(zip(FINGERPRINT, (key, key[::-1]), strict=True))}


def with_fingerprint(df: DataFrame, further: list[str] | None = None) -> DataFrame:
    """``df`` with the ``FINGERPRINT`` of its comparison key, unless it has one already."""
    return df if set(FINGERPRINT) <= set(df.columns) else df.withColumns(fingerprint(further))


# The first row's row flags and percent-text mark travel as bits of one
# integer, so every aggregation buffer stays fixed-width and Spark can use
# hash aggregation (a struct buffer forces sorting all rows).
_FIRST_BITS = [*ROW_FLAGS, "discount_is_percent_text"]
_COUNT_COLUMNS = [*[f"n_{f}" for f in ROW_FLAGS], "n_percent_text", "n_clean", "varying_patterns"]


def packed_flags() -> Column:
    """A cleaned row's flags and percent-text mark as one integer."""
    return flag_mask(_FIRST_BITS)


def unpack_flags(rows: DataFrame, packed: str = "flags") -> DataFrame:
    """The columns that ``packed_flags`` put into one integer."""
    return rows.withColumns({f: F.col(packed).bitwiseAND(F.lit(1 << i)) != 0 for i, f in enumerate(_FIRST_BITS)})


def _first_struct(order: Column, bits: Column, carry: dict[str, Column]) -> Column:
    """The ``first`` struct from the first row's order, bit-packed flags and carried values."""
    flags = [(bits.bitwiseAND(F.lit(1 << i)) != 0).alias(f) for i, f in enumerate(_FIRST_BITS)]
    return F.struct(order.alias("_order"), *[v.alias(k) for k, v in carry.items()], *flags)


def _with_first(aggregated: DataFrame, carry: list[str], key: list[str], least: list[str]) -> DataFrame:
    first = _first_struct(
        F.col("_first_order"), F.col("_first_bits"), {c: F.col(f"_first_{c}") for c in carry}
    )
    return aggregated.select(*key, "variant_rows", first.alias("first"), *_COUNT_COLUMNS, *[f"least_{c}" for c in least])


def summarize_variants(
    rows: DataFrame,
    order_col: str = "row_id",
    carry: list[str] | None = None,
    per: list[str] | None = None,
    least: list[str] | None = None,
    key: list[str] | None = None,
) -> DataFrame:
    """One row per variant of cleaned, flagged rows (and per value of the ``per`` columns).

    Columns: the key columns; ``variant_rows``; ``first``, a struct of the
    first row's order (field ``_order``, from ``order_col``), ``carry``
    columns, row flags and ``discount_is_percent_text``; per-flag row
    counts ``n_<flag>``; ``n_percent_text``; ``n_clean`` (rows without any
    row-level flag); and ``varying_patterns``, a bitmap of the distinct
    combinations of ``VARYING_FLAGS`` seen among its rows (bit ``p`` set for
    combination ``p``). Together with the first row's other flags it gives
    every distinct flag text of the variant. For each column named in ``least``,
    ``least_<column>`` is its smallest value among the variant's rows.
    ``key`` names other columns that tell variants apart, such as the
    ``FINGERPRINT`` and the few values of the key that are needed.
    """
    carry = [] if carry is None else carry
    per = [] if per is None else per
    least = [] if least is None else least
    key = [*per, *(VARIANT_KEY if key is None else key)]
    order = F.col(order_col)
    aggregated = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("variant_rows"),
        F.min(order).alias("_first_order"),
        F.min_by(flag_mask(_FIRST_BITS), order).alias("_first_bits"),
        *[F.min_by(F.col(c), order).alias(f"_first_{c}") for c in carry],
        *[F.count_if(F.col(f)).alias(f"n_{f}") for f in ROW_FLAGS],
        F.count_if(F.col("discount_is_percent_text")).alias("n_percent_text"),
        F.count_if(~any_flag(ROW_FLAGS)).alias("n_clean"),
        F.bit_or(_bit(flag_mask(VARYING_FLAGS))).alias("varying_patterns"),
        *[F.min(c).alias(f"least_{c}") for c in least],
    )
    return _with_first(aggregated, carry, key, least)


def merge_variant_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine variant summaries of disjoint sets of rows into one.

    Every summary column is a sum, a minimum or a bitwise or, so the result
    equals the summary of all the rows together, whatever the order or
    grouping of the parts.
    """
    union = summaries[0]
    for other in summaries[1:]:
        union = union.unionByName(other)
    carry = [f for f in union.schema["first"].dataType.fieldNames() if f not in ("_order", *_FIRST_BITS)]
    first = F.col("first")
    order = first["_order"]
    packed = None
    for i, f in enumerate(_FIRST_BITS):
        term = F.when(first[f], F.lit(1 << i)).otherwise(F.lit(0))
        packed = term if packed is None else packed + term
    aggregated = union.groupBy(*VARIANT_KEY).agg(
        F.sum("variant_rows").alias("variant_rows"),
        F.min(order).alias("_first_order"),
        F.min_by(packed, order).alias("_first_bits"),
        *[F.min_by(first[c], order).alias(f"_first_{c}") for c in carry],
        *[F.sum(f"n_{f}").alias(f"n_{f}") for f in ROW_FLAGS],
        F.sum("n_percent_text").alias("n_percent_text"),
        F.sum("n_clean").alias("n_clean"),
        F.bit_or("varying_patterns").alias("varying_patterns"),
    )
    return _with_first(aggregated, carry, VARIANT_KEY, [])


def summarize_order_ids(variants: DataFrame) -> DataFrame:
    """One row per non-null order id: its rows, variants, smallest variant size
    and the order of its earliest row (``id_first_order``)."""
    return (
        variants.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("variant_rows").alias("id_rows"),
            F.count(F.lit(1)).alias("variant_count"),
            F.min("variant_rows").alias("smallest_variant"),
            F.min(F.col("first")["_order"]).alias("id_first_order"),
        )
    )


def conflict_rule(rule: str = "single_row_variant") -> Column:
    """The conflict decision over ``id_rows``, ``variant_count`` and ``smallest_variant``."""
    if rule == "single_row_variant":
        return (F.col("id_rows") > 1) & (F.col("smallest_variant") == 1)
    if rule == "any_variant":
        return F.col("variant_count") > 1
    raise ValueError(f"unknown conflict rule {rule!r}; use one of {VARIANT_RULES}")


def flag_variants(variants: DataFrame, rule: str = "single_row_variant") -> DataFrame:
    """Add ``exact_duplicate_row`` and ``conflicting_duplicate_order_id`` to variants.

    The per-id results are joined back on a two-part key: whether the id is
    null, and the id itself or, for null ids, a hash of the variant's key.
    Variants without an id can never match (ids are never null on the other
    side), so they never conflict, and the hash spreads them over all
    partitions instead of sending every null id to one.
    """
    ids = summarize_order_ids(variants).select(
        F.lit(False).alias("_id_missing"),
        F.col("order_id").alias("_id_key"),
        "id_rows",
        "variant_count",
        "id_first_order",
        conflict_rule(rule).alias("conflicting_duplicate_order_id"),
    )
    missing = F.col("order_id").isNull()
    key = FINGERPRINT if set(FINGERPRINT) <= set(variants.columns) else VARIANT_KEY
    keyed = variants.withColumns(
        {
            "_id_missing": missing,
            "_id_key": F.when(missing, F.xxhash64(*[F.col(c) for c in key]).cast("string")).otherwise(
                F.col("order_id")
            ),
        }
    )
    joined = keyed.join(ids, ["_id_missing", "_id_key"], "left").drop("_id_missing", "_id_key")
    return joined.withColumns(
        {
            "conflicting_duplicate_order_id": F.coalesce(F.col("conflicting_duplicate_order_id"), F.lit(False)),
            "exact_duplicate_row": F.col("variant_rows") > 1,
        }
    )


def cleaned_from_variants(flagged: DataFrame, extra: list[str] | None = None, with_flags: bool = False) -> DataFrame:
    """The kept row of every variant, in the 28 cleaned columns.

    Values come from the comparison key, so they equal the kept row's; the
    flag text joins the first row's own flags with the duplicate flags.
    ``extra`` names fields of ``first`` to add in front (such as a source);
    ``with_flags`` appends the 14 flag columns.
    """
    extra = [] if extra is None else extra
    df = flagged.withColumns({f: F.col("first")[f] for f in ROW_FLAGS})
    df = df.withColumns({e: F.col("first")[e] for e in extra})
    return cleaned_from_kept(df).select(*extra, *CLEANED_COLUMNS, *(ALL_FLAGS if with_flags else []))


def cleaned_from_kept(kept: DataFrame) -> DataFrame:
    """Kept rows with their comparison key and all 14 flags, with the derived columns and the flag text added."""
    return recalculate_financials(date_features(kept)).withColumn("data_quality_flag", flag_text(ALL_FLAGS))


def audit_rows(rows: DataFrame, flagged: DataFrame, order_col: str = "row_id", further_key: list[str] | None = None) -> DataFrame:
    """Attach the duplicate flags and the flag text to every row, copies included.

    Adds ``exact_duplicate_row``, ``conflicting_duplicate_order_id``,
    ``variant_rows``, ``first_order`` (the kept row's ``order_col``), ``kept``
    and ``data_quality_flag``. The variant results come back by a join on the
    ``FINGERPRINT`` of the comparison key, so only columns that are used later
    travel with a row; a hot key is split by adaptive skew-join handling.
    ``further_key`` are key columns besides the usual ones, by which the
    variants were grouped as well.
    """
    right = with_fingerprint(flagged, further_key).select(
        *FINGERPRINT,
        "variant_rows",
        F.col("first")["_order"].alias("first_order"),
        "exact_duplicate_row",
        "conflicting_duplicate_order_id",
    )
    columns = [c for c in rows.columns if c not in FINGERPRINT]
    joined = with_fingerprint(rows, further_key).join(right, FINGERPRINT).select(*columns, *right.columns[2:])
    return joined.withColumns(
        {
            "kept": F.col(order_col) == F.col("first_order"),
            "data_quality_flag": flag_text(ALL_FLAGS),
        }
    )


def flag_texts_of_variants(flagged: DataFrame) -> DataFrame:
    """(order_id, flag text) for every distinct flag combination of each variant.

    The key-determined flags come from the first row; each set bit of
    ``varying_patterns`` adds one combination of the varying flags.
    """
    patterns = F.filter(
        F.sequence(F.lit(0), F.lit(2 ** len(VARYING_FLAGS) - 1)),
        lambda p: F.col("varying_patterns").bitwiseAND(_bit(p)) != 0,
    )
    exploded = flagged.select(
        "order_id",
        "exact_duplicate_row",
        "conflicting_duplicate_order_id",
        *[F.col("first")[f].alias(f) for f in ROW_FLAGS if f not in VARYING_FLAGS],
        F.explode(patterns).alias("_pattern"),
    )
    varying = {
        f: F.col("_pattern").bitwiseAND(F.lit(1 << i)) != 0 for i, f in enumerate(VARYING_FLAGS)
    }
    return exploded.withColumns(varying).select("order_id", flag_text(ALL_FLAGS).alias("data_quality_flag"))
