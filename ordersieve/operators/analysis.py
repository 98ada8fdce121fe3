"""Follow-up analyses of the audit: why rows were flagged and where issues cluster.

They read the stages of ``plans.audit.OrderAudit`` (cleaned rows, flagged
variants, the cleaned table) and are all grouped aggregations with
map-side combining, except where a per-id ranking is the point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.dates import DATE_LAYOUTS, date_layout, parse_flexible_date
from ordersieve.functions.text import squeeze_whitespace, standardize
from ordersieve.operators.kpis import drop_null_keys, exact_sum, grouped_by_each, sales_measures
from ordersieve.schemas import ALL_FLAGS, COMPLETED_STATUS, CONFLICT_FIELDS, ROW_FLAGS, TEXT_COLUMNS


def unexplained_mismatches(rows: DataFrame) -> DataFrame:
    """Rows failing reconciliation although their discount is present and valid."""
    mismatch = F.col("sales_mismatch_vs_reported") | F.col("profit_mismatch_vs_reported")
    discount_issue = (
        F.col("missing_discount_filled_as_zero")
        | F.col("missing_discount_unresolved")
        | F.col("negative_discount")
        | F.col("unusually_high_discount")
    )
    columns = ["row_id", "order_id", "cleaned_discount", "sales", "calculated_sales", "profit", "calculated_profit"]
    # A filter would be moved below the cleaning and repeat it for every flag; an array of one row or none is not.
    return rows.select(F.inline(F.when(mismatch & ~discount_issue, F.array(F.struct(*columns)))))


def conflict_evidence(flagged: DataFrame) -> DataFrame:
    """Per conflicting order id: rows, variants and the compared fields that differ.

    A field differs when it takes more than one value over the id's rows,
    null counting as a value; wrapping it in a struct makes null comparable.
    """
    grouped = (
        flagged.where(F.col("conflicting_duplicate_order_id"))
        .groupBy("order_id")
        .agg(
            F.sum("variant_rows").alias("row_count"),
            F.count(F.lit(1)).alias("variant_count"),
            *[
                (F.min(F.struct(F.col(c))) != F.max(F.struct(F.col(c)))).alias(f"_d_{c}")
                for c in CONFLICT_FIELDS
            ],
        )
    )
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in CONFLICT_FIELDS])
    return grouped.select(
        "order_id",
        "row_count",
        "variant_count",
        F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"),
    )


def duplicate_overlap(flagged: DataFrame) -> DataFrame:
    """Order ids with an exact copy that are also flagged as conflicting."""
    return (
        flagged.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or("exact_duplicate_row").alias("_exact"),
            F.bool_or("conflicting_duplicate_order_id").alias("_conflict"),
        )
        .where(F.col("_exact") & F.col("_conflict"))
        .select("order_id")
    )


def conflicting_ids_any_variant(flagged: DataFrame) -> DataFrame:
    """Order ids with two or more distinct variants, whatever the variant sizes."""
    return (
        flagged.where(F.col("variant_count") >= 2)
        .groupBy("order_id")
        .agg(F.first("variant_count").alias("variant_count"), F.first("id_rows").alias("row_count"))
    )


def issue_rates(flagged: DataFrame) -> DataFrame:
    """Rows raising each of the 14 flags and their share of all input rows."""
    counts = [F.sum(F.col(f"n_{f}")).alias(f) for f in ROW_FLAGS]
    for flag in ("exact_duplicate_row", "conflicting_duplicate_order_id"):
        counts.append(F.sum(F.when(F.col(flag), F.col("variant_rows")).otherwise(0)).alias(flag))
    one_row = flagged.agg(F.sum("variant_rows").alias("_total"), *counts)
    structs = [
        F.struct(
            F.lit(f).alias("flag"),
            F.coalesce(F.col(f), F.lit(0)).cast("long").alias("flagged_rows"),
            (F.coalesce(F.col(f), F.lit(0)).cast("double") / F.col("_total").cast("double")).alias("share"),
        )
        for f in ALL_FLAGS
    ]
    return one_row.select(F.inline(F.array(*structs)))


def flag_combinations(rows_with_flags: DataFrame) -> DataFrame:
    """Rows per distinct flag text, OK included, and their share of all rows.

    The per-text table has at most 2^14 rows (one per flag combination), so
    its grand total is taken with an unpartitioned window.
    """
    per_text = rows_with_flags.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_text.select(
        "data_quality_flag",
        "rows",
        (F.col("rows").cast("double") / total.cast("double")).alias("share"),
    ).orderBy(F.desc("rows"), "data_quality_flag")


def duplicate_variants(flagged: DataFrame, work_dir: str) -> DataFrame:
    """The variants of every repeated order id, numbered by their first row.

    An id may have very many variants, so they are not numbered with a
    window per id (that puts all of an id's variants in one task). Instead
    the variants are sorted by (order_id, first row) across all partitions
    (range partitioning splits a large id over several tasks) and written
    with their position inside their partition. An id's number of variants
    in each partition, summed over the partitions before it, gives the
    offset to add; that step sees one row per id and partition.
    ``work_dir`` receives the sorted table and must be new for this run.
    """
    spark = flagged.sparkSession
    repeated = flagged.where(F.col("id_rows") > 1).select(
        "order_id", F.col("first")["_order"].alias("first_row_id"), F.col("variant_rows").alias("row_count")
    )
    path = f"{work_dir.rstrip('/')}/sorted_variants"
    (
        repeated.orderBy("order_id", "first_row_id")
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
        .write.parquet(path)
    )
    placed = spark.read.parquet(path)
    per_part = placed.groupBy("order_id", "_part").agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_in_part")
    )
    before = Window.partitionBy("order_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_in_part").over(before), F.lit(0)))
    numbered = placed.join(offsets, ["order_id", "_part"])
    return numbered.select(
        "order_id",
        (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("int").alias("variant_no"),
        "first_row_id",
        "row_count",
    )


def duplicate_pattern_census(flagged: DataFrame) -> DataFrame:
    """Repeated order ids counted by their pattern of variant sizes.

    The pattern lists variant sizes in descending order joined by '+'. It is
    built from (size, how many variants of that size) pairs, so an id with
    very many variants does not need all of them in one place.
    """
    per_size = (
        flagged.where(F.col("id_rows") > 1)
        .groupBy("order_id", "variant_rows")
        .agg(F.count(F.lit(1)).alias("_variants"))
    )
    sizes = F.sort_array(F.collect_list(F.struct(F.col("variant_rows"), F.col("_variants"))), asc=False)
    per_id = per_size.groupBy("order_id").agg(
        sizes.alias("_sizes"), F.sum(F.col("variant_rows") * F.col("_variants")).alias("_rows")
    )
    pattern = F.array_join(
        F.flatten(F.transform("_sizes", lambda s: F.array_repeat(s["variant_rows"].cast("string"), s["_variants"].cast("int")))),
        "+",
    )
    with_pattern = per_id.select(
        pattern.alias("pattern"),
        "_rows",
        F.exists("_sizes", lambda s: s["variant_rows"] == 1).alias("flagged_conflicting"),
    )
    return (
        with_pattern.groupBy("pattern", "flagged_conflicting")
        .agg(F.count(F.lit(1)).alias("order_ids"), F.sum("_rows").alias("rows"))
        .select("pattern", "order_ids", "rows", "flagged_conflicting")
        .orderBy(F.desc("order_ids"), "pattern")
    )


def standardization_changes(scanned: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: values changed by standardization, empty results and nulls."""
    columns = TEXT_COLUMNS if columns is None else columns
    aggs = []
    for c in columns:
        std = standardize(F.col(c))
        aggs += [
            F.count_if(F.col(c).isNotNull() & (F.col(c) != std)).alias(f"{c}__changed"),
            F.count_if(std == F.lit("")).alias(f"{c}__empty"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    one_row = scanned.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__changed").alias("changed_rows"),
            F.col(f"{c}__empty").alias("empty_rows"),
            F.col(f"{c}__null").alias("null_rows"),
        )
        for c in columns
    ]
    return one_row.select(F.inline(F.array(*structs)))


def date_format_usage(scanned: DataFrame, columns: tuple[str, ...] = ("order_date", "ship_date")) -> DataFrame:
    """How many values of each date column each layout reads; also unreadable and missing.

    Each value's layout is worked out once; the (column, layout) pairs are
    then counted with a grouped aggregation.
    """
    layouts = scanned.select(*[date_layout(F.col(c)).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("layout")) for c in columns])
    return (
        layouts.select(F.inline(pairs))
        .groupBy("column_name", "layout")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", F.desc("rows"))
    )


_LEADING_NUMBERS = "^([0-9]{1,2})[/-]([0-9]{1,2})[/-][0-9]{4}$"


def ambiguous_dates(scanned: DataFrame, columns: tuple[str, ...] = ("order_date", "ship_date")) -> DataFrame:
    """Dates read by a slash or day-first hyphen layout whose day and month could swap.

    The two leading numbers are taken from the text itself; with a slash
    they are month and day, with a leading hyphenated day they are day and
    month. Keeping the row filter to these cheap values stops the optimizer
    from copying the full date parse into the filter several times.
    """
    parts = []
    for c in columns:
        text = squeeze_whitespace(F.col(c))
        first = F.regexp_extract(text, _LEADING_NUMBERS, 1).try_cast("int")
        second = F.regexp_extract(text, _LEADING_NUMBERS, 2).try_cast("int")
        candidates = scanned.select(
            "row_id", F.col(c).alias("raw_value"), first.alias("_first"), second.alias("_second")
        ).where((F.col("_first") <= 12) & (F.col("_second") <= 12) & (F.col("_first") != F.col("_second")))
        read = candidates.withColumn("parsed_date", parse_flexible_date(F.col("raw_value"))).where(
            F.col("parsed_date").isNotNull()
        )
        parts.append(
            read.select(
                "row_id",
                F.lit(c).alias("column_name"),
                "raw_value",
                "parsed_date",
                F.make_date(
                    F.year("parsed_date"), F.dayofmonth("parsed_date"), F.month("parsed_date")
                ).alias("swapped_date"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def customer_name_consistency(cleaned: DataFrame) -> DataFrame:
    """Customer ids that appear with two or more distinct standardized names."""
    with_id = cleaned.where(F.col("customer_id").isNotNull())
    per_name = with_id.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_name.groupBy("customer_id").agg(
        F.count("customer_name").alias("name_count"),
        F.sort_array(F.collect_list("customer_name")).alias("names"),
        F.sum("_rows").alias("row_count"),
    )
    return per_id.where(F.col("name_count") >= 2)


def kpi_extremes(sources: dict[str, tuple[DataFrame, str]], status_long: DataFrame | None) -> DataFrame:
    """Best and worst groups of KPI tables, and regions with most of each status.

    ``sources`` maps a KPI name to (its result, its group column). Ties give
    one row per tied group; null measures are ignored.
    """
    long_parts = []
    for name, (df, group) in sources.items():
        for measure in ("total_calculated_sales", "avg_profit_margin"):
            long_parts.append(
                df.select(
                    F.lit(name).alias("source"),
                    F.lit(measure).alias("measure"),
                    F.col(group).cast("string").alias("group_value"),
                    F.col(measure).cast("double").alias("value"),
                    F.lit(True).alias("_both"),
                )
            )
    if status_long is not None:
        long_parts.append(
            status_long.select(
                F.lit("order_status_by_region_long").alias("source"),
                F.concat(F.lit("order_count:"), F.col("order_status")).alias("measure"),
                F.col("region").alias("group_value"),
                F.col("order_count").cast("double").alias("value"),
                F.lit(False).alias("_both"),
            )
        )
    values = reduce(DataFrame.unionByName, long_parts).where(F.col("value").isNotNull())
    bounds = values.groupBy("source", "measure").agg(F.max("value").alias("_max"), F.min("value").alias("_min"))
    joined = values.join(bounds, ["source", "measure"])
    highest = joined.where(F.col("value") == F.col("_max")).withColumn("extreme", F.lit("highest"))
    lowest = joined.where(F.col("_both") & (F.col("value") == F.col("_min"))).withColumn("extreme", F.lit("lowest"))
    return (
        highest.unionByName(lowest)
        .select("source", "measure", "extreme", "group_value", "value")
        .orderBy("source", "measure", "extreme", "group_value")
    )


def weighted_margin_by_group(completed: DataFrame, dimensions: tuple[str, ...] = ("region", "category", "segment")) -> DataFrame:
    """Total profit over total sales of completed orders, per group of each dimension."""
    grouped = grouped_by_each(completed, {d: [d] for d in dimensions}, sales_measures(with_margin=False), "dimension")
    sales, profit = F.col("total_calculated_sales"), F.col("total_calculated_profit")
    result = grouped.select("dimension", F.coalesce(*dimensions).alias("group_value"), sales, profit, F.when(sales != 0, profit / sales).alias("weighted_margin"))
    return result.orderBy("dimension", F.desc("total_calculated_sales"), "group_value")


def reported_vs_calculated_by_region(completed_with_flags: DataFrame) -> DataFrame:
    """Reported against recalculated sales and profit of completed orders per region."""
    mismatch = F.col("sales_mismatch_vs_reported") | F.col("profit_mismatch_vs_reported")
    result = (
        drop_null_keys(completed_with_flags, ["region"])
        .groupBy("region")
        .agg(
            exact_sum(F.col("sales")).alias("reported_sales"),
            exact_sum(F.col("profit")).alias("reported_profit"),
            exact_sum(F.col("calculated_sales")).alias("total_calculated_sales"),
            exact_sum(F.col("calculated_profit")).alias("total_calculated_profit"),
            F.count_if(mismatch).alias("mismatch_rows"),
        )
    )
    return result.select(
        "region",
        "reported_sales",
        "reported_profit",
        "total_calculated_sales",
        "total_calculated_profit",
        (F.col("total_calculated_sales") - F.col("reported_sales")).alias("sales_gap"),
        "mismatch_rows",
    ).orderBy("region")


def export_quality_monitor(rows_with_flags: DataFrame) -> DataFrame:
    """Per export file: rows, OK and flagged rows, duplicates, removed copies, time span."""
    return (
        rows_with_flags.groupBy("export_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("data_quality_flag") == F.lit("OK")).alias("ok_rows"),
            F.count_if(F.col("data_quality_flag") != F.lit("OK")).alias("flagged_rows"),
            F.count_if(F.col("exact_duplicate_row")).alias("exact_duplicate_rows"),
            F.count_if(F.col("conflicting_duplicate_order_id")).alias("conflicting_rows"),
            F.count_if(~F.col("kept")).alias("removed_rows"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .orderBy("first_exported_at", "export_file")
    )


def late_export_summary(rows: DataFrame) -> DataFrame:
    """Per export month and store: all rows, late rows and rows without a readable order date.

    A row is late when it was exported on a day after its order date plus one
    calendar month (its last day where the month is too short). The store is
    the file name up to its first underscore. ``rows`` holds parsed dates.
    """
    exported_on = F.col("exported_at").cast("date")
    return rows.groupBy(
        F.year("exported_at").alias("export_year"),
        F.month("exported_at").alias("export_month"),
        F.substring_index("export_file", "_", 1).alias("store"),
    ).agg(
        F.count(F.lit(1)).alias("exported_rows"),
        F.count_if(exported_on > F.add_months("order_date", 1)).alias("late_rows"),
        F.count_if(F.col("order_date").isNull()).alias("undated_rows"),
    )


def missing_exports(rows: DataFrame) -> DataFrame:
    """The longest runs of days, between a store's first and last export, on which it sent nothing.

    The store is the file name up to its first underscore. Copies of a day are
    dropped before the window, which holds one row per export day of a store.
    """
    days = rows.select(F.substring_index("export_file", "_", 1).alias("store"), F.col("exported_at").cast("date").alias("day")).distinct()
    following = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("store").orderBy("day")))
    missing = F.date_diff("next_day", "day") - 1
    return following.where(missing > 0).select(
        "store",
        F.date_add("day", 1).alias("first_missing_day"),
        F.date_sub("next_day", 1).alias("last_missing_day"),
        missing.alias("missing_days"),
    )


def discount_distribution(completed: DataFrame) -> DataFrame:
    """Rows per range of the cleaned discount: always the same six rows, 0 where a range is empty."""
    discount = F.col("cleaned_discount")
    ranges = {
        "negative": discount < 0,
        "0": discount == 0,
        "up to 0.25": (discount > 0) & (discount <= 0.25),
        "up to 0.50": (discount > 0.25) & (discount <= 0.5),
        "above 0.50": discount > 0.5,
        "missing": discount.isNull(),
    }
    counts = completed.agg(*[F.count_if(condition).alias(name) for name, condition in ranges.items()])
    rows = [F.struct(F.lit(name).alias("bucket"), F.col(f"`{name}`").alias("row_count")) for name in ranges]
    return counts.select(F.inline(F.array(*rows)))


HOTSPOT_ATTRIBUTES = [
    "segment", "region", "state", "category", "sub_category", "ship_mode", "payment_status", "order_status", "export_month",
]


def issue_hotspots(rows: DataFrame) -> DataFrame:
    """Per flag and attribute value: rows, flagged rows, their rate, and its lift over the flag's overall rate.

    One aggregation with a grouping set per attribute (and one for all rows)
    counts all flags at once. Null is an attribute value of its own; the lift
    is null for a flag that no row has.
    """
    keyed = rows.withColumn("export_month", F.date_format("exported_at", "yyyy-MM")).select(*HOTSPOT_ATTRIBUTES, *ALL_FLAGS)
    keys = [F.col(a) for a in HOTSPOT_ATTRIBUTES]
    counted = keyed.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        *[F.grouping(a).alias(f"_all_{a}") for a in HOTSPOT_ATTRIBUTES],
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(f).alias(f"n_{f}") for f in ALL_FLAGS],
    )
    attribute = F.coalesce(*[F.when(F.col(f"_all_{a}") == 0, F.lit(a)) for a in HOTSPOT_ATTRIBUTES])
    # At most one key is not null in a grouping set of one attribute.
    per_flag = counted.select(
        attribute.alias("attribute"),
        F.coalesce(*keys).alias("attribute_value"),
        "row_count",
        F.inline(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"n_{f}").alias("flagged_count")) for f in ALL_FLAGS])),
    ).withColumn("rate", F.col("flagged_count") / F.col("row_count"))
    overall = F.max(F.when(F.col("attribute").isNull(), F.col("rate"))).over(Window.partitionBy("flag"))
    return (
        per_flag.withColumn("lift", F.when(overall > 0, F.col("rate") / overall))
        .where(F.col("attribute").isNotNull())
        .select("flag", "attribute", "attribute_value", "row_count", "flagged_count", "rate", "lift")
    )


def _most_common(cleaned: DataFrame, column: str) -> DataFrame:
    """Per customer, the non-empty value on the most rows; of equally common ones the first by code point."""
    counts = cleaned.where(F.col(column) != "").groupBy("customer_id", column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("customer_id").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column))


def customer_master(cleaned: DataFrame) -> DataFrame:
    """One row per customer id of a cleaned table with a ``source`` of store or web.

    Name and segment are each the value on most rows of any status; counts,
    sums and dates cover completed orders. Every step combines map-side, so a
    customer with a large share of all rows needs no special handling.
    """
    known = cleaned.where(F.col("customer_id").isNotNull())
    completed = F.coalesce(F.col("order_status") == COMPLETED_STATUS, F.lit(False))

    def done(column: str) -> Column:
        return F.when(completed, F.col(column))

    totals = known.groupBy("customer_id").agg(
        F.count(F.when(F.col("source") == "store", done("order_id"))).alias("store_order_count"),
        F.count(F.when(F.col("source") == "web", done("order_id"))).alias("web_order_count"),
        exact_sum(done("calculated_sales")).alias("total_calculated_sales"),
        exact_sum(done("calculated_profit")).alias("total_calculated_profit"),
        F.min(done("order_date")).alias("first_order_date"),
        F.max(done("order_date")).alias("last_order_date"),
    )
    named = totals.join(_most_common(known, "customer_name"), "customer_id", "left").join(
        _most_common(known, "segment"), "customer_id", "left"
    )
    return named.select("customer_id", "customer_name", "segment", *totals.columns[1:])
