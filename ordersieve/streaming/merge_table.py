"""A persistent cleaned-order table that absorbs new export files.

The table keeps every row merged so far, cleaned, with its flags in one integer
and a fingerprint of its comparison key. The cleaned table, the duplicate and
conflict flags and the quality report are derived from them as in a full
rebuild. Flags of rows merged earlier change as soon as a later file makes them
copies or conflicts.

Copies and conflicts are found among fingerprints and order ids alone. Only the
cleaned table needs whole rows, and those are shuffled once, to pick the kept ones.

Layout under the table folder:

    state/part=<name>/   the rows that one merge added
    log/part=<name>/     which export files they belong to
    rewrites/part=<name>/  which parts the part of that name replaces
    variants/<name>/     what a stream's reports on that part were derived from

A merge writes only its own rows, then its log entry, which is
the commit: a part that no log entry names does not count. Merges and
withdrawals rewrite nothing, so merges that run at the same time keep each other's rows; if
both took the same file, one of the two equal sets of rows counts.

A file's rows may come whole (``merge``) or bit by bit from a stream, whose
landed files each count once, whichever stream or checkpoint reads them. Rows
of a file that was merged whole are not taken from a stream again.

Withdrawing a file adds a log entry as well. For every export file, only what
was merged after its last withdrawal counts, so a withdrawn file can be merged
again, and the table is always what a rebuild from the counted rows would give.

Expiring customers does rewrite the parts that name them. Id and name give way
to fingerprints under a secret key, which only the table's owner holds. They
keep the rows apart as before, so counts and flags stay, and a copy that
arrives later is still recognized. Readers see nulls in their place.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersieve.operators.cleaning import any_flag, clean_rows
from ordersieve.operators.duplicates import (
    FINGERPRINT,
    cleaned_from_kept,
    fingerprint,
    flag_variants,
    packed_flags,
    summarize_variants,
    unpack_flags,
    variant_key,
)
from ordersieve.operators.reports import quality_report
from ordersieve.schemas import CLEANED_COLUMNS, RAW_ORDERS_SCHEMA, ROW_FLAGS, VARIANT_KEY
from ordersieve.sources.orders import scan_orders
from ordersieve.sources.rules_sheet import RuleParameters

LOG_SCHEMA = T.StructType(
    [
        T.StructField("action", T.StringType(), True),
        T.StructField("export_file", T.StringType(), True),
        T.StructField("delivery", T.StringType(), True),
        T.StructField("first_exported_at", T.TimestampNTZType(), True),
        T.StructField("stream_id", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("merged_at", T.TimestampType(), True),
        T.StructField("part", T.StringType(), True),
    ]
)
MERGED, WITHDRAWN = "merged", "withdrawn"
WHOLE_FILE = ""
ERASED = "erased:"
IDENTITY = ["customer_id", "customer_name"]
# Up to so many variants are sent to the rows instead of shuffling the rows.
FEW_VARIANTS = 500_000


def is_erased(column: str) -> Column:
    """Whether a value of ``customer_id`` or ``customer_name`` is the fingerprint of an erased one."""
    return F.coalesce(F.col(column).rlike(f"^{ERASED}[0-9a-f]{{64}}$"), F.lit(False))


def fingerprints(key: str) -> dict[str, Column]:
    """What takes the place of id and name under the secret ``key``; nulls stay null."""
    parts = {"customer_id": ["customer_id"], "customer_name": IDENTITY}
    return {c: F.concat(F.lit(ERASED), F.sha2(F.concat(F.lit(key), *[F.concat(F.lit("\0"), F.col(p)) for p in own]), 256)) for c, own in parts.items()}


def without_erased(cleaned: DataFrame) -> DataFrame:
    """The cleaned table as readers see it, with nulls for erased ids and names."""
    return cleaned.withColumns({c: F.when(~is_erased(c), F.col(c)) for c in IDENTITY})


def counted_entries(log: DataFrame) -> DataFrame:
    """(export_file, delivery, part): the one part that counts for each delivery of each file.

    These are deliveries merged after the file's last withdrawal. A whole file
    stands for all its deliveries; of repeated ones the first counts. The
    windows hold the log entries of one export file.
    """
    of_file = Window.partitionBy("export_file")
    withdrawn_at = F.max(F.when(F.col("action") == WITHDRAWN, F.col("merged_at"))).over(of_file)
    live = log.withColumn("withdrawn_at", withdrawn_at).where(
        (F.col("action") == MERGED) & (F.col("withdrawn_at").isNull() | (F.col("merged_at") > F.col("withdrawn_at")))
    )
    whole = F.col("delivery") == WHOLE_FILE
    live = live.withColumn("has_whole", F.bool_or(whole).over(of_file)).where(whole | ~F.col("has_whole"))
    return live.groupBy("export_file", "delivery").agg(F.min_by("part", F.struct("merged_at", "part")).alias("part"))


class MergeTable:
    """A cleaned-order table kept current by merging export rows into it.

    ``identity_key`` is the secret for fingerprints of expired customers. Expiring
    needs it, and so does every merge afterwards. Keep it apart from the table:
    whoever has both can test whether a known customer is among the expired.
    """

    def __init__(self, spark: SparkSession, table_dir: str, params: RuleParameters | None = None, identity_key: str | None = None):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.params = params or RuleParameters()
        self.identity_key = identity_key
        self._own_parts: set[str] = set()
        self._with_variants: set[str] = set()

    # Reading ---------------------------------------------------------------

    def _read(self, folder: str, empty: DataFrame) -> DataFrame:
        """A folder of the table; ``empty`` while nothing has been written to it."""
        try:
            return self.spark.read.schema(empty.schema).parquet(f"{self.table_dir}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty

    def log(self) -> DataFrame:
        """Every merge and withdrawal of an export file; a merge names the part that holds the file's rows."""
        return self._read("log", self.spark.createDataFrame([], LOG_SCHEMA))

    def _clean(self, rows: DataFrame) -> DataFrame:
        """Scanned rows as the table keeps them, but for their ``merge``, ``place`` and fingerprint."""
        cleaned = clean_rows(rows, **self.params.for_cleaning())
        return cleaned.select("export_file", "delivery", "exported_at", "row_id", *VARIANT_KEY, packed_flags().alias("flags"))

    def _placed(self, rows: DataFrame, part: str) -> DataFrame:
        """``place`` tells a stored row from all others, even where row ids repeat."""
        place = F.xxhash64(F.lit(part), F.monotonically_increasing_id())
        return rows.withColumns({"merge": F.lit(part), "place": place, **fingerprint()})

    @cached_property
    def _no_rows(self) -> DataFrame:
        """The state of an empty table."""
        rows = scan_orders(self.spark.createDataFrame([], RAW_ORDERS_SCHEMA)).withColumn("delivery", F.lit(WHOLE_FILE))
        schema = self._placed(self._clean(rows), "").withColumn("part", F.lit("")).schema
        return self.spark.createDataFrame([], schema)

    def _rewrites(self) -> DataFrame:
        """(replaced, part): the parts that others have replaced."""
        return self._read("rewrites", self.spark.createDataFrame([], "replaced string, part string"))

    def _state(self) -> DataFrame:
        """All rows, whether they count or not. ``part`` is the merge that added them, ``stored_in`` the part they are in now."""
        state = self._read("state", self._no_rows).withColumnRenamed("part", "stored_in")
        rewrites = self._rewrites()
        current = state.where(F.col("merge") == F.col("stored_in"))
        if not rewrites.isEmpty():
            rewritten = state.join(F.broadcast(rewrites.select(F.col("part").alias("stored_in"))), "stored_in", "left_semi")
            current = current.unionByName(rewritten).join(
                F.broadcast(rewrites.select(F.col("replaced").alias("stored_in"))), "stored_in", "left_anti"
            )
        return current.withColumnRenamed("merge", "part")

    def _rows(self, through: str | None = None, pending: str | None = None) -> DataFrame:
        """The rows that count: of all merged files, or as it was after the file ``through`` was merged.

        ``pending`` names a part to include although it is not committed yet.
        """
        log = self.log()
        if through is not None:
            position = F.struct("merged_at", "first_exported_at", "export_file")
            last = log.where((F.col("export_file") == through) & (F.col("action") == MERGED)).agg(F.max(position).alias("last"))
            log = log.withColumn("position", position).join(last, F.col("position") <= F.col("last"), "left_semi")
        counted = counted_entries(log)
        # Listed after the log was read, so that every logged part is there.
        state = self._state()
        if pending is None:
            return state.join(F.broadcast(counted), ["part", "export_file", "delivery"], "left_semi")
        marked = state.join(F.broadcast(counted.withColumn("_counts", F.lit(True))), ["part", "export_file", "delivery"], "left")
        return marked.where(F.col("_counts") | (F.col("part") == pending)).drop("_counts")

    def variants(self, rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """The flagged variants of stored rows, by fingerprint; of their key they hold the order's id and status."""
        return flag_variants(summarize_variants(unpack_flags(rows), carry=["place", *carry], key=[*FINGERPRINT, "order_id", "order_status"]))

    def _pending_variants(self, part: str) -> DataFrame:
        """The variants with a part that is not committed yet in them, written once for all that is derived from them."""
        path = f"{self.table_dir}/variants/{part}"
        if part not in self._with_variants:
            rows = self._rows(pending=part).withColumn("is_new", F.col("part") == part)
            self.variants(rows, carry=("is_new",)).write.mode("overwrite").parquet(path)
            self._with_variants.add(part)
        return self.spark.read.parquet(path)

    def _cleaned(self, rows: DataFrame, variants: DataFrame, join: str = "shuffle_hash") -> DataFrame:
        """The kept rows of ``variants`` in the 28 cleaned columns."""
        first = variants.select(*FINGERPRINT, "first.place", "exact_duplicate_row", "conflicting_duplicate_order_id")
        # Hashing the few values of each variant spares sorting whole rows.
        kept = rows.join(first.hint(join), [*FINGERPRINT, "place"])
        return without_erased(cleaned_from_kept(unpack_flags(kept)).select(*CLEANED_COLUMNS))

    def cleaned(self, through: str | None = None) -> DataFrame:
        """The cleaned table (28 columns) of everything merged so far, or as it was after the file ``through``."""
        rows = self._rows(through)
        return self._cleaned(rows, self.variants(rows))

    def quality_report(self, pending: str | None = None) -> DataFrame:
        """The quality summaries over everything merged so far."""
        return quality_report(
            self.variants(self._rows()) if pending is None else self._pending_variants(pending),
            high_discount_threshold=self.params.high_discount_threshold,
            completed_status=self.params.completed_status,
        )

    def changed_rows(self, part: str) -> DataFrame:
        """Cleaned rows whose values or flags a part that is not committed yet can change.

        These are the rows of every order id in the part: a new copy or a new
        variant changes the duplicate and conflict flags of all rows of its
        id. Rows without an id change only their own variant.
        """
        rows = self._rows(pending=part)
        variants = self._pending_variants(part)
        # What a new row can change: all rows of its order or, without an id, its copies.
        owner = {"_has_id": F.col("order_id").isNotNull(), "_owner": F.coalesce(F.col("order_id"), F.concat_ws(" ", *FINGERPRINT))}
        added = rows.where(F.col("part") == part).select(*[c.alias(name) for name, c in owner.items()]).distinct()
        touched = variants.withColumns(owner).join(added, list(owner), "left_semi")
        new = self._cleaned(rows.where(F.col("part") == part), touched.where("first.is_new"))
        # Few rows merged earlier are touched as a rule, and they need not be shuffled to be found.
        earlier = touched.where("not first.is_new")
        few = earlier.limit(FEW_VARIANTS + 1).count() <= FEW_VARIANTS
        return new.unionByName(self._cleaned(rows.where(F.col("part") != part), earlier, "broadcast" if few else "shuffle_hash"))

    # Merging ---------------------------------------------------------------

    def stage(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> str | None:
        """Write scanned export rows, cleaned, as a part that does not count before ``commit``.

        Without ``batch``, the rows are those of whole files, and files that
        count already are left out. ``batch`` is the stream and number of a
        micro-batch; nothing is merged if it was committed before. Its rows may
        name the landed file they were read from in ``landed_file``; landed
        files that count already are left out, as are rows of files that were
        merged whole. Returns the part's name, or None when there is nothing to
        merge.
        """
        log = self.log()
        counted = counted_entries(log)
        if batch is None:
            rows = rows.withColumn("delivery", F.lit(WHOLE_FILE)).join(F.broadcast(counted), "export_file", "left_anti")
        elif not log.where((F.col("stream_id") == batch[0]) & (F.col("batch_id") == batch[1])).isEmpty():
            return None
        else:
            landed = F.col("landed_file") if "landed_file" in rows.columns else F.lit(f"{batch[0]}#{batch[1]}")
            rows = rows.withColumn("delivery", landed)
            known = (rows.export_file == counted.export_file) & counted.delivery.isin(F.lit(WHOLE_FILE), rows.delivery)
            rows = rows.join(F.broadcast(counted), known, "left_anti")
        part = f"p{uuid.uuid4().hex}"
        path = f"{self.table_dir}/state/part={part}"
        cleaned = self._placed(self._recognize_erased(self._clean(rows)), part)
        self._own_parts.add(part)
        cleaned.write.parquet(path)
        return None if self.spark.read.schema(cleaned.schema).parquet(path).isEmpty() else part

    def _append_log(self, entries: DataFrame, name: str) -> None:
        """Add log entries, one per export file and delivery: a single small file appears at once or not at all."""
        entries = entries.withColumn("merged_at", F.current_timestamp())
        columns = [F.col(f.name).cast(f.dataType) if f.name in entries.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA if f.name != "part"]
        entries.select(*columns).repartition(1).write.parquet(f"{self.table_dir}/log/part={name}")

    def commit(self, part: str, batch: tuple[str, int] | None = None) -> None:
        """Make a staged part count by logging its files."""
        stream_id, batch_id = batch or (None, None)
        files = (
            self.spark.read.parquet(f"{self.table_dir}/state/part={part}")
            .groupBy("export_file", "delivery")
            .agg(F.min("exported_at").alias("first_exported_at"))
        )
        entries = files.withColumns({"action": F.lit(MERGED), "stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id)})
        self._append_log(entries, part)

    def withdraw(self, files: DataFrame) -> bool:
        """Take the export files named in ``files`` (export_file) out again; returns whether any of them counted.

        Rows of other files that were copies of, or in conflict with,
        withdrawn rows lose those flags, and where a kept row goes, the first
        remaining copy takes its place.
        """
        counted = counted_entries(self.log()).select("export_file").distinct()
        names = counted.join(files.select("export_file"), "export_file", "left_semi")
        if names.isEmpty():
            return False
        self._append_log(names.withColumn("action", F.lit(WITHDRAWN)), f"w{uuid.uuid4().hex}")
        return True

    # Expiring customers ----------------------------------------------------

    def _recognize_erased(self, rows: DataFrame) -> DataFrame:
        """New rows with fingerprints of id and name in those that are copies of rows whose identity was erased."""
        if self._rewrites().isEmpty():
            return rows
        if self.identity_key is None:
            raise ValueError("this table has expired customers: merging into it needs its identity_key")
        hidden = fingerprints(self.identity_key)
        erased = self._state().where(is_erased("customer_id")).select(variant_key().alias("_hidden")).distinct()
        keyed = rows.withColumn("_hidden", F.struct(*[hidden.get(c, F.col(c)).alias(c) for c in VARIANT_KEY]))
        joined = keyed.join(erased.withColumn("_erased", F.lit(True)), "_hidden", "left")
        return joined.withColumns({c: F.when(F.col("_erased"), F.col("_hidden")[c]).otherwise(F.col(c)) for c in IDENTITY}).select(*rows.columns)

    def expire_customers(self, months: int = 12) -> bool:
        """Erase id and name of customers without an export in the last ``months`` months; returns whether there were any.

        Months count back from the table's latest export. Names in rows that
        no longer count go as well, unless the customer is active. Let no merge
        run meanwhile. The replaced parts still name the customers: those that
        this object wrote are deleted; ``replaced_parts`` lists the others, for
        the table's owner to delete.
        """
        if self.identity_key is None:
            raise ValueError("expiring customers needs an identity_key")
        counted = self._rows()
        cutoff = counted.agg((F.max("exported_at") - F.make_ym_interval(F.lit(0), F.lit(months))).alias("cutoff"))
        last = counted.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("exported_at").alias("last"))
        active = last.join(F.broadcast(cutoff), F.col("last") >= F.col("cutoff")).select("customer_id")
        readable = F.col("customer_id").isNotNull() & ~is_erased("customer_id")
        state = self._state()
        named = state.where(readable)
        affected = named.join(active, "customer_id", "left_anti").select("stored_in").distinct()
        # A part may hold a year of rows, so rows are never brought together by part: the few names go to them.
        state = state.join(F.broadcast(affected), "stored_in", "left_semi")
        # Rows without a readable id need no look at the active customers.
        judged = state.where(readable).join(active.withColumn("_active", F.lit(True)), "customer_id", "left")
        hidden = fingerprints(self.identity_key)
        judged = judged.withColumns({c: F.when(F.col("_active"), F.col(c)).otherwise(value) for c, value in hidden.items()})
        rows = state.where(~readable).unionByName(judged.drop("_active"))
        part = f"e{uuid.uuid4().hex}"
        path = f"{self.table_dir}/state/part={part}"
        self._own_parts.add(part)
        rows.withColumnsRenamed({"part": "merge", "stored_in": "replaced"}).withColumns(fingerprint()).write.parquet(path)
        replaced = self.spark.read.schema("replaced string").parquet(path).distinct()
        if replaced.isEmpty():
            return False
        # One small file makes the new part count and the old ones stop.
        replaced.repartition(1).write.parquet(f"{self.table_dir}/rewrites/part={part}")
        self._delete_own_replaced()
        return True

    def replaced_parts(self) -> DataFrame:
        """(path): the folders of parts that no longer count, deleted ones included."""
        return self._rewrites().select(F.concat(F.lit(f"{self.table_dir}/state/part="), "replaced").alias("path"))

    def _delete_own_replaced(self) -> None:
        """Delete the replaced parts that this object wrote itself."""
        for row in self._rewrites().where(F.col("replaced").isin(sorted(self._own_parts))).collect():
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.table_dir}/state/part={row.replaced}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._own_parts.discard(row.replaced)

    def flagged_rows_by_file(self) -> DataFrame:
        """(export_file, first_exported_at, flagged_rows): rows of each counted file with any quality flag.

        All rows of a duplicated or conflicting variant carry a flag; of the
        others, those with a row-level flag.
        """
        rows = self._rows()
        duplicate = F.col("exact_duplicate_row") | F.col("conflicting_duplicate_order_id")
        duplicates = self.variants(rows).where(duplicate).select(*FINGERPRINT, F.lit(True).alias("_duplicate"))
        clean = ~any_flag(ROW_FLAGS) & F.col("_duplicate").isNull()
        marked = unpack_flags(rows).join(duplicates, FINGERPRINT, "left")
        return marked.groupBy("export_file").agg(F.min("exported_at").alias("first_exported_at"), F.count_if(~clean).alias("flagged_rows"))

    def merge(self, rows: DataFrame) -> bool:
        """Merge whole export files (scanned, with load metadata); returns whether any of them was new."""
        part = self.stage(rows)
        if part is not None:
            self.commit(part)
        return part is not None


def new_table_dir(parent: str) -> str:
    """A fresh table folder name under ``parent``."""
    return os.path.join(parent, f"table-{uuid.uuid4().hex}")
