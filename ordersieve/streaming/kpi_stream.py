"""Sales KPIs that are current after every arrival of export rows.

Copies of an order row count once, so only rows with a comparison key not seen
before can change a KPI. Structured Streaming keeps 128-bit fingerprints of the
keys seen so far in its state and looks up just those of the rows that arrive;
nothing merged earlier is read again. What is new is summed per group and added to the running sums,
a small table with one row per group.

Progress, state and sums all live under one folder. The sums of a batch are
those of the batch before it plus its own rows, so a batch that is repeated
after a stop writes the same sums again. For many keys, let the session keep
state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators.cleaning import clean_rows
from ordersieve.operators.duplicates import FINGERPRINT, fingerprint
from ordersieve.operators.kpis import KPI_KEYS, add_kpi_sums, kpi_sums, kpi_values
from ordersieve.plans.jobs import stacked_kpis
from ordersieve.schemas import RAW_ORDERS_SCHEMA
from ordersieve.sources.orders import scan_orders
from ordersieve.sources.rules_sheet import RuleParameters

MEASURED = ["order_year", "order_month", "shipping_delay_days", "calculated_sales", "calculated_profit", "profit_margin"]


class KpiStream:
    """KPIs over the export files that land under ``landing_path``, kept under ``folder``."""

    def __init__(self, spark: SparkSession, landing_path: str, folder: str, params: RuleParameters | None = None):
        self.spark = spark
        self.landing_path = landing_path
        self.folder = folder.rstrip("/")
        self.params = params or RuleParameters()

    def _batches(self) -> list[int]:
        """The numbers of the batches whose sums are written, in order."""
        try:
            sums = self.spark.read.parquet(f"{self.folder}/batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r.batch for r in sums.select("batch").distinct().collect())

    def _sums(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/sums/batch={batch}")

    def add(self, new_rows: DataFrame, batch: int) -> None:
        """Write the running sums with the first-seen rows of ``batch`` in them, and note that they are complete."""
        sums = kpi_sums(new_rows)
        earlier = [b for b in self._batches() if b < batch]
        total = add_kpi_sums(sums, self._sums(earlier[-1])) if earlier else sums
        total.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/sums/batch={batch}")
        self.spark.createDataFrame([(batch,)], "number long").coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batches/batch={batch}")

    def start(self, files_per_batch: int = 1, available_now: bool = True):
        """Start the stream; with ``available_now`` it takes every file present and stops. Returns the StreamingQuery."""
        arrivals = self.spark.readStream.schema(RAW_ORDERS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(self.landing_path)
        rows = clean_rows(scan_orders(arrivals), **self.params.for_cleaning())
        groups = {c for keys in KPI_KEYS.values() for c in keys} - set(MEASURED)
        first_seen = rows.withColumns(fingerprint()).select(*FINGERPRINT, "order_id", *sorted(groups), *MEASURED).dropDuplicates(FINGERPRINT)
        writer = first_seen.writeStream.outputMode("append").foreachBatch(self.add).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

    def run(self, **options) -> "KpiStream":
        """Take the files present now."""
        query = self.start(**options)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self

    def kpis(self, batch: int | None = None) -> DataFrame:
        """The KPI tables, stacked, as of the latest batch or of an earlier one."""
        batches = self._batches()
        if not batches:
            raise ValueError(f"no batch has been taken from {self.landing_path}")
        return stacked_kpis(kpi_values(self._sums(batches[-1] if batch is None else batch)))
