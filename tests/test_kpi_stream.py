"""KPIs kept by a stream equal those of a batch run after every arrival."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff
from frames import raw_frame
from ordersieve.operators.cleaning import clean_rows
from ordersieve.operators.kpis import kpi_groups
from ordersieve.plans.audit import OrderAudit
from ordersieve.plans.jobs import stacked_kpis
from ordersieve.schemas import RAW_ORDERS_SCHEMA, VARIANT_KEY
from ordersieve.sources.orders import scan_orders
from ordersieve.streaming.kpi_stream import FINGERPRINT, KpiStream, fingerprint


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_kpis_after_every_arrival(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    source = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").select(*[f.name for f in RAW_ORDERS_SCHEMA.fields])
    # Arrivals in no order of time, and one that comes twice.
    parts = [source.where(F.crc32("export_file") % 3 == n) for n in (2, 0, 1)]
    stream = KpiStream(spark, f"{landing}/*/*.parquet", f"{scratch_dir}/kpis")
    with pytest.raises(ValueError, match="no batch"):
        stream.kpis()
    arrived = None
    for n, part in enumerate([parts[0], parts[1], parts[1], parts[2]]):
        part.coalesce(1).write.parquet(f"{landing}/arrival_{n}")
        if n == 1:
            # A stop after the sums are written but before the batch is done.
            with monkeypatch.context() as patch:
                create = type(spark).createDataFrame
                patch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(Exception, match="stopped"):
                    stream.run()
                assert type(spark).createDataFrame is not create
        stream.run()
        arrived = part if arrived is None else arrived.unionByName(part)
        expected = stacked_kpis(kpi_groups(OrderAudit(scan_orders(arrived.dropDuplicates(["row_id"]))).cleaned()))
        problem = diff(rows_of(stream.kpis()), rows_of(expected))
        assert not problem, problem
    assert {r[0] for r in rows_of(stream.kpis(0))} == {r[0] for r in rows_of(stream.kpis())}


def test_fingerprints_tell_nulls_in_different_columns_apart(spark):
    rows = [{"customer_id": "A"}, {"customer_name": "A"}, {"state": "A"}, {"city": "A"}, {"city": "A"}]
    keys = clean_rows(scan_orders(raw_frame(spark, rows))).withColumns(fingerprint())
    assert keys.select(*FINGERPRINT).distinct().count() == keys.select(*VARIANT_KEY).distinct().count() == 4
