"""Small raw_orders tables written out in tests."""

from __future__ import annotations

import datetime as dt

from ordersieve.schemas import BUSINESS_COLUMNS, RAW_ORDERS_SCHEMA


def raw_frame(spark, rows: list[dict]):
    """A raw_orders frame from dicts; unspecified business columns are null."""
    base = dt.datetime(2024, 8, 1, 9, 0, 0)
    records = []
    for i, row in enumerate(rows):
        record = {"row_id": row.get("row_id", i + 1), "export_file": row.get("export_file", "store00_orders_20240801.xlsx")}
        record["exported_at"] = row.get("exported_at", base + dt.timedelta(minutes=i))
        for c in BUSINESS_COLUMNS:
            record[c] = row.get(c)
        records.append(tuple(record[f.name] for f in RAW_ORDERS_SCHEMA.fields))
    return spark.createDataFrame(records, RAW_ORDERS_SCHEMA)
