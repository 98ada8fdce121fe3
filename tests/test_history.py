"""Order versions, restated sales, text exports and status tables, by hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff, duckdb_rows
from frames import raw_frame
from ordersieve.operators.history import order_versions, sales_restatement
from ordersieve.operators.kpis import crosstab_of_all
from ordersieve.operators.ordering import number_rows, with_neighbours
from ordersieve.plans import jobs
from ordersieve.plans import reference_sql as ref
from ordersieve.plans.audit import OrderAudit
from ordersieve.schemas import CLEANED_FIELDS
from ordersieve.sources.orders import scan_orders
from ordersieve.sources.sinks import read_csv_table, write_csv_table

ORDER = dict(
    order_id="O1", order_date="2024-01-05", ship_date="2024-01-06", customer_id="C1", region="East", discount="0",
    quantity=1, unit_price=10.0, sales=10.0, cost=4.0, profit=6.0, order_status="Completed", payment_status="Paid",
)


def cleaned_rows(spark, rows):
    return OrderAudit(scan_orders(raw_frame(spark, rows))).rows


def day(month: int, n: int) -> dt.datetime:
    return dt.datetime(2024, month, n, 12)


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_versions_are_runs_of_equal_rows(spark, scratch_dir, block_rows):
    changed = {"sales": 11.0, "city": "Elm"}
    rows = [ORDER | {"exported_at": day(1, 1)}, ORDER | {"exported_at": day(1, 2), "region": "EAST"}, ORDER | changed | {"exported_at": day(1, 3)}]
    rows += [ORDER | {"exported_at": day(1, 4)}, ORDER | {"order_id": "O2", "exported_at": day(1, 3)}, ORDER | {"order_id": None, "exported_at": day(1, 1)}]
    got = order_versions(cleaned_rows(spark, rows[::-1]), f"{scratch_dir}/versions", block_rows).orderBy("order_id", "version_no")
    assert [tuple(r) for r in got.collect()] == [
        ("O1", 1, 2, day(1, 1), day(1, 3), False, "Completed", 10.0, []),
        ("O1", 2, 1, day(1, 3), day(1, 4), False, "Completed", 11.0, ["city", "sales"]),
        ("O1", 3, 1, day(1, 4), None, True, "Completed", 10.0, ["city", "sales"]),
        ("O2", 1, 1, day(1, 3), None, True, "Completed", 10.0, []),
    ]


def test_versions_of_no_rows(spark, scratch_dir):
    assert order_versions(cleaned_rows(spark, [ORDER]).limit(0), f"{scratch_dir}/versions").count() == 0


def test_one_order_with_most_rows_is_spread(spark, scratch_dir):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    numbered = number_rows(rows, ["k", "id"], f"{scratch_dir}/rows")
    got = with_neighbours(numbered, {"before": F.col("k")}, {"after": F.col("k")}, 64).orderBy("position").collect()
    ordered = sorted(("hot" if i % 3 else str(i)) for i in range(3000))
    assert [r.position for r in got] == list(range(1, 3001)) and [r.k for r in got] == ordered
    assert [r.before for r in got] == [None, *ordered[:-1]] and [r.after for r in got] == [*ordered[1:], None]


def test_restated_sales_count_copies_once_and_late_rows_later(spark):
    late = ORDER | {"order_id": "O2", "unit_price": 5.5}
    rows = [ORDER | {"exported_at": day(1, 9)}, ORDER | {"exported_at": day(3, 1)}, late | {"exported_at": day(3, 2)}]
    rows += [ORDER | {"exported_at": day(2, 1), "order_status": "Returned"}, ORDER | {"exported_at": day(2, 2), "order_date": "soon"}]
    got = sales_restatement(cleaned_rows(spark, rows)).orderBy("as_of_month").collect()
    month = lambda m: (dt.date(2024, m, 1), 2024, 1)
    assert [tuple(r) for r in got] == [(*month(1), 10.0, 6.0, 1, 10.0), (*month(2), 10.0, 6.0, 1, 0.0), (*month(3), 15.5, 7.5, 2, 5.5)]


def test_last_restatement_is_the_monthly_report(spark):
    folder = data_dir("sf0.001")
    restated = jobs.sales_restatement(spark, folder)
    last = restated.agg(F.max("as_of_month")).first()[0]
    columns = jobs.sales_by_month(spark, folder).columns
    now = [tuple(r) for r in restated.where(F.col("as_of_month") == last).select(*columns).collect()]
    assert not diff(now, [tuple(r) for r in jobs.sales_by_month(spark, folder).collect()])


def test_text_export_round_trip(spark, scratch_dir):
    # Invented ids with everything that text files tend to lose.
    ids = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "\\", '\\"', "two\nlines", "cr\rlf\r\n", "#1", "NULL", "null", "\ttab", "é"]
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in CLEANED_FIELDS)
    values = [(i, dt.date(2024, 2, 3) if n % 2 else None, *[None] * 4, i, *[None] * 10, 0.1 + n / 7, *[None] * 10) for n, i in enumerate(ids)]
    table = spark.createDataFrame(values, schema).repartition(3)
    for _ in range(2):
        path = write_csv_table(table, scratch_dir, "cleaned_orders", rows_per_file=4)
    assert not diff([tuple(r) for r in read_csv_table(spark, path, table.schema).collect()], values)
    texts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(texts) > 3
    for name in texts:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as text:
            assert text.readline() == ",".join(n for n, _ in CLEANED_FIELDS) + "\n"


def test_new_statuses_appear_as_columns(spark, scratch_dir):
    def case(region, status, order_id="O1", payment="Paid"):
        return ORDER | {"region": region, "order_status": status, "order_id": order_id, "payment_status": payment}

    rows = [case("East", "on hold", "1"), case("East", "Returned", "2"), case("West", "Returned", None), case("North", "Completed", "3", "Failed"), case("East", " ", "4"), case("West", None, "5")]
    cleaned = OrderAudit(scan_orders(raw_frame(spark, rows))).cleaned()
    cells = {tuple(r) for r in jobs.write_status_crosstabs(cleaned, scratch_dir).collect()}
    name = "order_status_by_region"
    expected = {(name, r, s, int(r == "East")) for r in ("East", "West") for s in ("", "On Hold", "Returned")}
    assert cells == expected | {("payment_status_by_region", "North", "Failed", 1)}
    assert spark.read.parquet(f"{scratch_dir}/{name}").columns == ["region", "(empty)", "On Hold", "Returned"]


def test_status_columns_never_clash(spark):
    long = spark.createDataFrame([("a", "Region", 1), ("a", "x", 2), ("b", "X", 3), (None, "y", 4), ("b", None, 5)], "region string, status string, n long")
    wide, columns = crosstab_of_all(long, "region", "status", "n")
    assert columns == {"Region 2": "Region", "X": "X", "x 2": "x"}
    assert [tuple(r) for r in wide.collect()] == [("a", 1, 0, 2), ("b", 0, 3, 0)]


PAIRS = {
    "order_version_history": (jobs.order_version_history, ref.ORDER_VERSIONS),
    "sales_restatement": (jobs.sales_restatement, ref.SALES_RESTATEMENT),
    "cleaned_orders_text": (jobs.cleaned_orders_text, ref.CLEANED_ORDERS_TEXT),
    "status_crosstabs": (jobs.status_crosstabs, ref.STATUS_CROSSTABS),
    "withdraw_export_files": (jobs.withdraw_export_files, ref.WITHOUT_WORST_EXPORT_MONTH),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(PAIRS))
def test_job_matches_reference(spark, name, scale):
    job, sql = PAIRS[name]
    df = job(spark, data_dir(scale))
    columns, expected = duckdb_rows(data_dir(scale), sql)
    assert df.columns == columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
