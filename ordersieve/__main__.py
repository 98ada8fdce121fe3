"""Command line: run the whole order audit on one input table.

    python -m ordersieve audit --input raw_orders.parquet --output out/ --work work/

writes cleaned_orders, the eight quality tables and the nine KPI tables under
``--output`` and prints the manifest. ``--work`` is a new folder for
intermediate tables, on storage the whole cluster can read. With
``--release NAME`` the tables become visible together, as a release in the
store under ``--output`` (see ``plans.releases``).
"""

from __future__ import annotations

import argparse

from ordersieve.plans.jobs import run_order_audit
from ordersieve.plans.releases import ReleaseStore
from ordersieve.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordersieve")
    sub = parser.add_subparsers(dest="command", required=True)
    audit = sub.add_parser("audit", help="clean, flag, deduplicate and report on store exports")
    audit.add_argument("--input", required=True, help="Parquet table of raw store exports")
    audit.add_argument("--output", required=True, help="folder for the 18 output tables")
    audit.add_argument("--work", required=True, help="new folder for intermediate tables")
    audit.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    audit.add_argument("--release", default=None, help="publish the tables together under this name")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.release is None:
        run_order_audit(spark, args.input, args.output, args.work).show(truncate=False)
        return
    store = ReleaseStore(spark, args.output)
    if not store.publish(args.release, lambda folder: run_order_audit(spark, args.input, folder, args.work)):
        raise SystemExit(f"release {args.release} exists already")
    store.contents().show(1000, truncate=False)


if __name__ == "__main__":
    main()
