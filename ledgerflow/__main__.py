"""Command line: run a job over a tables folder and write its result.

    python -m ledgerflow list
    python -m ledgerflow run JOB --tables DIR [--table NAME | --csv DIR --order-by a,b] [--show N]
    python -m ledgerflow sql "SELECT ..." --tables DIR [--table NAME | --csv DIR] [--show N]
    python -m ledgerflow load-calls (--tables DIR | --landing DIR) [--table call_data]
    python -m ledgerflow load-partners (--tables DIR | --landing DIR) [--table partners]
    python -m ledgerflow rebuild-revenue-key [--revenue revenue --partners partners]
    python -m ledgerflow bucket-by-product --tables DIR --buckets N [--prefix P]
    python -m ledgerflow partition-sales-by-month --tables DIR [--name revenue]
    python -m ledgerflow publish --tables DIR [--jobs a,b] [--prefix P]
    python -m ledgerflow export REPORT --tables DIR --out DIR [--single-file]

Results are never written over existing output: a table or CSV folder that
exists is an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerflow import jobs
from ledgerflow.plans.exports import REPORT_EXPORTS
from ledgerflow.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def _landed(spark, args, table: str):
    """Landed files from a landing folder, or from a table of landed files."""
    if args.landing:
        from ledgerflow.sources.workbooks import landed_files
        return landed_files(spark, args.landing)
    from ledgerflow.sources.tables import read_table
    return read_table(spark, args.tables, table)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", help="folder of <table>.parquet; omit to read catalog tables")
    run.add_argument("--table", help="write the result as this new catalog table")
    run.add_argument("--csv", help="write the result as CSV into this new folder")
    run.add_argument("--order-by", default="", help="comma-separated sort keys for --csv")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    sql = sub.add_parser("sql")
    sql.add_argument("text", help="a query over the tables by their names")
    sql.add_argument("--tables", help="folder of <table>.parquet; omit to read catalog tables")
    sql.add_argument("--table", help="write the result as this new catalog table")
    sql.add_argument("--csv", help="write the result as CSV into this new folder")
    sql.add_argument("--order-by", default="", help="comma-separated sort keys for --csv")
    sql.add_argument("--show", type=int, default=0, help="print this many rows")
    calls = sub.add_parser("load-calls")
    calls_from = calls.add_mutually_exclusive_group(required=True)
    calls_from.add_argument("--tables", help="folder holding call_exports.parquet")
    calls_from.add_argument("--landing", help="folder of landed workbooks")
    calls.add_argument("--table", default="call_data",
                       help="call table; an existing one says which columns to expect")
    partners = sub.add_parser("load-partners")
    partners_from = partners.add_mutually_exclusive_group(required=True)
    partners_from.add_argument("--tables", help="folder holding partner_workbooks.parquet")
    partners_from.add_argument("--landing", help="folder of batch folders of workbooks")
    partners.add_argument("--table", default="partners")
    rebuild = sub.add_parser("rebuild-revenue-key")
    rebuild.add_argument("--revenue", default="revenue")
    rebuild.add_argument("--partners", default="partners")
    bucket = sub.add_parser("bucket-by-product")
    bucket.add_argument("--tables", required=True)
    bucket.add_argument("--buckets", type=int, required=True)
    bucket.add_argument("--prefix", default="")
    months = sub.add_parser("partition-sales-by-month")
    months.add_argument("--tables", required=True)
    months.add_argument("--name", default="revenue")
    publish = sub.add_parser("publish")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--jobs", default="", help="comma-separated jobs; default: typed copies, "
                                                    "quarantine and star join")
    publish.add_argument("--prefix", default="")
    export = sub.add_parser("export")
    export.add_argument("report", choices=sorted(REPORT_EXPORTS))
    export.add_argument("--tables", help="folder of <table>.parquet; omit for catalog tables")
    export.add_argument("--out", required=True, help="new folder for the CSV files")
    export.add_argument("--single-file", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command in ("run", "sql"):
        from ledgerflow.sinks.tables import csv_export
        result = (getattr(jobs, args.job)(spark, args.tables) if args.command == "run"
                  else jobs.sql_over_tables(spark, args.tables, args.text))
        if args.table:
            result.write.format("parquet").saveAsTable(args.table)
        if args.csv:
            keys = [k for k in args.order_by.split(",") if k] or result.columns
            csv_export(result, args.csv, keys)
        if args.show:
            result.show(args.show, truncate=False)
    elif args.command == "load-calls":
        from ledgerflow.plans.loads import run_call_export_load
        rejected = run_call_export_load(spark, _landed(spark, args, "call_exports"), args.table)
        rejected.show(truncate=False)
    elif args.command == "load-partners":
        from ledgerflow.plans.loads import run_partner_dimension_load
        verdicts, _ = run_partner_dimension_load(
            spark, _landed(spark, args, "partner_workbooks"), args.table)
        verdicts.show(truncate=False)
    elif args.command == "rebuild-revenue-key":
        from ledgerflow.plans.maintenance import rebuild_revenue_with_partner_key
        orphans = rebuild_revenue_with_partner_key(spark, args.revenue, args.partners)
        print(f"{orphans.count()} sales rows name an unknown partner code")
    elif args.command == "bucket-by-product":
        from ledgerflow.plans.maintenance import bucket_by_product
        print("\n".join(bucket_by_product(spark, args.tables, args.buckets, args.prefix)))
    elif args.command == "partition-sales-by-month":
        from ledgerflow.plans.maintenance import partition_sales_by_month
        print(partition_sales_by_month(spark, args.tables, args.name))
    elif args.command == "publish":
        from ledgerflow.plans.maintenance import PUBLISHED_JOBS, publish_tables
        names = tuple(n for n in args.jobs.split(",") if n) or PUBLISHED_JOBS
        print("\n".join(publish_tables(spark, args.tables, names, args.prefix)))
    elif args.command == "export":
        from ledgerflow.plans.exports import export_report
        print(export_report(spark, args.report, args.tables, args.out, args.single_file))
    return 0


if __name__ == "__main__":
    sys.exit(main())
