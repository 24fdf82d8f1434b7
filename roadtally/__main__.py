"""Command line: run the fleet audit or a report over a folder of tables.

    python -m roadtally audit  --tables /data/fleet --anomalies /out/anomalies \
                               [--clean /out/clean | --jdbc-url URL --jdbc-table T]
                               [--match day] [--odometer trip] [--quarter 2024Q3]
    python -m roadtally report NAME --tables /data/fleet --out /out/NAME
    python -m roadtally list

The folder holds the tables as ``<name>.parquet`` (trips, purchases and, for
the ingest-side reports, log_rows, route_replies, receipt_blocks,
notifications). Outputs are Parquet folders, replaced on each run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadtally.config import AuditConfig
from roadtally.operators import audit as A
from roadtally.plans import audit_queries, fleet_reports, ingest_queries, log_queries, receipt_queries
from roadtally.session import RECOMMENDED_CONF, checkpoint_root
from roadtally.sources import sinks
from roadtally.sources.tables import read_table

REPORT_MODULES = (audit_queries, fleet_reports, log_queries, receipt_queries, ingest_queries)
NOT_REPORTS = {"publish_audit", "quarter_bounds", "quarter_inputs", "quarterly_audit_rows",
               "publish_quarter", "current_trips", "dated_legs", "dated_fuel", "economy",
               "vehicle_quarter_table", "trips_of_run", "publish", "unresolved_place_ends",
               "log_row_issues", "quarantine_log_rows"}


def reports() -> dict:
    """Every ``(spark, folder)`` job by name."""
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in NOT_REPORTS
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("roadtally")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadtally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    audit = sub.add_parser("audit", help="run the audit and publish flagged and clean rows")
    audit.add_argument("--tables", required=True)
    audit.add_argument("--anomalies", required=True)
    audit.add_argument("--clean")
    audit.add_argument("--jdbc-url")
    audit.add_argument("--jdbc-table", default="clean_audit_rows")
    audit.add_argument("--match", choices=["any_date", "day"], default="any_date")
    audit.add_argument("--odometer", choices=["leg", "trip"], default="leg")
    audit.add_argument("--quarter")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = _session()
    if args.command == "report":
        jobs = reports()
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        jobs[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0

    checkpoint_root(spark)  # the cluster's spark.checkpoint.dir, or a local folder off-cluster
    config = AuditConfig(match=args.match, odometer=args.odometer)
    trips, purchases = read_table(spark, args.tables, "trips"), read_table(spark, args.tables, "purchases")
    if args.quarter:
        trips, purchases = audit_queries.quarter_inputs(trips, purchases, args.quarter)
    rows = A.audit_fleet(trips, purchases, config).checkpoint(eager=True)
    sinks.write_anomalies(A.flagged_vehicles(rows), args.anomalies)
    clean = A.clean_vehicles(rows)
    if args.jdbc_url:
        sinks.write_table_jdbc(clean, args.jdbc_url, args.jdbc_table)
    elif args.clean:
        clean.write.mode("overwrite").parquet(args.clean)
    return 0


if __name__ == "__main__":
    sys.exit(main())
