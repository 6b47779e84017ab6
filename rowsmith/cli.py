"""Command-line entry points for the end-to-end jobs and the reports.

Run with ``spark-submit`` (or ``python -m rowsmith.cli``). Tables are catalog names or Parquet
paths; every location is a parameter.

    label-export      --table T --out DIR
    text-ingest       --input PATH --target TABLE [--date MM-dd-yyyy]
    cogroup-export    --names T --scores T --out DIR
    lookup-export     --players T --teams T --out DIR
    four-join-export  --rate-card T --players T --out DIR
    report NAME       --tables DIR --out DIR      (writes the report as Parquet)
"""

from __future__ import annotations

import argparse
import importlib
import sys

from rowsmith.plans import exports, ingest
from rowsmith.session import build_session
from rowsmith.sources import scan_table

REPORT_MODULES = (
    "rowsmith.plans.roster",
    "rowsmith.plans.tallies",
    "rowsmith.plans.keyed",
    "rowsmith.plans.datashare",
    "rowsmith.streaming.datashare",
)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(importlib.import_module(module), f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rowsmith")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("label-export")
    a.add_argument("--table", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("text-ingest")
    a.add_argument("--input", required=True)
    a.add_argument("--target", required=True)
    a.add_argument("--date", default=ingest.DEFAULT_INGESTION_DATE)
    a = sub.add_parser("cogroup-export")
    a.add_argument("--names", required=True)
    a.add_argument("--scores", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("lookup-export")
    a.add_argument("--players", required=True)
    a.add_argument("--teams", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("four-join-export")
    a.add_argument("--rate-card", required=True)
    a.add_argument("--players", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("report")
    a.add_argument("name")
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    if args.command == "label-export":
        exports.label_export(scan_table(spark, args.table), args.out)
    elif args.command == "text-ingest":
        ingest.text_ingest_path(spark, args.input, args.target, args.date)
    elif args.command == "cogroup-export":
        exports.cogroup_export(scan_table(spark, args.names), scan_table(spark, args.scores), args.out)
    elif args.command == "lookup-export":
        exports.lookup_export(scan_table(spark, args.players), scan_table(spark, args.teams), args.out)
    elif args.command == "four-join-export":
        exports.four_join_export(scan_table(spark, args.rate_card), scan_table(spark, args.players), args.out)
    else:
        find_report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
