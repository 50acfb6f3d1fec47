"""Command line for scheduled jobs: ``python -m salesmart <job> ...``.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
(master, executors, ``spark.checkpoint.dir``) are taken from the usual Spark configuration.

Jobs::

    full-load  --source DIR --table DIR [--since YYYYMM]      rebuild the stored mart, atomically
    refresh    --source DIR --table DIR [--ref YYYYMM]        rebuild the current and previous month
    backfill   --source DIR --table DIR [--months M ...]      rebuild months late corrections missed
    compact    --table DIR [--months M ...]                   fewer, larger files per month
    unused     --table DIR [--keep-days N]                    list files that a cleanup may delete
    quality    --source DIR --out DIR [--table DIR]           post-load checks, one row per check
    report     --source DIR --out DIR [--table DIR] [--kind overview|brief|sku] [--start D --end D]

Each job prints one JSON line describing what it did.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict

from pyspark.sql import SparkSession

from .config import ReportParams, SkuParams
from .operators.build import BuildInputs
from .operators.context import ReportFrame
from .operators.sku import SkuFrame
from .plans import maintenance as mt
from .plans import reports as rp
from .plans.context import hq_rules, normalised_mart
from .sources.tables import Sources


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description="Device-sales mart jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    full = sub.add_parser("full-load")
    full.add_argument("--source", required=True)
    full.add_argument("--table", required=True)
    full.add_argument("--since", default="202501")
    ref = sub.add_parser("refresh")
    ref.add_argument("--source", required=True)
    ref.add_argument("--table", required=True)
    ref.add_argument("--ref")
    back = sub.add_parser("backfill")
    back.add_argument("--source", required=True)
    back.add_argument("--table", required=True)
    back.add_argument("--months", nargs="*")
    comp = sub.add_parser("compact")
    comp.add_argument("--table", required=True)
    comp.add_argument("--months", nargs="*")
    unused = sub.add_parser("unused")
    unused.add_argument("--table", required=True)
    unused.add_argument("--keep-days", type=float, default=5)
    qual = sub.add_parser("quality")
    qual.add_argument("--source", required=True)
    qual.add_argument("--out", required=True)
    qual.add_argument("--table", help="maintained mart to check instead of <source>/device_mart.parquet")
    rep = sub.add_parser("report")
    rep.add_argument("--source", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--table", help="maintained mart to report on instead of <source>/device_mart.parquet")
    rep.add_argument("--kind", choices=("overview", "brief", "sku"), default="overview")
    rep.add_argument("--start")
    rep.add_argument("--end")
    rep.add_argument("--group", default="Nova26")
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one job; returns the summary that the command line prints."""
    args = _parser().parse_args(argv)
    if args.job in ("full-load", "refresh", "backfill", "compact"):
        table = mt.open_mart(spark, args.table)
        if args.job == "full-load":
            mt.full_load(spark, Sources(args.source), table, since_ym=args.since)
        elif args.job == "refresh":
            mt.incremental_refresh(table, BuildInputs.from_sources(spark, Sources(args.source)), args.ref)
        elif args.job == "backfill":
            mt.backfill_months(table, BuildInputs.from_sources(spark, Sources(args.source)), args.months or None)
        else:
            mt.compact_mart(table, args.months or None)
        snap = table.snapshot()
        return {"job": args.job, "table": args.table, "version": snap["version"],
                "months": len(snap["partitions"])}
    if args.job == "unused":
        return {"job": args.job, "table": args.table, **asdict(mt.open_mart(spark, args.table).unused(args.keep_days))}
    src = Sources(args.source, mart_table=args.table)
    if args.job == "quality":
        out = rp.quality_report(spark, src)
    else:
        norm, rules = normalised_mart(spark, src), hq_rules(spark, src)
        if args.kind == "sku":
            params = SkuParams(group=args.group, **{k: v for k, v in (("start", args.start), ("end", args.end)) if v})
            out = rp.as_long(rp.report_sku(SkuFrame(src.mart(spark), norm, rules, params)))
        else:
            rf = ReportFrame(norm, rules, ReportParams(start=args.start, end=args.end))
            blocks = rp.report_overview(rf) if args.kind == "overview" else rp.report_brief(rf, src.mart(spark))
            out = rp.as_long(blocks)
    out.write.mode("overwrite").json(args.out)
    return {"job": args.job, "out": args.out}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    _parser().parse_args(argv)          # usage errors and --help before any session starts
    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    print(json.dumps(run(spark, argv)))


if __name__ == "__main__":
    main()
