"""Command-line entry point: ``python -m signalyard <command> ...`` (or via ``spark-submit``).

Commands:

* ``report NAME --data DIR [--out PATH] [--show N]`` runs a named report over a folder of tables
  and writes it as Parquet or prints its first rows.
* ``refresh-report``, ``backfill-report``, ``restate-report`` maintain the daily KPI report table.
* ``name-pipeline`` runs bronze, silver, gold and insights for a raw name-count file.
* ``experiment-report`` writes the experiment report, optionally per segment.

The session comes from ``spark-submit`` (or a local one is started); jobs that need scratch
space use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from signalyard.plans import experiments, journeys, kpi_report, marketing, name_trends, names, spend
from signalyard.sources.tables import read_input

REPORT_MODULES = (marketing, names, experiments, kpi_report, name_trends, spend, journeys)


def available_reports() -> dict:
    """Every ``(spark, data_dir)`` report of the plan modules, by name."""
    reports = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                reports.setdefault(name, fn)
    return reports


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signalyard")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run a named report over a folder of tables")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--out")
    report.add_argument("--show", type=int, default=20)

    for command in ("refresh-report", "backfill-report", "restate-report"):
        p = sub.add_parser(command)
        p.add_argument("--data", required=True, help="folder holding campaign_clicks and purchases")
        p.add_argument("--report", required=True, help="location of the daily report table")
        if command == "refresh-report":
            p.add_argument("--date", required=True)
        elif command == "backfill-report":
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
        else:
            p.add_argument("--cutoff", required=True, help="UTC arrival cutoff, yyyy-MM-ddTHH:MM:SS")

    pipeline = sub.add_parser("name-pipeline")
    pipeline.add_argument("--source", required=True)
    pipeline.add_argument("--workspace", required=True)
    pipeline.add_argument("--format", default="csv")
    pipeline.add_argument("--fail-on-loss", action="store_true")
    pipeline.add_argument("--run-id")

    exp = sub.add_parser("experiment-report")
    exp.add_argument("--data", required=True)
    exp.add_argument("--out", required=True)
    exp.add_argument("--by-segment", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"signalyard-{args.command}").getOrCreate()
    if args.command == "report":
        reports = available_reports()
        if args.name not in reports:
            print(f"unknown report {args.name!r}; available: {', '.join(sorted(reports))}", file=sys.stderr)
            return 2
        df = reports[args.name](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command.endswith("-report") and args.command != "experiment-report":
        clicks = read_input(spark, args.data, "campaign_clicks")
        purchases = read_input(spark, args.data, "purchases")
        if args.command == "refresh-report":
            days = kpi_report.refresh_daily_report(spark, clicks, purchases, args.report, args.date)
        elif args.command == "backfill-report":
            days = kpi_report.backfill_daily_report(spark, clicks, purchases, args.report, args.start, args.end)
        else:
            cutoff = dt.datetime.fromisoformat(args.cutoff)
            cutoff = cutoff.astimezone(dt.timezone.utc) if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
            days = kpi_report.restate_late_purchases(spark, clicks, purchases, args.report, cutoff)
        print(f"rewrote {len(days)} report day(s)")
    elif args.command == "name-pipeline":
        _, run_id = name_trends.run_name_trends(
            spark, args.source, args.workspace, fmt=args.format, fail_on_loss=args.fail_on_loss, run_id=args.run_id
        )
        print(f"run {run_id} complete")
    else:
        fn = experiments.experiment_report_by_segment if args.by_segment else experiments.experiment_report
        fn(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
