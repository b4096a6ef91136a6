"""Command line: run the daily refresh from a landing folder, or any report job over a table folder.

    python -m fuelyard refresh LANDING_DIR LAKE_DIR --as-of "2022-06-04 12:00:00" [--volume stripped]
    python -m fuelyard report NAME TABLES_DIR OUTPUT_DIR
    python -m fuelyard list

``spark-submit -m`` style launches work the same way; the session comes from the environment
(master, ``spark.checkpoint.dir`` and so on are set by the submitter).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``job(spark, tables_dir)`` in the plans modules, by name."""
    from fuelyard.plans import checks, deliveries, forecast, history, incremental, layers, profiles, repair, seasonal, serving, upkeep, withdraw

    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (history, deliveries, checks, forecast, incremental, layers, profiles, repair, seasonal, serving, upkeep, withdraw):
        for name in dir(module):
            fn = getattr(module, name)
            helper = name.startswith("_") or name.endswith("_of")
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not helper:
                params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "tables_dir"]:
                    jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fuelyard", description="Fuel-sales feed jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="newest landed file of each feed through every layer")
    refresh.add_argument("landing_dir")
    refresh.add_argument("lake_dir")
    refresh.add_argument("--as-of", required=True, help="load time, 'yyyy-MM-dd HH:mm:ss' in UTC")
    refresh.add_argument("--volume", default="decimal_comma", choices=["decimal_comma", "stripped"])
    report = sub.add_parser("report", help="run one report job and write its result as Parquet to a new folder")
    report.add_argument("name")
    report.add_argument("tables_dir")
    report.add_argument("output_dir")
    sub.add_parser("list", help="list the report jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = SparkSession.builder.appName(f"fuelyard-{args.command}").getOrCreate()
    if args.command == "refresh":
        from fuelyard.plans.layers import run_pipeline
        from fuelyard.schemas import Layout

        result = run_pipeline(spark, args.landing_dir, Layout(args.lake_dir), args.as_of, args.volume)
        for load in result.loads.values():
            print(f"{load.feed}: {load.status} {load.detail}".rstrip())
        return 0
    jobs = reports()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    jobs[args.name](spark, args.tables_dir).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
