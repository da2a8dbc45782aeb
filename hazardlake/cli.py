"""Run a named job from the command line.

    python -m hazardlake list
    python -m hazardlake run region_severity /data/lake --show 20
    python -m hazardlake run medallion_backfill /data/lake --out /data/out/fact

``run`` builds (or reuses) a Spark session, runs the job on the folder of tables and
either shows rows or writes the result as Parquet to ``--out`` (refusing to replace an
existing table). The same module works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazardlake.plans import bronze_reports, capture, fleet, gold, handover, resume, silver_reports, streams
from hazardlake.runtime import tune_for_input

_PLAN_MODULES = (silver_reports, bronze_reports, capture, gold, fleet, streams, resume, handover)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named job: public plan functions whose first parameters are (spark, data_dir)."""
    found = {}
    for module in _PLAN_MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(value).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = value
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hazardlake", description="Run hazardlake jobs.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named jobs")
    run = commands.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--input-gb", type=float, help="size of the tables, to set scan splits and shuffle partitions by")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, job in registry.items():
            summary = (inspect.getdoc(job) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name}: {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; run 'list' to see the jobs")
    spark = SparkSession.builder.appName(f"hazardlake-{args.job}").getOrCreate()
    if args.input_gb:
        tune_for_input(spark, int(args.input_gb * 1e9))
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
