"""Command-line runner for the check-up jobs.

    python -m checkup_analytics list
    python -m checkup_analytics run JOB --data DIR [--param KEY=VALUE ...] [--show N]
    python -m checkup_analytics load JOB --data DIR --target NAME --mode create|append [--location PATH] [--param KEY=VALUE ...]
    python -m checkup_analytics diagnoses --data DIR --location PATH [--periods P1,P2]
    python -m checkup_analytics warehouse --source DATABASE --target DATABASE [--mode create|insert]

DIR is a folder of Parquet tables named after the tables (bookings.parquet,
lab_results.parquet, ...) or catalog:DATABASE. --param passes a job parameter (for example
month=201606, first=201711, k=3); numbers are passed as numbers. A load
prints the target's row count afterwards; the diagnosis load prints the row
count of each rule family. For example, a month-named IgM panel table:

    python -m checkup_analytics load igm_panel_single_month --data DIR \
        --param month=201606 --target igm_panel_201606 --mode create
"""

from __future__ import annotations

import argparse
import inspect
import sys

from checkup_analytics.plans import jobs, loads, warehouse
from checkup_analytics.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
        and not n.startswith("load_") and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def parse_params(job, pairs: list[str]) -> dict:
    """KEY=VALUE pairs as keyword arguments of job, each of its default's type.

    Lists are written with commas; true and false are the two truth values.
    """
    defaults = {n: p.default for n, p in inspect.signature(job).parameters.items()}
    params = {}
    for key, _, value in (pair.partition("=") for pair in pairs):
        if key not in defaults:
            raise SystemExit(f"{job.__name__} has no parameter {key}; it has {', '.join(list(defaults)[2:]) or 'none'}")
        default = defaults[key]
        if isinstance(default, bool):
            if value not in ("true", "false"):
                raise SystemExit(f"{key} must be true or false")
            params[key] = value == "true"
        elif isinstance(default, (int, float)):
            params[key] = type(default)(value)
        else:
            params[key] = value.split(",") if isinstance(default, (list, tuple)) else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="checkup_analytics", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and show some rows")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--param", action="append", default=[])
    load = sub.add_parser("load", help="run a job and load its result into a table")
    load.add_argument("job")
    load.add_argument("--data", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--mode", choices=["create", "append"], required=True)
    load.add_argument("--location")
    load.add_argument("--param", action="append", default=[])
    fact = sub.add_parser("diagnoses", help="load the diagnosis fact table, partitioned by period")
    fact.add_argument("--data", required=True)
    fact.add_argument("--location", required=True)
    fact.add_argument("--periods", help="comma-separated periods to replace; all when omitted")
    build = sub.add_parser("warehouse", help="build all curated tables of a source database in a target database")
    build.add_argument("--source", required=True)
    build.add_argument("--target", required=True)
    build.add_argument("--mode", choices=["create", "insert"], default="create")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.data, **parse_params(getattr(jobs, args.job), args.param)).show(args.show, truncate=False)
    elif args.command == "load":
        job = getattr(jobs, args.job)
        # A load is stamped with its own time unless told otherwise.
        now = {"run_ts": None} if "run_ts" in inspect.signature(job).parameters else {}
        df = job(spark, args.data, **now | parse_params(getattr(jobs, args.job), args.param))
        n = loads.load_table(df, args.target, args.mode, args.location)
        print(f"{args.target}: {n} rows")
    elif args.command == "warehouse":
        warehouse.build_warehouse(spark, args.source, args.target, args.mode).show(truncate=False)
    else:
        periods = args.periods.split(",") if args.periods else ()
        counts = jobs.diagnosis_fact_load(spark, args.data, args.location, periods)
        for family, n in counts.groupBy("rule_family").sum("n_rows").collect():
            print(f"{family}: {n} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
