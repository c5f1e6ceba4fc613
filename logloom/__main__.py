"""Run one job from the command line.

    python -m logloom weblogs.top_urls_per_host /data/tables --show 20
    python -m logloom game.game_kpi_report /data/tables --out /data/out/kpi
    python -m logloom --list

A job is ``<module>.<function>`` of ``logloom.plans``; it receives the session
and the folder holding the input tables.  Under ``spark-submit`` the session
comes from the submit settings; otherwise a local one is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import logloom.plans

SKIP = {"common"}


def jobs() -> list[str]:
    """Every ``module.function`` of ``logloom.plans`` taking ``(spark, base_dir)``
    plus only defaulted parameters."""
    names = []
    for info in pkgutil.iter_modules(logloom.plans.__path__):
        if info.name in SKIP:
            continue
        module = importlib.import_module(f"logloom.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and runnable:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or job not in jobs():
        raise SystemExit(f"unknown job {job!r}; see --list")
    return getattr(importlib.import_module(f"logloom.plans.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logloom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="module.function of logloom.plans")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--cores", type=int, default=8, help="local cores when not under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(jobs()))
        return 0
    if not args.job or not args.base_dir:
        parser.error("a job and a base_dir are needed")
    fn = resolve(args.job)

    from pyspark.sql import SparkSession

    from logloom.session import local_session

    active = SparkSession.getActiveSession()
    spark = active or local_session(cores=args.cores)
    result = fn(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
