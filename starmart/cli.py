"""Run one job from the command line, for example with spark-submit:

    spark-submit starmart/cli.py top_destinations /data/raw --out /lake/reports/top_destinations
    python -m starmart.cli arrivals_by_month /data/raw --param purpose=Pleasure

The job reads its inputs from the folder of Parquet tables given as ``root``.
Its result is written as Parquet to ``--out`` (replacing it), or shown when no
output folder is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from starmart.plans import analytics, audits, code_lists, dimensions, enrich, lake, profiling, reports
from starmart.session import build_session
from starmart.streaming import arrivals

MODULES = (reports, analytics, audits, profiling, enrich, dimensions, code_lists, lake, arrivals)


def available_jobs() -> dict[str, object]:
    """Every public job of the form ``job(spark, root, ...)`` returning a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def _parse_param(text: str) -> tuple[str, object]:
    """NAME=VALUE, with whole numbers read as integers."""
    name, _, value = text.partition("=")
    if not name or not _:
        raise SystemExit(f"parameter {text!r} is not NAME=VALUE")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run a starmart job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter such as purpose=Pleasure, k=5 or year=2016 (repeatable)")
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)
    spark = build_session(args.master)
    result: DataFrame = jobs[args.job](spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
