"""Run one job from the command line and write its result as Parquet.

    python -m spendscope JOB TABLES_DIR OUTPUT [--param NAME=VALUE ...]
    spark-submit --py-files spendscope.zip spendscope/__main__.py JOB TABLES_DIR OUTPUT [--param ...]

For example ``python -m spendscope trimmed_market_report /data/tables /data/out/tmr --param year=2016``.

Parameters are passed to the job as keyword arguments; integers and
true/false are converted, everything else stays text.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spendscope.plans import addressability, history, ingest, market, pool, predict, summaries, vehicles
from spendscope.streaming import jobs as streams

MODULES = [addressability, summaries, market, pool, vehicles, history, ingest, predict, streams]


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str, declared: str):
    """``text`` as the type that a job declares: a flag, a number, a comma-separated list, or the text itself."""
    if "Sequence" in declared or "list" in declared or "tuple" in declared:
        parts = text.split(",")
        return [int(x) for x in parts] if "int" in declared else parts
    if "bool" in declared:
        return text.lower() == "true"
    return int(text) if "int" in declared else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendscope", description="Run one spendscope job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"spendscope-{args.job}").getOrCreate()
    job = find_job(args.job)
    declared = inspect.signature(job).parameters
    if unknown := params.keys() - declared.keys():
        raise SystemExit(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    result = job(spark, args.tables_dir, **{k: _value(v, str(declared[k].annotation)) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
