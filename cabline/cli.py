"""Command line for the pipeline's jobs.

    python -m cabline list
    python -m cabline run fare_by_hour s3a://bucket/trips s3a://bucket/reports/fare_by_hour

Under ``spark-submit``, ship the package with ``--py-files`` and run this
module's file with the same arguments.  ``run`` takes the table folder
(``trip_messages``, ``trip_records``, ``taxi_zones``, ``model_runs`` as
Parquet) and writes the job's whole result as Parquet to the output path;
``--show N`` prints the first N rows of it instead.  The session comes from
``spark-submit`` or the cluster defaults (a session started here has no web
UI), and jobs that write intermediate layers put them under its
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabline.plans import curation_jobs, exploration, modelling, topic_jobs, tracking

JOB_MODULES = (topic_jobs, curation_jobs, exploration, modelling, tracking)


def _is_job(fn: object, module: object) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
        return False
    if any(p.default is inspect.Parameter.empty for p in params[2:]):
        return False
    return sig.return_annotation in ("DataFrame", DataFrame)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules that takes (spark, tables_dir) and
    returns a DataFrame, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn, module):
                found[name] = fn
    return dict(sorted(found.items()))


def summary(fn: Callable) -> str:
    """First line of a job's docstring."""
    doc = inspect.getdoc(fn) or ""
    return doc.splitlines()[0] if doc else ""


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabline", description="Run a trip pipeline job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a table folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output", nargs="?", help="Parquet path for the result")
    run.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        for name, fn in known.items():
            print(f"{name}\t{summary(fn)}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if args.output is None and args.show is None:
        parser.error("give an output path or --show N")
    spark = (SparkSession.builder.appName(f"cabline-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = known[args.job](spark, args.tables_dir)
    if args.output is not None:
        result.write.mode("overwrite").parquet(args.output)
    if args.show is not None:
        result.show(args.show, truncate=False)
    return 0
