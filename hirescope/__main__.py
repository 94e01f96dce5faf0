"""Run one job from the command line and write or show its result.

    spark-submit --py-files hirescope.zip -m hirescope JOB ROOT [--output PATH] [--format parquet]
    python -m hirescope JOB ROOT --show 20

``JOB`` is the name of a job in :mod:`hirescope.plans` (``--list`` prints
them), ``ROOT`` the folder of tables. Cluster settings come from
``spark-submit`` or the environment; nothing here overrides them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import analysis, insights, messages, pages, streams, tables, trends, warehouse

_MODULES = (analysis, insights, messages, pages, streams, tables, trends, warehouse)


def jobs() -> dict:
    """Public jobs of the plan modules: name -> function(spark, root, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def job_params(fn, pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs as keyword arguments, typed like the parameter's
    default (int, float, bool or text)."""
    signature = inspect.signature(fn)
    params = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if name not in signature.parameters or name in ("spark", "root"):
            raise SystemExit(f"unknown parameter {name!r} for {fn.__name__}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            value = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            value = int(text)
        elif isinstance(default, float):
            value = float(text)
        else:
            value = text
        params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirescope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --output")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter such as k=50 or rule_set=word (repeatable)",
    )
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    builder = SparkSession.builder.appName(f"hirescope {args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    result = available[args.job](spark, args.root, **job_params(available[args.job], args.param))
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
