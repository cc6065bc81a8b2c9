"""Command line: run one job over a data folder and write its result as Parquet.

    python -m punchcard list
    python -m punchcard <job> <data_folder> <output_folder> [--master local[*]] [--set name=value ...]

``--set`` changes a parameter of the job, for example
``--set cutoff=2021-02-28 --set promo_days=14 --set bonus_ids=[2]``.
The output folder must not exist yet; nothing is ever overwritten.
"""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import sys

from punchcard.plans import ingest, jobs, published, report
from punchcard.session import build_session
from punchcard.streaming import jobs as streams

JOB_MODULES = (jobs, ingest, published, report, streams)


def available_jobs() -> dict[str, object]:
    """Every public function taking (spark, data_folder) in the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__").co_varnames[:fn.__code__.co_argcount])
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    found["feed_batch_quality"] = found.pop("purchase_feed_quality")
    return dict(sorted(found.items()))


def parameter(text: str) -> tuple[str, object]:
    """Name and value of ``name=value``; the value is a date, a Python literal or else text."""
    name, _, value = text.partition("=")
    for parse in (lambda v: dt.datetime.strptime(v, "%Y-%m-%d").date(), ast.literal_eval):
        try:
            return name, parse(value)
        except (ValueError, SyntaxError):
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="punchcard", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the submitting cluster's")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                        help="a parameter of the job; may be given several times")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.data_folder or not args.output_folder:
        parser.error("give a job from 'list', a data folder and an output folder")
    if args.master:
        spark = build_session(master=args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"punchcard-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_folder, **dict(args.set)).write.mode("errorifexists").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
