"""Run one reconciliation job from the command line.

    python -m tablediff.migration JOB DATA_DIR [--show N] [--out FOLDER] [--master URL]

``JOB`` is the name of a job function in ``tablediff.migration`` (see the README); ``DATA_DIR`` holds one ``<table>.parquet`` per table. The result is
printed (``--show``, default 20 rows) or written as Parquet to a new folder (``--out``; an
existing folder is an error, nothing is overwritten). The ``..._report`` jobs also print row counts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablediff.api import DiffReport
from tablediff.migration import claims, corrections, explanations, pairs, policy, streams

MODULES = (policy, claims, pairs, explanations, corrections, streams)


def jobs() -> dict:
    """Every public job function of the migration modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            takes = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and takes[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m tablediff.migration", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tablediff.session import recommended_conf

    builder = SparkSession.builder.appName(f"tablediff-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in recommended_conf(shuffle_partitions=200).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.data_dir)
    report = result if isinstance(result, DiffReport) else None
    if report:
        result = report.rows
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        if report:  # counts are those of the first run, which must not stop at the rows shown
            result.write.format("noop").mode("overwrite").save()
        result.show(args.show, truncate=False)
    if report:
        print(", ".join(f"{name}: {n}" for name, n in report.counts().items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
