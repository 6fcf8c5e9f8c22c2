"""Run one job from the command line.

    python -m cardflow JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

``--set`` gives a parameter of the job, for example ``--set txn_type=Fuel``.
The result is written as Parquet to ``--out`` (a new folder) or shown.  On a
cluster, run this module through ``spark-submit`` (with the package on the
Python path); the session starts from ``cardflow.session.CLUSTER_SETTINGS``
and takes everything else from the submitted configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cardflow import entrypoints
from cardflow.session import with_cluster_settings


def job_names() -> list[str]:
    """Every public ``(spark, data_dir)`` function of ``cardflow.entrypoints``."""
    names = []
    for name, fn in inspect.getmembers(entrypoints, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != entrypoints.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardflow", description="Run one card-analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with one Parquet dataset per raw table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    builder = with_cluster_settings(SparkSession.builder.appName(f"cardflow-{args.job}"))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(entrypoints, args.job)(spark, args.data_dir, **dict(x.split("=", 1) for x in args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
