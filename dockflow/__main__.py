"""Run one job from the command line.

    python -m dockflow JOB SOURCE_DIR [--root PATH] [--output PATH] [--show N]

SOURCE_DIR holds the landed tables. With ``--output`` the result is written
as Parquet to PATH (which must not exist yet); otherwise the first N rows are
printed. Jobs that keep tables current take ``--root``, the folder where these
stay from run to run; without it they start afresh. The session comes from ``spark-submit`` or the local defaults;
``spark.checkpoint.dir`` must name shared storage for jobs that write tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dockflow import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dockflow", description="Run a dockflow job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--root", help="folder where the job's tables stay from run to run")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables; it takes no --root")
    spark = SparkSession.builder.appName(f"dockflow-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **({"root": args.root} if args.root else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
