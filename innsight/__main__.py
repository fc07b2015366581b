"""Command line: list the jobs, or run one and write its result.

    python -m innsight list
    python -m innsight run daily_performance /data/hotel /warehouse/daily_performance [--format parquet]

The output path must not exist yet: a run never replaces data it did not write.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from innsight.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="innsight", description="Hotel revenue analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    run.add_argument("output", help="path to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"innsight-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
