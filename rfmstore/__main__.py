"""Run one job over a table folder and write its result as Parquet (or print it).

    python -m rfmstore JOB TABLES_DIR [OUTPUT] [--store STORE]

JOB is any job of ``rfmstore.jobs`` (see ``python -m rfmstore --help``); the
session comes from ``spark-submit`` or the environment, and must name a shared
``spark.checkpoint.dir``.  STORE is the folder of the feature store that builds
write to and top-N requests are answered from.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rfmstore import jobs

HELPERS = {"invoice_lines", "clean_lines", "seeded_store"}


def job_names() -> list[str]:
    """Public functions of ``rfmstore.jobs`` taking ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rfmstore", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder to write; prints rows if omitted")
    parser.add_argument("--store", help="feature store folder to build into or to serve from")
    args = parser.parse_args(argv)
    options = {"store_path": args.store} if args.store else {}
    if options and "store_path" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} uses no store")
    spark = SparkSession.builder.appName(f"rfmstore-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
