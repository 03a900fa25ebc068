"""Run one job from the command line.

    python -m encore --list
    spark-submit encore/__main__.py listeners_by_decade /data/music --out /data/reports/decades
    python -m encore dim_users /data/music --show 20

``data_dir`` holds the input tables as ``<name>.parquet``. Without ``--out`` the
result is shown; with it, the result replaces the Parquet table at that path.
The session's ``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from encore.jobs import checks, dimensions, facts, listening, loads, reports, staging, storage, upkeep

MODULES = (reports, checks, dimensions, facts, staging, storage, loads, listening, upkeep)


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the jobs modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in (DataFrame, "DataFrame"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="replace the Parquet table at this path with the result")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
