"""Command line: list the jobs, or run one over a data set folder.

    python -m sluice list
    python -m sluice run word_count /data/crm --show 20
    python -m sluice run upsert /data/crm --out /data/out/upsert
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import sluice.jobs


def available_jobs() -> dict:
    """Public job functions ``(spark, root)`` of the ``sluice.jobs`` modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(sluice.jobs.__path__):
        module = importlib.import_module(f"sluice.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = str(sig.return_annotation).endswith("DataFrame")
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"] and returns_frame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="also write the result as Parquet here")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sluice {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
