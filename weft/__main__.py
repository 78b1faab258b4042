"""Run one job from the command line.

    python -m weft JOB TABLES_DIR [--out DIR] [--show N]

JOB is the name of a job function in ``weft.plans`` or ``weft.streaming.jobs``
(for example ``top_keyword_by_slot`` or ``sales_report``).  The result is
written as Parquet under ``--out/result`` and, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import importlib

from weft.session import build_session

MODULES = ("searchlog", "sales", "text", "points", "tables", "matrices", "vectors", "catalog", "relational")


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"weft.plans.{module}"), name, None)
        if callable(job):
            return job
    job = getattr(importlib.import_module("weft.streaming.jobs"), name, None)
    if callable(job):
        return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="weft", description="Run one weft job over a folder of input tables.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="folder for the result (Parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args()
    spark = build_session()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out}/result")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
