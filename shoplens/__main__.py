"""Command line: ``python -m shoplens <job> <folder of raw tables> [--rows N] [--out FOLDER]``.

Runs one job from ``shoplens.plans``, prints the first rows of its result and, with
``--out``, writes all of them. The
``validate_cleaned_layer`` job prints a passed/total summary and exits with
status 1 when any check fails.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.plans import analyses, cleaning_jobs, features, forecasting, layers, marts

MODULES = (layers, cleaning_jobs, marts, analyses, features, forecasting)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--out", help="new folder for the whole result, as Parquet")
    args = parser.parse_args(argv)

    from shoplens.session import build_session

    spark = build_session()
    result = find_job(args.job)(spark, args.root)
    if args.job == "validate_cleaned_layer":
        rows = result.collect()
        for r in rows:
            print(f"{r['check_id']:8s} {str(r['value']):>12s} {'PASS' if r['passed'] else 'FAIL'}")
        passed = sum(1 for r in rows if r["passed"])
        print(f"{passed}/{len(rows)} checks passed")
        return 0 if passed == len(rows) else 1
    if args.out:
        result.write.parquet(args.out)
        result = spark.read.parquet(args.out)
    result.show(args.rows, truncate=False)
    total = result.count()
    if total > args.rows:
        print(f"the first {args.rows} of {total} rows; --out writes them all")
    return 0


if __name__ == "__main__":
    sys.exit(main())
