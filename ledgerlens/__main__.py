"""Run one job from the command line.

    python -m ledgerlens list
    python -m ledgerlens <job> <data_dir> [--out PATH] [--format parquet|csv|show]

``--out`` writes the result (Parquet by default, or CSV in the reports'
dialect); without it the first rows are printed.  The output path must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import jobs
from ledgerlens.session import build_session
from ledgerlens.sources.export import write_report_csv


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out and args.format == "csv":
        print(f"{write_report_csv(result, args.out)} rows written to {args.out}")
    elif args.out and args.format == "parquet":
        result.write.mode("errorifexists").parquet(args.out)
        print(f"written to {args.out}")
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
