"""Run one job over a folder of tables from the command line.

    python -m ledgerloom --list
    python -m ledgerloom cost_report /data/billing --show 20
    python -m ledgerloom cost_report_backfill /data/billing --output /data/reports/backfill

With ``--output`` the result is written as Parquet (replacing what is
there); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import runners
from .session import build_session


def available_jobs() -> dict:
    """Entry points of ``runners``: public functions of (spark, folder)."""
    jobs = {}
    for name, fn in vars(runners).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != runners.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
