"""Run one job from the command line.

    python -m touchline <job> <tables_dir> [--out <path>] [--show N] [--master local[*]]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a new folder at ``<path>`` (an existing path is an error).
"""

from __future__ import annotations

import argparse
import inspect

from touchline import jobs
from touchline.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m touchline", description="Run a touchline job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
