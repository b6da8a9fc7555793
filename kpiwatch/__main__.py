"""Run one job from the command line.

    python -m kpiwatch <job> <folder of extracts> [--output PATH] [--show N] [--master URL]

Without --output the first rows are printed; with it the result is written
as Parquet to PATH (which must not exist yet).  ``python -m kpiwatch list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kpiwatch.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kpiwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    from kpiwatch.session import build_session

    spark = build_session(args.master, app_name=f"kpiwatch-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
