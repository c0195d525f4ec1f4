"""Run one job from the command line.

    python -m payscope JOB DATA_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH. ``python -m payscope --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from payscope.plans import activity, alerts, analytics, cohorts, exchange, exposure, features, graphs, ingest, reports, rings
from payscope.session import build_session

MODULES = [features, reports, analytics, cohorts, graphs, ingest, exposure, exchange, alerts, rings, activity]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payscope", description="Run a payscope job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
