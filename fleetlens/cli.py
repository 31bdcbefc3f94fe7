"""Command-line runner: ``python -m fleetlens.cli JOB BASE_DIR OUT_PATH [--as-of TIME]`` (with the package
on the path; under ``spark-submit``, ship it with ``--py-files``).

Runs one job of :mod:`fleetlens.plans` over a directory of tables and writes its result as Parquet (or
prints it with ``--show``). ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import (
    backups, capacity, health, jobs, logs, metrics, queries, reports, retention, sessions, size_trends, streams, waits,
)
from fleetlens.session import utc_session

MODULES = (waits, metrics, capacity, size_trends, backups, jobs, queries, sessions, logs, retention, health,
           reports, streams)


def available_jobs() -> dict:
    """Every plan function that returns a DataFrame from ``(spark, base_dir, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and runnable and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--show", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    job = registry[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    spark = utc_session(master=None)
    result = job(spark, args.base_dir, **kwargs)
    if args.show or not args.out_path:
        result.show(50, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
