"""Command line: list the jobs, or run one over a tables folder.

    python -m fleetscope list
    python -m fleetscope run top_consumers --tables /data/fleet [--as-of 2026-11-08T00:00:00]
                                           [--out /data/out/top_consumers] [--show 20]
"""

from __future__ import annotations

import argparse
import sys

from fleetscope.plans.catalog import jobs
from fleetscope.session import build_session
from fleetscope.settings import AS_OF_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet dataset per table")
    run.add_argument("--as-of", help="analysis instant (ISO text, UTC; default: now)")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m fleetscope list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = catalog[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
