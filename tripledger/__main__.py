"""Command line: run one job over a table folder and write or show its result.

    python -m tripledger financial_summary /data/travel --start 2025-01-01 --end 2025-03-31 --show
    python -m tripledger list_invoices /data/travel --search bali --out /data/exports/bali
    python -m tripledger run_billing /data/travel --as-of 2025-12-31 --now "2025-12-31 12:00:00"

Result tables are written as Parquet to --out (which must not exist yet); --show prints the
first rows instead. Jobs that write their own snapshots (run_*) print the paths they wrote.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tripledger.plans import accounts, billing, bundles, changes, checks, dashboard, listings, reports
from tripledger.session import local_session

JOBS = {}
for module in (reports, dashboard, listings, billing, changes, checks, bundles, accounts):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == module.__name__ and params[:2] == ["spark", "base"] and not name.startswith("_"):
            JOBS[name] = fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripledger", description="Run a booking and billing job over a table folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base", help="folder holding <table>.parquet for each table")
    for option in ("start", "end", "as-of", "now", "search", "status", "from-date", "to-date", "kind"):
        parser.add_argument(f"--{option}")
    parser.add_argument("--actor-id", type=int)
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first rows")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    args = parser.parse_args(argv)

    spark = local_session(cores=args.local) if args.local else None
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    fn = JOBS[args.job]
    accepted = inspect.signature(fn).parameters
    given = {k.replace("-", "_"): v for k, v in vars(args).items() if v is not None}
    kwargs = {k: v for k, v in given.items() if k in accepted and k not in ("spark", "base")}
    if any(p.kind is p.VAR_KEYWORD for p in accepted.values()):
        kwargs.update({k: given[k] for k in ("search", "status", "from_date", "to_date") if k in given})
    result = fn(spark, args.base, **kwargs)
    if isinstance(result, dict):
        print(json.dumps(result, indent=2))
    elif args.out:
        result.write.parquet(args.out)
        print(args.out)
    else:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
