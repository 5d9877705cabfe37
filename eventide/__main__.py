"""Run one named job: ``python -m eventide JOB ROOT [--show N] [--out PATH]``.

ROOT is the folder holding the input tables.  Without ``--out`` the first rows
are shown; with it the result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from eventide.catalog import JOBS
    from eventide.session import build_session

    ap = argparse.ArgumentParser(prog="python -m eventide", description="Run one named job.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("root", help="folder holding the input tables")
    ap.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    ap.add_argument("--out", help="write the result to this folder as Parquet")
    ap.add_argument("--master", help="Spark master, for example local[8]")
    args = ap.parse_args(argv)
    spark = build_session("eventide-" + args.job, args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
