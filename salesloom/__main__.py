"""Run one job from the command line.

    python -m salesloom <job> <data_dir> [--out FOLDER] [--master local[8]]

``<job>`` is a function name in :mod:`salesloom.jobs` (for example
``staging_customers`` or ``landing_ingest``). Without ``--out`` the first rows
are shown; with it the result is written there as Parquet.
"""

from __future__ import annotations

import argparse

from salesloom import jobs
from salesloom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="salesloom")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    fn = getattr(jobs, args.job, None) or getattr(jobs, f"{args.job}_job", None)
    if fn is None:
        raise SystemExit(f"unknown job {args.job}")
    spark = build_session(master=args.master)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
