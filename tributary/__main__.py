"""Run a batch job from the command line.

    python -m tributary list
    python -m tributary run JOB DATA_DIR OUT_DIR [--master local[8]]

``DATA_DIR`` holds the Parquet tables (``log_records.parquet`` and the
others); the job's result is written as Parquet to ``OUT_DIR``.
"""

from __future__ import annotations

import argparse
import sys

from tributary.plans.jobs import JOBS
from tributary.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None, help="Spark master; the cluster's when omitted")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master, app_name=f"tributary-{args.job}")
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
