"""Run one job over a tables folder: ``python -m rankwatch <job> <tables_dir> [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
``python -m rankwatch --list`` prints the job names.

With ``--warehouse PATH`` the jobs ``daily_load``, ``replay_archive`` and ``catch_up_warehouse``
work on a lasting warehouse. ``--from`` and ``--to`` choose the days of the first two; a replay
reads the warehouse's own archive and needs no tables folder. ``catch_up_warehouse`` loads all
days that the warehouse lacks, or exactly those named with ``--dates``.
"""

from __future__ import annotations

import argparse
from datetime import date

from rankwatch.jobs import all_jobs
from rankwatch.plans.loads import load_days, replay_days
from rankwatch.plans.upkeep import catch_up_days
from rankwatch.session import build_session

LASTING = ("daily_load", "replay_archive", "catch_up_warehouse")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rankwatch")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--warehouse")
    parser.add_argument("--from", dest="first_day", metavar="YYYY-MM-DD")
    parser.add_argument("--to", dest="last_day", metavar="YYYY-MM-DD")
    parser.add_argument("--dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.warehouse and args.job not in LASTING:
        parser.error(f"--warehouse goes with {', '.join(LASTING)}")
    if args.dates and not (args.warehouse and args.job == "catch_up_warehouse"):
        parser.error("--dates goes with catch_up_warehouse and --warehouse")
    if (args.first_day or args.last_day) and not args.warehouse:
        parser.error("--from and --to need --warehouse")
    if not args.tables_dir and not (args.warehouse and args.job == "replay_archive"):
        parser.error("name the tables folder")
    spark = build_session(args.master)
    if not args.warehouse:
        df = jobs[args.job](spark, args.tables_dir)
    elif args.job == "daily_load":
        df = load_days(spark, args.tables_dir, args.warehouse, args.first_day, args.last_day).facts
    elif args.job == "catch_up_warehouse":
        df = catch_up_days(spark, args.tables_dir, args.warehouse, args.dates).facts
    else:
        df = replay_days(spark, args.warehouse, args.first_day, args.last_day).facts
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
