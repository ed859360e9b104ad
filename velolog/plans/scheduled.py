"""Command-line entry points for scheduled runs.

    python -m velolog.plans.scheduled daily-report --data DIR --warehouse DIR

runs the daily ride report at the current UTC time and writes it to the
warehouse's report table. The scheduler calls it each working day (for
example ``0 6 * * 1-5``); on a Saturday or Sunday it does nothing unless
``--any-day`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from velolog.plans.loads import daily_report_into


def daily_report_main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velolog daily-report")
    parser.add_argument("--data", required=True, help="folder of the ride and rider tables")
    parser.add_argument("--warehouse", required=True, help="folder of the report table")
    parser.add_argument("--any-day", action="store_true", help="also run on a weekend")
    args = parser.parse_args(argv)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if now.weekday() >= 5 and not args.any_day:
        return 0
    spark = SparkSession.builder.appName("velolog-daily-report").getOrCreate()
    daily_report_into(spark, args.data, args.warehouse, now).count()
    return 0


COMMANDS = {"daily-report": daily_report_main}


def main(argv: list[str] | None = None) -> int:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in COMMANDS:
        print(f"usage: python -m velolog.plans.scheduled {{{','.join(COMMANDS)}}} ...")
        return 2
    return COMMANDS[argv[0]](argv[1:])


if __name__ == "__main__":
    raise SystemExit(main())
