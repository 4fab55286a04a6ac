"""Command line: ``python -m tradelens <command> ...`` (or through ``spark-submit``).

Commands:

* ``report NAME INPUT OUTPUT``: one report over the text files at INPUT, written as
  headerless tab-separated text into the new folder OUTPUT (an existing folder is
  refused).
* ``run-all [INPUT] [--out FOLDER]``: all eight reports from one read of INPUT, one
  named file each in FOLDER, then the header leak audit.
* ``publish INPUT ROOT``: parse the text files at INPUT once into a typed table
  partitioned by year under ROOT, replacing an earlier publication as a whole.

``--country``, ``--year`` and ``--flow`` set the per-country report parameters.
The exit status is 0 on success, 1 when a job fails and 2 for a usage error.
"""

from __future__ import annotations

import argparse
import logging
import sys

from tradelens.plans.reports import DEFAULT_COUNTRY, DEFAULT_FLOW, DEFAULT_YEAR, REPORTS_BY_NAME, ReportParams
from tradelens.plans.text_jobs import DEFAULT_INPUT, DEFAULT_RESULTS

log = logging.getLogger("tradelens")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradelens", description="Trade transaction reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    def params(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument("--country", default=DEFAULT_COUNTRY)
        cmd.add_argument("--year", type=int, default=DEFAULT_YEAR)
        cmd.add_argument("--flow", default=DEFAULT_FLOW)

    one = sub.add_parser("report", help="write one report into a new folder")
    one.add_argument("name", choices=sorted(REPORTS_BY_NAME))
    one.add_argument("input")
    one.add_argument("output")
    params(one)

    every = sub.add_parser("run-all", help="write all eight reports from one read")
    every.add_argument("input", nargs="?", default=DEFAULT_INPUT)
    every.add_argument("--out", default=DEFAULT_RESULTS)
    params(every)

    pub = sub.add_parser("publish", help="publish a typed table partitioned by year")
    pub.add_argument("input")
    pub.add_argument("root")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    from pyspark.sql import SparkSession

    from tradelens.plans import text_jobs
    from tradelens.sources.tables import publish_by_year

    running = SparkSession.getActiveSession()
    spark = running or SparkSession.builder.appName(f"tradelens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            p = ReportParams(country=args.country, year=args.year, flow=args.flow)
            text_jobs.write_text_report(spark, args.name, args.input, args.output, p)
        elif args.command == "run-all":
            p = ReportParams(country=args.country, year=args.year, flow=args.flow)
            text_jobs.run_all_from_text(spark, args.input, args.out, p)
        else:
            if not text_jobs.files.matches_any(spark, args.input):
                raise FileNotFoundError(f"input not found: {args.input}")
            publish_by_year(text_jobs.text_transactions(spark, args.input), args.root)
    except Exception as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    finally:
        if running is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
