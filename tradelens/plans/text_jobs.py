"""Report jobs over delivered text extracts.

These are the batch entry points of the library. Each reads every text file under an
input path (a file, a folder searched recursively, or a glob; plain or gzip; LF, CRLF
or CR line ends), parses the lines into typed transactions and writes reports as
headerless tab-separated text in key order.

* :func:`write_text_report` writes one report into a new folder and refuses a folder
  that already exists, so an earlier result is never silently replaced.
* :func:`run_all_from_text` writes all eight reports, one named file each, from a
  single read of the input, replaces only those files on a rerun, and then runs the
  header leak audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.batch import run_all_reports
from tradelens.plans.reports import REPORTS_BY_NAME, ReportParams, run_report
from tradelens.sinks import files
from tradelens.sinks.text import write_report
from tradelens.sources.lines import scan_lines
from tradelens.sources.records import load_transactions

# Where the full batch looks for its input and puts its files when none are given.
DEFAULT_INPUT = "input/transactions.csv"
DEFAULT_RESULTS = "results"


def text_transactions(spark: SparkSession, input_path: str) -> DataFrame:
    """Typed transactions parsed from every text file under ``input_path``."""
    return load_transactions(scan_lines(spark, input_path))


def write_text_report(
    spark: SparkSession,
    report: str,
    input_path: str,
    out: str,
    params: ReportParams | None = None,
) -> DataFrame:
    """Write one report over the text files at ``input_path`` into the new folder ``out``.

    The folder is checked before any data is read: an existing one raises
    ``FileExistsError`` and is left untouched. Returns the typed report (lazy).
    """
    if report not in REPORTS_BY_NAME:
        raise ValueError(f"unknown report {report!r}; known: {', '.join(REPORTS_BY_NAME)}")
    if files.path_exists(spark, out):
        raise FileExistsError(f"output folder exists: {out}")
    if not files.matches_any(spark, input_path):
        raise FileNotFoundError(f"input not found: {input_path}")
    declared = REPORTS_BY_NAME[report]
    result = run_report(text_transactions(spark, input_path), declared, params)
    write_report(result, declared.key_names(), out)
    return result


def run_all_from_text(
    spark: SparkSession,
    input_path: str = DEFAULT_INPUT,
    out: str = DEFAULT_RESULTS,
    params: ReportParams | None = None,
) -> DataFrame:
    """All eight reports over the text files at ``input_path``, one file each in ``out``.

    Fails before any work when the input is missing. Returns the formatted
    ``(report, value)`` lines.
    """
    if not files.matches_any(spark, input_path):
        raise FileNotFoundError(f"input not found: {input_path}")
    return run_all_reports(text_transactions(spark, input_path), out=out, params=params)
