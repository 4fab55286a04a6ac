"""The full report batch and its audit.

:func:`run_all_reports` produces the eight reports from one read of the input: the
reports' aggregation states are computed in a single scan and a single shuffle
(:func:`tradelens.plans.reports.report_states`), written as a small table, and
each report file is rendered from it. The states are bounded by the number of report
groups, never by the number of input rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import leaked_header_word
from tradelens.plans import raw_feed, reports, typed_table
from tradelens.plans.reports import REPORTS, Report, ReportParams
from tradelens.plans.tables import feed_transactions, table_transactions
from tradelens.sinks import files
from tradelens.sources.records import LOAD_TRANSACTIONS_SQL, duck_format
from tradelens.sinks.text import format_report, read_lines, read_numbered_lines, write_report

log = logging.getLogger(__name__)

# The columns a header can leak into, with the word that gives it away.
LEAK_COLUMNS = ("category", "flow")


def leak_counts(rows: DataFrame) -> DataFrame:
    """One row: per leak column, the rows whose value is that column's own header word."""
    return rows.agg(*[F.count_if(leaked_header_word(c, c)).alias(c) for c in LEAK_COLUMNS])


def audit_rows(counts: DataFrame) -> DataFrame:
    """The one-row counts of :func:`leak_counts` as ``(column, leaked_rows)`` rows."""
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("leaked_rows"))
                    for c in LEAK_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.column", "r.leaked_rows")


def header_leak_audit(rows: DataFrame) -> DataFrame:
    """Rows whose category or flow value is that column's own header word.

    A value counts when it is the word, ignoring ASCII case, or starts with it
    followed by white space. Always two rows, ``(column, leaked_rows)``; one pass.
    """
    return audit_rows(leak_counts(rows))


def warn_on_leaks(audit: DataFrame) -> DataFrame:
    """Log a warning for each column with leaked header words; never fails.

    The audit is two rows, so it is computed once and read on the driver; the rows
    are returned as a DataFrame so that callers do not compute the audit again.
    """
    rows = audit.collect()
    for row in rows:
        if row["leaked_rows"]:
            log.warning("header word '%s' found in %d rows of column %s", row["column"], row["leaked_rows"], row["column"])
    return audit.sparkSession.createDataFrame(rows, audit.schema)


def _leaks_from_states(states: DataFrame) -> DataFrame:
    """The header leak audit read off the category and flow report groups."""
    per_column = []
    for column, report in (("category", "transactions_by_category"), ("flow", "transactions_by_flow")):
        hit = (F.col("report") == report) & leaked_header_word("_k_text", column)
        per_column.append(F.sum(F.when(hit, F.col("transactions")).otherwise(0)).alias(column))
    return audit_rows(states.agg(*per_column))


def formatted_reports(rows: DataFrame, params: ReportParams | None = None, reports_: Sequence[Report] = REPORTS) -> DataFrame:
    """All reports as ``(report, value)`` lines, from one scan and one shuffle."""
    states = reports.report_states(rows, reports_, params)
    return reports.formatted_from_states(states, reports_, params)


def run_all_reports(
    rows: DataFrame,
    out: str | None = None,
    params: ReportParams | None = None,
    audit: bool = True,
) -> DataFrame:
    """Produce the eight reports from one read of ``rows``.

    Without ``out`` the formatted lines are returned lazily. With ``out`` the report
    states (one row per report group, however large the input) are first
    checkpointed; every report is then written from
    that table as one sorted text file in ``out`` (replacing that file only), in
    report order, stopping at the first failure; then the header leak audit runs and
    warns. The input is scanned once however many files are written, the lineage is
    cut at the small checkpoint, and nothing stays cached in the session.
    """
    params = params or ReportParams()
    states = reports.report_states(rows, REPORTS, params)
    if out is None:
        return reports.formatted_from_states(states, REPORTS, params)
    states = files.checkpointed(states)
    write_report_files(states, out, params)
    if audit:
        warn_on_leaks(_leaks_from_states(states))
    return reports.formatted_from_states(states, REPORTS, params)


def write_report_files(states: DataFrame, out: str, params: ReportParams | None = None) -> None:
    """Write every report as one sorted file ``out/<file name>`` with one job.

    The formatted lines of all reports go to a staging folder inside ``out``,
    partitioned by report, each report's lines in one task and in key order. The
    files are then moved over their targets in report order, stopping at the first
    failure; a report without rows gets an empty file. Only the staging folder made
    here is removed.
    """
    params = params or ReportParams()
    spark = states.sparkSession
    files.make_dirs(spark, out)
    staging = f"{out}/_staging-{uuid.uuid4().hex}"
    lines = states.select("report", "_k_int", "_k_text", reports.formatted_line(REPORTS, params).alias("value"))
    ordered = lines.repartition("report").sortWithinPartitions(
        "report", F.col("_k_int").asc_nulls_first(), F.col("_k_text").asc_nulls_first()
    )
    ordered.select("report", "value").write.partitionBy("report").text(staging)
    for report in REPORTS:
        folder = f"{staging}/report={report.name}"
        target = f"{out}/{report.file_name}"
        if files.path_exists(spark, folder):
            files.replace_file(spark, files.single_part_file(spark, folder), target)
        else:
            files.write_text_file(spark, target, "")
    files.remove_own_folder(spark, staging)


def run_all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight reports over the raw feed, formatted."""
    return run_all_reports(feed_transactions(spark, data_dir))


def run_all_reports_from_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight reports over the typed table, formatted."""
    return run_all_reports(table_transactions(spark, data_dir))


def header_leak_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header-leak audit of the raw feed, warning for leaked words."""
    return warn_on_leaks(header_leak_audit(feed_transactions(spark, data_dir)))


def header_leak_audit_from_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header-leak audit of the typed table, warning for leaked words."""
    return warn_on_leaks(header_leak_audit(table_transactions(spark, data_dir)))


def write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-year counts of the typed table to a new folder and read the
    lines back."""
    report = reports.transactions_by_year(table_transactions(spark, data_dir))
    folder = files.scratch_folder(spark, "transactions_by_year")
    write_report(report, ["year"], folder)
    return read_lines(spark, folder)


def export_single_file(rows: DataFrame, out: str, params: ReportParams | None = None) -> DataFrame:
    """Write each of the eight reports as one named, sorted file in ``out`` and return
    the lines read back as ``(file, line_no, value)``."""
    run_all_reports(rows, out=out, params=params, audit=False)
    return read_numbered_lines(rows.sparkSession, *(f"{out}/{report.file_name}" for report in REPORTS))


def export_single_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = files.scratch_folder(spark, "reports")
    return export_single_file(table_transactions(spark, data_dir), folder)


__all__ = [
    "format_report",
    "header_leak_audit",
    "run_all_reports",
    "export_single_file",
]


# DuckDB statements of the batch jobs; tests compare the Spark jobs with them.


def _duck_formatted(report_sql: dict[str, str]) -> str:
    parts = []
    for report in REPORTS:
        cells = [duck_format(k, "int" if k == "year" else "text") for k in report.key_names()]
        cells += [duck_format(v, "int" if v == "transactions" else "double") for v in report.value_names()]
        parts.append(
            f"SELECT '{report.name}' AS report, concat_ws(chr(9), {', '.join(cells)}) AS value FROM ({report_sql[report.name]})"
        )
    return "\nUNION ALL\n".join(parts)


def _duck_leaks(rows: str) -> str:
    def hit(c: str) -> str:
        return f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '(?i)^{c}($|[ \\t\\n\\x0B\\f\\r])'))::BIGINT"

    return (
        f"SELECT 'category' AS \"column\", {hit('category')} AS leaked_rows FROM {rows} "
        f"UNION ALL SELECT 'flow', {hit('flow')} FROM {rows}"
    )


_FEED_REPORT_SQL = {
    "country_transaction_count": raw_feed.COUNTRY_TRANSACTION_COUNT_SQL,
    "transactions_by_year": raw_feed.TRANSACTIONS_BY_YEAR_SQL,
    "transactions_by_category": raw_feed.TRANSACTIONS_BY_CATEGORY_SQL,
    "transactions_by_flow": raw_feed.TRANSACTIONS_BY_FLOW_SQL,
    "avg_price_by_year": raw_feed.AVG_PRICE_BY_YEAR_SQL,
    "price_range": raw_feed.PRICE_RANGE_SQL,
    "avg_flow_price_by_year": raw_feed.AVG_FLOW_PRICE_BY_YEAR_SQL,
    "amount_range_by_year_country": raw_feed.AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL,
}
_TABLE_REPORT_SQL = {
    "country_transaction_count": typed_table.COUNTRY_TRANSACTION_COUNT_FROM_TABLE_SQL,
    "transactions_by_year": typed_table.TRANSACTIONS_BY_YEAR_FROM_TABLE_SQL,
    "transactions_by_category": typed_table.TRANSACTIONS_BY_CATEGORY_FROM_TABLE_SQL,
    "transactions_by_flow": typed_table.TRANSACTIONS_BY_FLOW_FROM_TABLE_SQL,
    "avg_price_by_year": typed_table.AVG_PRICE_BY_YEAR_FROM_TABLE_SQL,
    "price_range": typed_table.PRICE_RANGE_FROM_TABLE_SQL,
    "avg_flow_price_by_year": typed_table.AVG_FLOW_PRICE_BY_YEAR_FROM_TABLE_SQL,
    "amount_range_by_year_country": typed_table.AMOUNT_RANGE_BY_YEAR_COUNTRY_FROM_TABLE_SQL,
}

RUN_ALL_REPORTS_SQL = _duck_formatted(_FEED_REPORT_SQL)
RUN_ALL_REPORTS_FROM_TABLE_SQL = _duck_formatted(_TABLE_REPORT_SQL)
HEADER_LEAK_AUDIT_SQL = _duck_leaks(f"({LOAD_TRANSACTIONS_SQL})")
HEADER_LEAK_AUDIT_FROM_TABLE_SQL = _duck_leaks("trade_rows")


def _duck_export() -> str:
    parts = []
    for report in REPORTS:
        order = ", ".join(report.key_names())
        parts.append(
            f"SELECT '{report.file_name}' AS file, row_number() OVER (ORDER BY {order})::BIGINT AS line_no, value "
            f"FROM (SELECT * , value FROM (SELECT *, 1 AS _one FROM ({_TABLE_REPORT_SQL[report.name]})) t, "
            f"LATERAL (SELECT concat_ws(chr(9), "
            + ", ".join(
                [duck_format(f"t.{k}", "int" if k == "year" else "text") for k in report.key_names()]
                + [duck_format(f"t.{v}", "int" if v == "transactions" else "double") for v in report.value_names()]
            )
            + ") AS value))"
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_SINGLE_FILE_SQL = _duck_export()
