"""Every job with a SQL statement of its result, checked against DuckDB.

DuckDB runs the statement over the same Parquet tables, so the loading rules, the
filters and the aggregates are each stated twice, by two engines. The tables include
a small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pytest

from tradelens.plans import (
    batch,
    fields_table,
    figures,
    harmonise,
    quality,
    raw_feed,
    requests,
    specialisation,
    typed_table,
    unit_values,
)
from tradelens.plans.publish import (
    publish_feed,
    publish_transactions_by_year,
    published_price_range,
    published_transactions_by_year,
)
from tradelens.sinks.files import scratch_folder
from tradelens.sources import revisions
from tradelens.sources import tables as stored_tables


def _from_published(job):
    """``job`` over a table that is published from the feed first."""

    def run(spark, data_dir):
        root = scratch_folder(spark, "published")
        publish_feed(spark, data_dir, root)
        return job(spark, root)

    return run


TABLES = ("trade_lines", "trade_fields", "trade_rows", "report_requests")

JOBS = {
    "scan_lines": (raw_feed.scan_lines, raw_feed.SCAN_LINES_SQL),
    "split_records": (raw_feed.split_feed_records, raw_feed.SPLIT_RECORDS_SQL),
    "clean_fields": (fields_table.clean_fields, fields_table.CLEAN_FIELDS_SQL),
    "drop_header_rows": (fields_table.drop_header_rows, fields_table.DROP_HEADER_ROWS_SQL),
    "load_transactions": (raw_feed.load_feed_transactions, raw_feed.LOAD_TRANSACTIONS_SQL_VIEW),
    "load_transactions_from_fields": (
        fields_table.load_transactions_from_fields,
        fields_table.LOAD_TRANSACTIONS_FROM_FIELDS_SQL,
    ),
    "where_equals_ignore_case": (typed_table.where_equals_ignore_case, typed_table.WHERE_EQUALS_IGNORE_CASE_SQL),
    "where_year": (fields_table.where_year, fields_table.WHERE_YEAR_SQL),
    "require_non_empty": (typed_table.require_non_empty, typed_table.REQUIRE_NON_EMPTY_SQL),
    "require_int": (fields_table.require_int, fields_table.REQUIRE_INT_SQL),
    "require_double": (fields_table.require_double, fields_table.REQUIRE_DOUBLE_SQL),
    "count_by": (typed_table.count_by, typed_table.COUNT_BY_SQL),
    "mean_by": (typed_table.mean_by, typed_table.MEAN_BY_SQL),
    "min_max_by": (typed_table.min_max_by, typed_table.MIN_MAX_BY_SQL),
    "group_by_composite": (typed_table.group_by_composite, typed_table.GROUP_BY_COMPOSITE_SQL),
    "labelled_total": (typed_table.labelled_total, typed_table.LABELLED_TOTAL_SQL),
    "avg_price_by_year_cents": (typed_table.avg_price_by_year_cents, typed_table.AVG_PRICE_BY_YEAR_CENTS_SQL),
    "transactions_by_country_category": (
        typed_table.transactions_by_country_category,
        typed_table.TRANSACTIONS_BY_COUNTRY_CATEGORY_SQL,
    ),
    "country_transaction_count": (raw_feed.country_transaction_count, raw_feed.COUNTRY_TRANSACTION_COUNT_SQL),
    "transactions_by_year": (raw_feed.transactions_by_year, raw_feed.TRANSACTIONS_BY_YEAR_SQL),
    "transactions_by_category": (raw_feed.transactions_by_category, raw_feed.TRANSACTIONS_BY_CATEGORY_SQL),
    "transactions_by_flow": (raw_feed.transactions_by_flow, raw_feed.TRANSACTIONS_BY_FLOW_SQL),
    "avg_price_by_year": (raw_feed.avg_price_by_year, raw_feed.AVG_PRICE_BY_YEAR_SQL),
    "price_range": (raw_feed.price_range, raw_feed.PRICE_RANGE_SQL),
    "avg_flow_price_by_year": (raw_feed.avg_flow_price_by_year, raw_feed.AVG_FLOW_PRICE_BY_YEAR_SQL),
    "amount_range_by_year_country": (
        raw_feed.amount_range_by_year_country,
        raw_feed.AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL,
    ),
    "country_transaction_count_from_table": (
        typed_table.country_transaction_count,
        typed_table.COUNTRY_TRANSACTION_COUNT_FROM_TABLE_SQL,
    ),
    "transactions_by_year_from_table": (
        typed_table.transactions_by_year,
        typed_table.TRANSACTIONS_BY_YEAR_FROM_TABLE_SQL,
    ),
    "transactions_by_category_from_table": (
        typed_table.transactions_by_category,
        typed_table.TRANSACTIONS_BY_CATEGORY_FROM_TABLE_SQL,
    ),
    "transactions_by_flow_from_table": (
        typed_table.transactions_by_flow,
        typed_table.TRANSACTIONS_BY_FLOW_FROM_TABLE_SQL,
    ),
    "avg_price_by_year_from_table": (typed_table.avg_price_by_year, typed_table.AVG_PRICE_BY_YEAR_FROM_TABLE_SQL),
    "price_range_from_table": (typed_table.price_range, typed_table.PRICE_RANGE_FROM_TABLE_SQL),
    "avg_flow_price_by_year_from_table": (
        typed_table.avg_flow_price_by_year,
        typed_table.AVG_FLOW_PRICE_BY_YEAR_FROM_TABLE_SQL,
    ),
    "amount_range_by_year_country_from_table": (
        typed_table.amount_range_by_year_country,
        typed_table.AMOUNT_RANGE_BY_YEAR_COUNTRY_FROM_TABLE_SQL,
    ),
    "transactions_by_year_flow": (raw_feed.transactions_by_year_flow, raw_feed.TRANSACTIONS_BY_YEAR_FLOW_SQL),
    "avg_price_by_country_year": (raw_feed.avg_price_by_country_year, raw_feed.AVG_PRICE_BY_COUNTRY_YEAR_SQL),
    "avg_price_by_country_year_flow": (
        raw_feed.avg_price_by_country_year_flow,
        raw_feed.AVG_PRICE_BY_COUNTRY_YEAR_FLOW_SQL,
    ),
    "price_range_by_year_country": (
        raw_feed.price_range_by_year_country,
        raw_feed.PRICE_RANGE_BY_YEAR_COUNTRY_SQL,
    ),
    "reports_for_requests": (requests.reports_for_requests_job, requests.REPORTS_FOR_REQUESTS_SQL),
    "reports_for_requests_from_feed": (
        requests.reports_for_requests_from_feed_job,
        requests.REPORTS_FOR_REQUESTS_FROM_FEED_SQL,
    ),
    "run_all_reports": (batch.run_all_reports_job, batch.RUN_ALL_REPORTS_SQL),
    "run_all_reports_from_table": (batch.run_all_reports_from_table_job, batch.RUN_ALL_REPORTS_FROM_TABLE_SQL),
    "header_leak_audit": (batch.header_leak_audit_job, batch.HEADER_LEAK_AUDIT_SQL),
    "header_leak_audit_from_table": (batch.header_leak_audit_from_table_job, batch.HEADER_LEAK_AUDIT_FROM_TABLE_SQL),
    "order_report": (typed_table.order_report, typed_table.ORDER_REPORT_SQL),
    "format_report": (typed_table.format_report, typed_table.FORMAT_REPORT_SQL),
    "write_report": (batch.write_report_job, typed_table.WRITE_REPORT_SQL),
    "export_single_file": (batch.export_single_file_job, batch.EXPORT_SINGLE_FILE_SQL),
    "publish_transactions_by_year": (publish_transactions_by_year, stored_tables.PUBLISHED_ROWS_SQL),
    "published_price_range": (_from_published(published_price_range), raw_feed.PRICE_RANGE_SQL),
    "published_transactions_by_year": (_from_published(published_transactions_by_year), raw_feed.TRANSACTIONS_BY_YEAR_SQL),
    "row_validity_summary": (quality.row_validity_summary_job, quality.ROW_VALIDITY_SUMMARY_SQL),
    "quarantine_rejected_lines": (quality.quarantine_rejected_lines, quality.QUARANTINE_REJECTED_LINES_SQL),
    "duplicate_transactions": (quality.duplicate_transactions, quality.DUPLICATE_TRANSACTIONS_SQL),
    "line_outcomes_by_file": (quality.line_outcomes_by_file_job, quality.LINE_OUTCOMES_BY_FILE_SQL),
    "merge_revised_figures": (figures.merge_revised_figures, revisions.CURRENT_FIGURES_SQL),
    "figure_history": (figures.figure_history, revisions.FIGURE_HISTORY_SQL),
    "country_trade_profile": (figures.country_trade_profile, figures.COUNTRY_TRADE_PROFILE_SQL),
    "reconcile_reported_totals": (figures.reconcile_reported_totals, figures.RECONCILE_REPORTED_TOTALS_SQL),
    "world_trade_trend": (figures.world_trade_trend, figures.WORLD_TRADE_TREND_SQL),
    "trade_price_index": (figures.trade_price_index, figures.TRADE_PRICE_INDEX_SQL),
    "harmonise_trade_rows": (harmonise.harmonise_trade_rows, harmonise.HARMONISE_TRADE_ROWS_SQL),
    "comparative_advantage": (specialisation.comparative_advantage, specialisation.COMPARATIVE_ADVANTAGE_SQL),
    "export_opportunities": (specialisation.export_opportunities, specialisation.EXPORT_OPPORTUNITIES_SQL),
    "estimate_missing_weights": (unit_values.estimate_missing_weights, unit_values.ESTIMATE_MISSING_WEIGHTS_SQL),
    "unit_price_outliers": (unit_values.unit_price_outliers, unit_values.UNIT_PRICE_OUTLIERS_SQL),
}

# Report lines whose means may sit on a rounding boundary are compared to 0.01.
LINE_JOBS = {"run_all_reports", "run_all_reports_from_table", "export_single_file"}


def duck_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    rows = [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in cur.fetchall()]
    return [d[0] for d in cur.description], rows


def _coarse(v):
    """A sort key that puts equal and nearly equal values side by side."""
    if isinstance(v, float):
        return (1, "NaN") if math.isnan(v) else (1, f"{v:.6g}")
    return (0, str(v))


def _row_key(row: tuple) -> tuple:
    return tuple(_coarse(v) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y), 1.0)
    return x == y


def _lines_close(a: str, b: str) -> bool:
    fa, fb = a.split("\t"), b.split("\t")
    if len(fa) != len(fb):
        return False
    for x, y in zip(fa, fb):
        if x != y:
            try:
                if abs(float(x) - float(y)) > 0.0100001:
                    return False
            except ValueError:
                return False
    return True


def assert_same_rows(got: list[tuple], want: list[tuple], lines: bool) -> None:
    """Equal as multisets; doubles to a relative 1e-9, report lines to 0.01."""
    assert len(got) == len(want)
    for x, y in zip(sorted(got, key=_row_key), sorted(want, key=_row_key)):
        same = all(_close(p, q) for p, q in zip(x, y))
        if not same and lines:
            same = x[:-1] == y[:-1] and _lines_close(x[-1], y[-1])
        assert same, (x, y)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, odd_dir, name):
    data_dir = odd_dir
    job, sql = JOBS[name]
    df = job(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    columns, want = duck_result(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(got, want, lines=name in LINE_JOBS)
