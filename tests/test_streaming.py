"""Streaming jobs over landed line files: restarts neither lose nor repeat a line,
late files count, and final results equal the batch answers."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest

from line_helpers import rows_of
from tradelens.plans.batch import formatted_reports
from tradelens.plans.quality import rejected_lines
from tradelens.plans.reports import run_report
from tradelens.sources.records import load_transactions
from tradelens.streaming import feed

LINE_SCHEMA = "file_name string, line_no bigint, extracted_at timestamp, value string"


def _file(name: str, day: int, lines: list[str]) -> list[tuple]:
    return [(name, i + 1, datetime(2017, 5, day, 12), v) for i, v in enumerate(lines)]


WAVES = [
    _file("f1.csv", 10, ["country;year;comm_code;commodity;flow;p;w;u;a;category", "Brazil;2016;1;x;Export;10;1;kg;2;c1"]),
    _file("f2.csv", 11, ["BRAZIL;2016;1;x;export;30;1;kg;4;c2", "", "Chile;2015;1;x;Import;n/a;1;kg;1;c1"]),
    # Extracted before the files that landed earlier: a late file.
    _file("f0.csv", 2, ["Brazil;2015;1;x;Export;5;1;kg;9;c1", "short;line", "Brazil;2016;1;x;Export;NaN;1;kg;1;c2"]),
]


@pytest.fixture()
def landing(tmp_path):
    return tmp_path


def same_rows(a, b) -> bool:
    """Equal as multisets, with NaN equal to NaN."""
    return sorted(map(repr, rows_of(a))) == sorted(map(repr, rows_of(b)))


def _run_waves(spark, work, start):
    """Land each wave as new files and run the job to the end of what has landed."""
    landing = str(work / "landing")
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed.run_to_end(start(feed.stream_lines(spark, landing, max_files_per_trigger=1)))
    return spark.createDataFrame([row for wave in WAVES for row in wave], LINE_SCHEMA)


def test_ingest_is_exactly_once_across_restarts(spark, landing):
    table, chk = str(landing / "table"), str(landing / "chk")
    all_lines = _run_waves(spark, landing, lambda lines: feed.ingest_lines(lines, table, chk))
    got = spark.read.parquet(table)
    want = load_transactions(all_lines, keep=("file_name", "line_no"))
    assert same_rows(got.select(*want.columns), want)


def test_report_stream_equals_batch_report(spark, landing):
    out, chk = str(landing / "out"), str(landing / "chk")
    all_lines = _run_waves(spark, landing, lambda lines: feed.report_stream(lines, "avg_price_by_year", out, chk))
    got = feed.read_snapshot(spark, out)
    want = run_report(load_transactions(all_lines), "avg_price_by_year")
    assert got.count() == 2 and same_rows(got, want)


def test_late_files_count_toward_their_extract_day(spark, landing):
    out, chk = str(landing / "out"), str(landing / "chk")
    _run_waves(spark, landing, lambda lines: feed.extract_day_stream(lines, out, chk))
    got = {str(r.extract_day): r.transactions for r in feed.read_snapshot(spark, out).collect()}
    assert got == {"2017-05-02": 2, "2017-05-10": 1, "2017-05-11": 2}


def test_a_file_much_older_than_those_taken_still_counts(spark, landing):
    folder, out, chk = landing / "landing", str(landing / "out"), str(landing / "chk")
    for age_days, wave in zip((0, 40), WAVES):
        before = set(folder.glob("*.parquet")) if folder.exists() else set()
        spark.createDataFrame(wave, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        for path in set(folder.glob("*.parquet")) - before:
            landed = time.time() - age_days * 86400
            os.utime(path, (landed, landed))
        feed.run_to_end(feed.report_stream(feed.stream_lines(spark, str(folder)), "transactions_by_year", out, chk))
    assert rows_of(feed.read_snapshot(spark, out)) == [(2015, 1), (2016, 2)]


def test_quarantine_stream_equals_batch(spark, landing):
    accepted, quarantine, chk = (str(landing / n) for n in ("accepted", "quarantine", "chk"))
    all_lines = _run_waves(spark, landing, lambda lines: feed.quarantine_lines(lines, accepted, quarantine, chk))
    schema = "file_name string, line_no bigint, value string, reason string"
    assert rows_of(feed.read_batches(spark, quarantine, schema)) == rows_of(rejected_lines(all_lines))


def test_all_reports_stream_equals_batch(spark, landing):
    out, chk = str(landing / "out"), str(landing / "chk")
    all_lines = _run_waves(spark, landing, lambda lines: feed.all_reports_stream(lines, out, chk))
    got = rows_of(feed.read_all_reports(spark, out))
    assert got == rows_of(formatted_reports(load_transactions(all_lines)))
    assert (landing / "out" / "q1_brazil_transactions.txt").read_text() == "Brazil\t4\n"


def test_leak_audit_stream_counts_leaked_header_words(spark, landing):
    out, chk = str(landing / "out"), str(landing / "chk")
    # One made-up header-like line whose field names are unknown, so it loads as data.
    extra = [("f9.csv", 1, datetime(2017, 5, 12, 12), "nation;year;code;commodity;flow;p;w;u;a;category")]
    WAVES.append(extra)
    try:
        _run_waves(spark, landing, lambda lines: feed.leak_audit_stream(lines, out, chk))
    finally:
        WAVES.pop()
    got = {r.column: r.leaked_rows for r in feed.read_snapshot(spark, out).collect()}
    assert got == {"category": 1, "flow": 1}


def test_a_batch_written_twice_is_read_once(spark, landing):
    accepted, quarantine = str(landing / "accepted"), str(landing / "quarantine")
    lines = spark.createDataFrame([row for wave in WAVES for row in wave], LINE_SCHEMA)
    write = feed.quarantine_writer(accepted, quarantine)
    write(lines, 0)
    write(lines, 0)
    schema = "file_name string, line_no bigint, value string, reason string"
    assert rows_of(feed.read_batches(spark, quarantine, schema)) == rows_of(rejected_lines(lines))
    typed = feed.read_batches(spark, accepted, "file_name string, line_no bigint, country string")
    assert typed.count() == load_transactions(lines).count()
