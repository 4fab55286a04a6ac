"""Published and incrementally fed tables: whole replacement, pruning, no loss, no repeats."""

from __future__ import annotations

from datetime import datetime

from line_helpers import rows_of
from tradelens.sinks import files
from tradelens.sources import tables
from tradelens.sources.records import load_transactions

LINE_SCHEMA = "file_name string, line_no bigint, extracted_at timestamp, value string"
STAMP = datetime(2017, 3, 1)


def _file(name: str, lines: list[str]) -> list[tuple]:
    return [(name, i + 1, STAMP, v) for i, v in enumerate(lines)]


FILE_A = _file("a.csv", ["country;year;comm_code;commodity;flow;p;w;u;a;category", "Chile;2015;1;x;Export;5;1;kg;1;c"])
FILE_B = _file("b.csv", ["Peru;2016;1;x;Import;7;1;kg;2;c", "bad line", "Peru;2016;1;x;Import;7;1;kg;2;c"])
FILE_C = _file("c.csv", ["Chile;+2016;1;x;Export;n/a;1;kg;3;c", "Chile;unknown;1;x;Export;1;1;kg;3;c"])


def _lines(spark, *files_):
    return spark.createDataFrame([row for f in files_ for row in f], LINE_SCHEMA)


def _expected(spark, *files_):
    return rows_of(load_transactions(_lines(spark, *files_), keep=("file_name", "line_no")))


def test_publish_keeps_null_years_prunes_and_replaces(spark, tmp_path):
    root = str(tmp_path / "published")
    first = load_transactions(_lines(spark, FILE_A, FILE_B, FILE_C))
    tables.publish_by_year(first, root)
    assert rows_of(tables.read_published(spark, root)) == rows_of(first)
    assert rows_of(tables.read_published(spark, root, year=2016)) == rows_of(first.where("year = 2016"))
    assert tables.read_published(spark, root).where("year IS NULL").count() == 1
    second = load_transactions(_lines(spark, FILE_A))
    tables.publish_by_year(second, root)
    assert rows_of(tables.read_published(spark, root)) == rows_of(second)


def test_incremental_ingest_takes_each_file_once(spark, tmp_path):
    root = str(tmp_path / "ingested")
    assert tables.ingest_new_files(_lines(spark, FILE_A), root) == 1
    assert tables.ingest_new_files(_lines(spark, FILE_A), root) == 0
    assert tables.ingest_new_files(_lines(spark, FILE_A, FILE_B), root) == 1
    assert rows_of(tables.read_ingested(spark, root)) == _expected(spark, FILE_A, FILE_B)
    assert tables.ingest_new_files(_lines(spark, FILE_C, FILE_B, FILE_A), root) == 1
    assert rows_of(tables.read_ingested(spark, root)) == _expected(spark, FILE_A, FILE_B, FILE_C)


def test_incremental_ingest_retakes_a_stopped_run(spark, tmp_path):
    root = str(tmp_path / "ingested")
    tables.ingest_new_files(_lines(spark, FILE_A), root)
    # A run that wrote its manifest and rows but stopped before its commit marker.
    stopped = "99990101T000000000000-stopped0"
    _lines(spark, FILE_B).select("file_name").distinct().write.parquet(f"{root}/files/run={stopped}")
    load_transactions(_lines(spark, FILE_B), keep=("file_name", "line_no")).write.parquet(f"{root}/data/run={stopped}")
    assert rows_of(tables.read_ingested(spark, root)) == _expected(spark, FILE_A)
    assert tables.ingest_new_files(_lines(spark, FILE_A, FILE_B), root) == 1
    assert rows_of(tables.read_ingested(spark, root)) == _expected(spark, FILE_A, FILE_B)


def test_empty_run_leaves_no_folder(spark, tmp_path):
    root = str(tmp_path / "ingested")
    tables.ingest_new_files(_lines(spark, FILE_A), root)
    before = files.list_names(spark, f"{root}/files")
    tables.ingest_new_files(_lines(spark, FILE_A), root)
    assert files.list_names(spark, f"{root}/files") == before
