"""Loading rules on dirty lines, and the reports' answers on them.

The extract below mixes headers (one with a byte-order mark, one in other case), a
header-like line with unknown names (kept as data), padding, quotes, signed and
zero-padded years, invalid numbers, a quoted separator, a short line, a blank line
and a duplicate.
"""

from __future__ import annotations

import gzip
import math

import pytest

from line_helpers import rows_of, write_lines
from tradelens.plans import reports
from tradelens.plans.batch import header_leak_audit
from tradelens.plans.text_jobs import text_transactions
from tradelens.sources.records import load_transactions

BOM = "\ufeff"

EDGE_LINES = [
    BOM + "country_or_area;year;comm_code;commodity;flow;usd;kg;unit;qty;category",
    "Brazil;2016;0901;Coffee;Export;100;1;kg;4;drinks",
    ' "BRAZIL" ;+2016;0901;Coffee;\texport;" 2e2 ";1;kg;6;drinks',
    "Brazil;02016;1801;Cocoa;Re-Export;-30;1;kg;;sweets",
    "Brazil;2016;1801;Cocoa;Import;n/a;1;kg;0;sweets",
    "Brazil;2016.0;1701;Sugar;Export;999;1;kg;9;sweets",
    "Brazil;2015;1701;Sugar;;0.125;1;kg;1,5;",
    ";2015;2603;Ore;Import;7;1;kg;7;ores",
    'Chile;2015;2603;"Ore; raw";Export;8;1;kg;8;ores',
    "Chile;2015;2603",
    " \t",
    '"COUNTRY";Year;Commodity Code;Commodity;FLOW;;;;;Category',
    BOM + "Chile;2015;2603;Ore;Export;8;1;kg;2.5d;ores",
    "Brazil;2014;0901;Coffee;Export;inf;1;kg;nan;drinks",
    "Brazil;2016;0901;Coffee;Export;100;1;kg;4;drinks",
    "nation;year;code;commodity;flow;price;weight;unit;amount;category",
]


@pytest.fixture(scope="module")
def edge_path(tmp_path_factory):
    return write_lines(tmp_path_factory.mktemp("edge"), "edge.csv", EDGE_LINES)


@pytest.fixture(scope="module")
def rows(spark, edge_path):
    return text_transactions(spark, edge_path).cache()


def test_rows_loaded(rows):
    assert rows.count() == 11


def test_country_count_ignores_case(rows):
    assert rows_of(reports.country_transaction_count(rows)) == [("Brazil", 8)]


def test_by_year_reads_signs_and_zeros(rows):
    assert rows_of(reports.transactions_by_year(rows)) == [(2014, 1), (2015, 3), (2016, 5)]


def test_by_category_keeps_leaked_header_word(rows):
    assert rows_of(reports.transactions_by_category(rows)) == [
        ("category", 1),
        ("drinks", 4),
        ("ores", 2),
        ("sweets", 3),
    ]


def test_by_flow_is_case_sensitive(rows):
    assert rows_of(reports.transactions_by_flow(rows)) == [
        ("Export", 5),
        ("Import", 2),
        ("Re-Export", 1),
        ("export", 1),
        ("flow", 1),
    ]


def test_price_range_takes_negatives(rows):
    assert rows_of(reports.price_range(rows)) == [("Brazil_2016", -30.0, 200.0)]


def test_amount_range_groups_country_exactly(rows):
    assert rows_of(reports.amount_range_by_year_country(rows)) == [
        (2015, "Chile", 2.5, 2.5),
        (2016, "BRAZIL", 6.0, 6.0),
        (2016, "Brazil", 0.0, 4.0),
    ]


def test_header_leak_audit(rows):
    assert rows_of(header_leak_audit(rows)) == [("category", 1), ("flow", 1)]


def test_empty_and_header_only_inputs_give_no_rows(spark, tmp_path):
    empty = write_lines(tmp_path, "empty.csv", [""])
    header_only = write_lines(tmp_path, "header.csv", [EDGE_LINES[0], EDGE_LINES[11]])
    for path in (empty, header_only):
        rows = text_transactions(spark, path)
        for report in reports.REPORTS:
            assert reports.run_report(rows, report).count() == 0, report.name


def test_absent_country_gives_no_rows(rows):
    assert reports.country_transaction_count(rows, "Atlantis").count() == 0
    assert reports.avg_price_by_year(rows, "Atlantis").count() == 0
    assert reports.price_range(rows, "Atlantis").count() == 0
    assert reports.avg_flow_price_by_year(rows, "Atlantis").count() == 0


def _all_reports(rows) -> dict[str, list]:
    together = reports.run_reports_single_pass(rows)
    return {name: rows_of(df) for name, df in together.items()}


def test_crlf_gzip_and_folders_read_the_same(spark, tmp_path, rows):
    expected = _all_reports(rows)
    crlf = write_lines(tmp_path, "crlf.csv", EDGE_LINES, newline="\r\n")
    zipped = tmp_path / "edge.csv.gz"
    zipped.write_bytes(gzip.compress(("\n".join(EDGE_LINES) + "\n").encode("utf-8")))
    folder = tmp_path / "split"
    (folder / "nested").mkdir(parents=True)
    write_lines(folder, "a.csv", EDGE_LINES[:8])
    write_lines(folder / "nested", "b.csv", EDGE_LINES[8:])
    for path in (crlf, str(zipped), str(folder)):
        assert _all_reports(text_transactions(spark, path)) == expected, path


def test_nan_price_sticks_in_max_and_mean(spark, tmp_path):
    lines = [f"Brazil;2016;1;x;Export;{p};1;kg;1;c" for p in ("1", "NaN", "3")]
    rows = text_transactions(spark, write_lines(tmp_path, "nan.csv", lines))
    (label, lo, hi), = rows_of(reports.price_range(rows))
    assert (label, lo) == ("Brazil_2016", 1.0) and math.isnan(hi)
    ((year, mean),) = rows_of(reports.avg_price_by_year(rows))
    assert year == 2016 and math.isnan(mean)


def test_dotted_capital_i_matches(spark, tmp_path):
    lines = ["BRAZİL;2016;1;x;Export;5;1;kg;1;c", "brazıl;2016;1;x;Export;7;1;kg;1;c"]
    rows = text_transactions(spark, write_lines(tmp_path, "turkish.csv", lines))
    assert rows_of(reports.country_transaction_count(rows)) == [("Brazil", 2)]


def test_invalid_utf8_becomes_replacement_character(spark, tmp_path):
    path = tmp_path / "bytes.csv"
    # A made-up line whose country holds a byte that is not valid UTF-8.
    path.write_bytes(b"Bra\xffzil;2016;1;x;Export;5;1;kg;1;c\n")
    rows = text_transactions(spark, str(path))
    assert [r.country for r in rows.collect()] == ["Bra�zil"]


def test_other_separators_are_taken_literally(spark):
    lines = spark.createDataFrame([("Brazil|2016|1|x|Export|5|1|kg|1|c",), ("a;b",)], "value string")
    rows = load_transactions(lines, sep="|")
    assert [(r.country, r.year, r.price) for r in rows.collect()] == [("Brazil", 2016, 5.0)]
