"""The eight reports on a small clean extract with one short line and one bad price.

A header line and a three-field line are dropped; the bad price counts everywhere
except in the price reports.
"""

from __future__ import annotations

import pytest

from line_helpers import rows_of, write_lines
from tradelens.plans import reports
from tradelens.plans.text_jobs import text_transactions

# country, year, flow, price, amount, category; the other four fields are filler.
CLEAN = [
    ("Brazil", "2016", "Export", "5000", "50", "01_live_animals"),
    ("Brazil", "2016", "Import", "3000", "30", "02_meat"),
    ("Brazil", "2017", "Export", "4000", "40", "01_live_animals"),
    ("Brazil", "2018", "Export", "8000", "80", "03_dairy"),
    ("Argentina", "2016", "Export", "2000", "20", "01_live_animals"),
    ("Argentina", "2017", "Import", "1500", "15", "02_meat"),
    ("Germany", "2016", "Import", "10000", "100", "03_dairy"),
    ("Brazil", "2016", "Export", "15000", "150", "02_meat"),
]
BAD_PRICE = ("Brazil", "2016", "Export", "abc", "10", "01_live_animals")


def _line(country, year, flow, price, amount, category, code="0101"):
    return ";".join([country, year, code, "goods", flow, price, "1", "items", amount, category])


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parity")
    lines = ["Country;Year;Commodity code;Commodity;Flow;Price;Weight;Unit;Amount;Category"]
    lines += [_line(*r) for r in CLEAN]
    lines.append("only;three;fields")
    lines.append(_line(*BAD_PRICE))
    path = write_lines(folder, "sample.csv", lines)
    return text_transactions(spark, path).cache()


def test_rows_loaded(rows):
    assert rows.count() == 9


def test_country_count(rows):
    assert rows_of(reports.country_transaction_count(rows)) == [("Brazil", 6)]


def test_by_year(rows):
    assert rows_of(reports.transactions_by_year(rows)) == [(2016, 6), (2017, 2), (2018, 1)]


def test_by_category(rows):
    assert rows_of(reports.transactions_by_category(rows)) == [
        ("01_live_animals", 4),
        ("02_meat", 3),
        ("03_dairy", 2),
    ]


def test_by_flow(rows):
    assert rows_of(reports.transactions_by_flow(rows)) == [("Export", 6), ("Import", 3)]


def test_avg_price_by_year(rows):
    got = dict(rows_of(reports.avg_price_by_year(rows)))
    assert got.keys() == {2016, 2017, 2018}
    assert got[2016] == pytest.approx(7666.67, abs=0.01)
    assert got[2017] == pytest.approx(4000)
    assert got[2018] == pytest.approx(8000)


def test_price_range(rows):
    assert rows_of(reports.price_range(rows)) == [("Brazil_2016", 3000.0, 15000.0)]


def test_avg_export_price_by_year(rows):
    got = dict(rows_of(reports.avg_flow_price_by_year(rows)))
    assert got == pytest.approx({2016: 10000.0, 2017: 4000.0, 2018: 8000.0})


def test_amount_range(rows):
    assert rows_of(reports.amount_range_by_year_country(rows)) == [
        (2016, "Argentina", 20.0, 20.0),
        (2016, "Brazil", 10.0, 150.0),
        (2016, "Germany", 100.0, 100.0),
        (2017, "Argentina", 15.0, 15.0),
        (2017, "Brazil", 40.0, 40.0),
        (2018, "Brazil", 80.0, 80.0),
    ]


def test_single_pass_equals_separate_reports(rows):
    together = reports.run_reports_single_pass(rows)
    for report in reports.REPORTS:
        alone = reports.run_report(rows, report)
        assert rows_of(together[report.name]) == rows_of(alone.select(*report.columns())), report.name
