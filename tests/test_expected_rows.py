"""Filters, aggregates and feed jobs on a few rows, with the results written out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from line_helpers import rows_of
from tradelens.operators import aggregates, filters
from tradelens.plans import fields_table, quality, raw_feed, typed_table
from tradelens.sources.records import line_status
from tradelens.sources.tables import publish_by_year, read_published

NAN = float("nan")
ROW = "country string, year int, category string, flow string, price double, amount double"
ROWS = [
    ("Brazil", 2016, "fruit", "Export", 10.0, 1.0),
    ("Brazil", 2016, "fruit", "Export", 10.0, 1.0),
    ("BRAZIL", 2016, "ores", "export", 2.005, None),
    ("Chile", None, "ores", "Import", 7.0, 4.0),
    ("Chile", 2015, "", "", None, NAN),
    (None, 2015, None, None, -3.0, 2.0),
    ("", 2015, "ores", "Import", NAN, 5.0),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, ROW)


@pytest.mark.parametrize(
    ("stored", "asked"),
    [("ΟΔΟΣ", "οδοσ"), ("οδος", "ΟΔΟΣ"), ("RUSSIA", "Ruſſia"), ("µ", "Μ"), ("BRAZİL", "brazıl"), ("Åland", "åLAND")],
)
def test_case_is_ignored_character_by_character(spark, stored, asked):
    df = spark.createDataFrame([(stored,), (stored + " ",), ("ss",), (None,)], "country string")
    assert rows_of(filters.where_equals_ignore_case(df, country=asked)) == [(stored,)]
    back = spark.createDataFrame([(asked,)], "country string")
    assert filters.where_equals_ignore_case(back, country=stored).count() == 1


def test_filters_on_raw_text(spark):
    raw = [("+2016", "1.5e3"), (' "02016" ', "n/a"), ("2016.0", "NaN"), (None, ""), ("", "-0"), ("2015", "1,5")]
    df = spark.createDataFrame(raw, "year string, price string")
    assert rows_of(filters.where_year(df, 2016), "year") == [(' "02016" ',), ("+2016",)]
    assert rows_of(filters.require_int(df), "year") == [(2015,), (2016,), (2016,)]
    prices = [r.price for r in filters.require_double(df).collect()]
    assert sorted(p for p in prices if not math.isnan(p)) == [0.0, 1500.0] and len(prices) == 3
    assert filters.require_non_empty(df, "year").count() == 4


def test_grouped_aggregates(rows):
    assert rows_of(aggregates.count_by(rows, "year")) == [(None, 1), (2015, 3), (2016, 3)]
    assert rows_of(aggregates.mean_by(rows.where("NOT isnan(price)"), "year", "price")) == [
        (2015, -3.0), (2016, pytest.approx(22.005 / 3)),
    ]
    assert rows_of(aggregates.min_max_by(rows.where("country != ''"), "country", "price")) == [
        ("BRAZIL", 2.005, 2.005), ("Brazil", 10.0, 10.0), ("Chile", 7.0, 7.0),
    ]
    assert rows_of(aggregates.group_by_composite(rows).where("year = 2016")) == [
        (2016, "BRAZIL", 1, 2.005, 2.005, None, None), (2016, "Brazil", 2, 10.0, 10.0, 1.0, 1.0),
    ]
    total = F.count(F.lit(1)).alias("transactions")
    assert rows_of(aggregates.labelled_total(rows, "all", total)) == [("all", 7)]
    assert rows_of(aggregates.labelled_total(rows.where("false"), "all", total)) == []


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([0.01, 0.02], 0.02), ([-0.01, -0.02], -0.01), ([1.0, 2.0, 2.0], 1.67), ([1e35, 1.0], 5e34), ([1e40, 1e40], 1e40),
        ([1e307, 1.0], 5e306), ([1.7e308, 1.7e308, 1.7e308], 1.7e308), ([NAN, float("inf"), 3.0], 3.0),
    ],
)
def test_mean_in_whole_cents_for_every_finite_price(spark, prices, mean):
    df = spark.createDataFrame([(2016, p) for p in prices], "year int, price double")
    assert rows_of(aggregates.mean_by(df, "year", "price", scale=2)) == [(2016, pytest.approx(mean, rel=1e-12))]


HEADER = "﻿Country;year;comm_code;commodity;FLOW;p;w;u;a;category"
GOOD = "Chile;2016;01;fish;Export;5;1;kg;2;food"
LINES = ["", " \t", "﻿", "a;b", GOOD + ";", HEADER, GOOD, GOOD, ";" * 9, "Peru;x;01;fish;Import;NaN;1;kg;n/a;food"]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """A data folder with a small feed and typed table."""
    folder = str(tmp_path_factory.mktemp("feed"))
    lines = [("f.csv", i, line) for i, line in enumerate(LINES, 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(f"{folder}/trade_lines.parquet")
    fields = [line.split(";") for line in LINES[5:]]
    names = "country, year, commodity_code, commodity, flow, price, weight, unit, amount, category".split(", ")
    spark.createDataFrame(fields, ", ".join(f"{n} string" for n in names)).write.parquet(f"{folder}/trade_fields.parquet")
    typed = spark.createDataFrame(ROWS, ROW).selectExpr(
        "country", "year", "'01' commodity_code", "'x' commodity", "flow", "price", "1D weight", "'kg' unit", "amount", "category"
    )
    typed.write.parquet(f"{folder}/trade_rows.parquet")
    return folder


def test_each_line_has_one_outcome(spark, feed):
    lines = spark.read.parquet(f"{feed}/trade_lines.parquet")
    status = [r.status for r in line_status(lines, keep=("line_no",)).orderBy("line_no").collect()]
    assert status == ["blank"] * 3 + ["field_count"] * 2 + ["header"] + ["accepted"] * 4
    assert rows_of(quality.line_outcomes_by_file(lines)) == [("f.csv", 10, 4, 3, 2, 1)]
    summary = {r.check: r.rows for r in quality.row_validity_summary(lines).collect()}
    assert summary == {
        "lines": 10, "rejected_field_count": 5, "rejected_header": 1, "accepted": 4, "valid_year": 2, "valid_price": 3,
        "valid_amount": 2, "non_empty_country": 3, "non_empty_flow": 3, "non_empty_category": 3,
    }


def test_feed_jobs(spark, feed):
    assert rows_of(quality.duplicate_transactions(spark, feed)) == [(*GOOD.split(";"), 2)]
    assert rows_of(raw_feed.transactions_by_year_flow(spark, feed)) == [(2016, "Export", 2)]
    assert rows_of(raw_feed.avg_price_by_country_year(spark, feed)) == [("Chile", 2016, 5.0)]
    assert rows_of(raw_feed.avg_price_by_country_year_flow(spark, feed), "country", "year", "flow", "avg_price")[-1] == ("Chile", 2016, "Export", 5.0)
    assert rows_of(raw_feed.price_range_by_year_country(spark, feed)) == [(2016, "Chile", 5.0, 5.0)]
    loaded = fields_table.load_transactions_from_fields(spark, feed)
    assert rows_of(loaded, "country", "year") == [("", None), ("Chile", 2016), ("Chile", 2016), ("Peru", None)]


def test_typed_table_jobs(spark, feed):
    per_category = rows_of(typed_table.transactions_by_country_category(spark, feed))
    assert ("Brazil", "fruit", 2) in per_category and ("BRAZIL", "ores", 1) in per_category
    ordered = typed_table.order_report(spark, feed)
    assert [r.position for r in ordered.orderBy("year", "country").collect()] == list(range(1, ordered.count() + 1))
    assert "FileScan" not in ordered._jdf.queryExecution().executedPlan().toString()  # numbered from the stored report


@pytest.mark.parametrize("kept", ["false", "year IS NULL"])
def test_a_published_table_keeps_its_types(spark, feed, tmp_path, kept):
    rows = raw_feed.load_feed_transactions(spark, feed).where(kept)
    publish_by_year(rows, str(tmp_path / "table"))
    published = read_published(spark, str(tmp_path / "table"))
    assert published.schema["year"].dataType.simpleString() == "int"
    assert rows_of(published, "country") == rows_of(rows, "country")
