"""Properties of the loading rules and the reports on generated input.

The field rules are checked against a plain Python statement of the same rule; the
reports are checked for invariance to row order, partitioning, added headers and
blank lines, and for internal consistency.
"""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_double, parse_int32
from tradelens.functions.text import clean_field, sql_name
from tradelens.plans import reports
from tradelens.plans.batch import formatted_reports
from tradelens.sources.records import load_transactions

TRIM = "".join(chr(c) for c in range(0x21))
BOM = "\ufeff"

# Characters that exercise trimming, quotes, byte-order marks and non-ASCII text.
FIELD_ALPHABET = st.sampled_from(list(' \t\r\n\x00\x1f"' + BOM + " aB1;.-+eEİı€x"))
FIELD_TEXT = st.text(alphabet=FIELD_ALPHABET, max_size=12)

NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[dDfF]?\Z"),
    st.sampled_from(
        ["NaN", "-Infinity", "Infinity", "nan", "inf", "INFINITY", "1,5", "n/a", "", " 1", "0x1p4", "-0X.8P1",
         "0x1.8p1d", "2147483647", "2147483648", "-2147483648", "+0", "0x", "1e", "."]
    ),
)

INT_RULE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RULE = re.compile(
    r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?)"
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
# Each example of a whole-report property runs two small Spark jobs.
REPORT_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def clean_in_python(value: str | None) -> str:
    s = (value or "").strip(TRIM)
    if s.startswith(BOM):
        s = s[1:]
    if len(s) >= 2 and s[0] == '"' and s[-1] == '"':
        s = s[1:-1].strip(TRIM)
    return s


def int_in_python(text: str) -> int | None:
    if not INT_RULE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def double_in_python(text: str) -> float | None:
    if not DOUBLE_RULE.fullmatch(text):
        return None
    body = text[:-1] if text[-1] in "dDfF" and not text.lower().startswith(("0x", "+0x", "-0x")) else text
    if re.fullmatch(r"[+-]?0[xX].*", body):
        body = body.rstrip("dDfF")
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return float(body)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), FIELD_TEXT), min_size=1, max_size=40))
def test_clean_field_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", clean_field(sql_name("v")).alias("c")).collect())
    assert [got[i] for i in range(len(values))] == [clean_in_python(v) for v in values]


@SETTINGS
@given(values=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_grammar_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", parse_int32("v").alias("n"), parse_double("v").alias("d")).collect()
    got = {r.i: (r.n, r.d) for r in rows}
    for i, text in enumerate(values):
        n, d = got[i]
        assert n == int_in_python(text), text
        want = double_in_python(text)
        if want is None or d is None:
            assert d is None and want is None, text
        elif math.isnan(want):
            assert math.isnan(d), text
        else:
            assert d == pytest.approx(want, rel=1e-12), text


COUNTRIES = st.sampled_from(["Brazil", "BRAZIL", "brazil", "Chile", "Peru", ""])
FLOWS = st.sampled_from(["Export", "Import", "export", "Re-Export", ""])
YEARS = st.sampled_from(["2014", "2015", "+2016", "02016", "2016.0", ""])
PRICES = st.sampled_from(["1", "2.5", "-3", "0", "1e3", "n/a", "", "7d"])
RECORD = st.tuples(COUNTRIES, YEARS, FLOWS, PRICES, PRICES, st.sampled_from(["a", "b", ""]))


def _lines(records) -> list[str]:
    return [";".join([c, y, "0101", "goods", f, p, "1", "kg", a, k]) for c, y, f, p, a, k in records]


def _results(spark, lines: list[str], partitions: int) -> list[tuple[str, str]]:
    """All eight reports as sorted (report, formatted line) pairs, from one job."""
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(partitions)
    return sorted((r.report, r.value) for r in formatted_reports(load_transactions(df)).collect())


@REPORT_SETTINGS
@given(records=st.lists(RECORD, min_size=5, max_size=40), seed=st.integers(0, 1000))
def test_reports_ignore_order_partitions_headers_and_blanks(spark, records, seed):
    lines = _lines(records)
    base = _results(spark, lines, 1)
    shuffled = sorted(lines, key=lambda s: hash((s, seed)))
    headers = ["Country;Year;Comm_Code;Commodity;Flow;p;w;u;a;Category", BOM + "COUNTRY_OR_AREA;YEAR;COMMODITY CODE;COMMODITY;FLOW;;;;;CATEGORY"]
    noisy = [headers[0], ""] + shuffled + [" \t", headers[1]]
    assert _results(spark, noisy, 3) == base


@REPORT_SETTINGS
@given(records=st.lists(RECORD, min_size=1, max_size=40))
def test_mean_lies_between_extremes(spark, records):
    df = spark.createDataFrame([(v,) for v in _lines(records)], "value string")
    rows = load_transactions(df).where(F.col("country") != "")
    means = rows.where("year IS NOT NULL AND price IS NOT NULL").groupBy("year", "country").agg(
        F.avg("price").alias("m"), F.min("price").alias("lo"), F.max("price").alias("hi")
    )
    for r in means.collect():
        assert r.lo <= r.m + 1e-9 and r.m <= r.hi + 1e-9


def test_count_reports_agree_on_clean_data(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/trade_rows.parquet").where(
        "year IS NOT NULL AND category <> '' AND flow <> ''"
    )
    rows = rows.select("country", "year", "flow", "category", "price", "amount")
    total = rows.count()
    for report in ("transactions_by_year", "transactions_by_category", "transactions_by_flow"):
        assert reports.run_report(rows, report).agg(F.sum("transactions")).first()[0] == total
