"""Request batches against a brute-force answer, and the approximate aggregates
against exact counts and ranks."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradelens.plans import typed_table
from tradelens.plans.requests import reports_for_requests
from tradelens.sources.records import normalize_rows

ROWS = [
    ("Brazil", 2016, "Export", 10.0),
    ("BRAZİL", 2016, "export", 30.0),
    ("brazil", 2015, "Import", None),
    ("Brazil", 2015, "Import", float("nan")),
    ("Brazil", None, "Export", 5.0),
    ("Chile", 2016, "Export", -2.0),
    ("Chile", 2016, "Export", -2.0),
    (None, 2016, "Export", 1.0),
    ("", 2016, "", 4.0),
]
REQUESTS = [
    (1, "Brazil", None, None),
    (2, "  brazil ", 2016, "EXPORT"),
    (3, "Brazil", 2015, None),
    (4, "Chile", 2016, "Export"),
    (5, "Chile", 2016, "Export"),
    (6, "", None, None),
    (7, "Atlantis", None, None),
    (8, "Brazil", 2017, None),
]


def fold(text: str) -> str:
    return text.replace("İ", "i").replace("ı", "i").lower()


def brute_force(rows, requests):
    out = {}
    for rid, country, year, flow in requests:
        want = fold(country.strip("".join(chr(c) for c in range(0x21))))
        hits = [
            r for r in rows
            if want and fold(r[0] or "") == want
            and (year is None or r[1] == year)
            and (flow is None or fold(r[2] or "") == fold(flow))
        ]
        prices = [r[3] for r in hits if r[3] is not None]
        numbers = [p for p in prices if not math.isnan(p)]
        lo = min(numbers) if numbers else (float("nan") if prices else None)
        hi = (float("nan") if any(math.isnan(p) for p in prices) else max(prices)) if prices else None
        mean = sum(prices) / len(prices) if prices else None
        out[rid] = (len(hits), lo, hi, mean)
    return out


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == pytest.approx(b)


def test_request_batch_matches_brute_force(spark):
    rows = spark.createDataFrame(ROWS, "country string, year int, flow string, price double")
    requests = spark.createDataFrame(REQUESTS, "request_id bigint, country string, year int, flow string")
    answers = reports_for_requests(requests, rows.fillna("", subset=["country", "flow"]))
    got = {r.request_id: (r.transactions, r.min_price, r.max_price, r.avg_price) for r in answers.collect()}
    want = brute_force(ROWS, REQUESTS)
    assert got.keys() == want.keys()
    for rid in want:
        assert all(same(a, b) for a, b in zip(got[rid], want[rid])), (rid, got[rid], want[rid])


def test_approximate_distinct_counts_are_within_five_percent(spark, odd_dir):
    got = {r.country: r.commodities for r in typed_table.approx_distinct_commodities_by_country(spark, odd_dir).collect()}
    rows = normalize_rows(spark.read.parquet(f"{odd_dir}/trade_rows.parquet")).where("country <> ''")
    exact = {r.country: r.n for r in rows.groupBy("country").agg(F.count_distinct("commodity_code").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert got[country] >= 1
        assert abs(got[country] - max(n, 1)) <= 0.05 * max(n, 1), (country, got[country], n)


def test_approximate_medians_are_within_one_percent_of_rank(spark, odd_dir):
    got = {r.year: r.median_price for r in typed_table.approx_median_price_by_year(spark, odd_dir).collect()}
    kept = spark.read.parquet(f"{odd_dir}/trade_rows.parquet").where("year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    prices = defaultdict(list)
    for r in kept.select("year", "price").collect():
        prices[r.year].append(r.price)
    assert got.keys() == prices.keys()
    for year, values in prices.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[year]]
        assert ranks, (year, got[year])
        target = math.ceil(n / 2)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n, (year, n)
