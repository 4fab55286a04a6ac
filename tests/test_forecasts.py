"""Trade forecasts: against a plain-Python computation, and what they may and may not depend on."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from tradelens.plans.forecasts import forecast_trade

PROFILES = "country string, year int, exports double, imports double"


def _made_up_profiles(countries=30, years=range(1990, 2016)):
    """Invented trade that grows by a few percent a year and swings from year to year; some years are missing."""
    rng = random.Random(11)
    rows = []
    for c in range(countries):
        level, swing = rng.uniform(5, 20), rng.uniform(0.05, 1)
        for year in years:
            if rng.random() < 0.9:
                log = level + 0.04 * (year - 1990)
                rows.append((f"c{c}", year, math.exp(rng.gauss(log, swing)), rng.choice([0.0, math.exp(rng.gauss(log, swing))])))
    return rows


def _forecasts(spark, rows):
    found = forecast_trade(spark.createDataFrame(rows, PROFILES)).collect()
    by_key = {(r.country, r.flow, r.year): (r.actual, r.forecast, r.low, r.high) for r in found}
    assert len(by_key) == len(found)
    return by_key


def _expected(rows):
    """The same forecasts, year after year from lists of what is known."""
    series = {}
    for country, year, exports, imports in rows:
        for flow, value in (("Export", exports), ("Import", imports)):
            if value > 0:
                series.setdefault((country, flow), {})[year] = value
    cases = {}
    for key, values in series.items():
        for year in [*values, max(values) + 1]:
            logs = [math.log(values[y]) for y in sorted(values) if y < year]
            if len(logs) >= 5:
                guesses = logs[-1], statistics.fmean(logs[-5:]), statistics.fmean(logs)
                cases.setdefault(year, []).append((key, values.get(year), guesses, max(statistics.stdev(logs), 0.01)))
    errors, misses, result = {}, {}, {}
    for year in sorted(cases):
        known = [e for y in range(year - 20, year) for e in errors.get(y, [])]
        weights, off = [1.0] * 3, [0.0] * 3
        if known:
            weights = [(statistics.fmean(e[i] ** 2 for e in known) + 1e-6) ** -2 for i in range(3)]
            off = [sum(e[i] for e in known) / (len(known) + 10) for i in range(3)]
        ratios = sorted(m for y in range(year - 20, year) for m in misses.get(y, []))
        rank = math.ceil(0.8 * (len(ratios) + 1))
        reach = 1.2816 if rank > len(ratios) else math.exp(math.ceil(20 * math.log(ratios[rank - 1])) / 20)
        for key, actual, guesses, spread in cases[year]:
            log = sum(w * (g + o) for w, g, o in zip(weights, guesses, off)) / sum(weights)
            result[(*key, year)] = (actual, *(math.exp(log + d * reach * spread) for d in (0, -1, 1)))
            if actual is not None:
                errors.setdefault(year, []).append([math.log(actual) - g for g in guesses])
                misses.setdefault(year, []).append(abs(math.log(actual) - log) / spread)
    return result


def test_forecasts_match_a_plain_computation(spark):
    rows = _made_up_profiles()
    found, expected = _forecasts(spark, rows), _expected(rows)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][0] == row[0] and found[key][1:] == pytest.approx(row[1:], rel=1e-9), key


def test_forecasts_beat_the_latest_value_and_ranges_hold_four_in_five(spark):
    rows = _made_up_profiles(60)
    values = {}
    for country, year, exports, imports in rows:
        values[country, "Export", year], values[country, "Import", year] = exports, imports
    past = {k: v for k, v in _forecasts(spark, rows).items() if v[0] is not None}
    latest = {
        (c, f, y): values[c, f, max(b for a, g, b in values if (a, g) == (c, f) and b < y and values[a, g, b] > 0)] for c, f, y in past
    }
    error = statistics.median(abs(math.log(forecast / actual)) for actual, forecast, _, _ in past.values())
    naive = statistics.median(abs(math.log(latest[k] / v[0])) for k, v in past.items())
    assert len(past) >= 1000 and error < naive
    assert 0.7 <= statistics.fmean(low <= actual <= high for actual, _, low, high in past.values()) <= 0.9


def test_forecasts_depend_only_on_earlier_years(spark):
    rows = _made_up_profiles(12)
    changed = [(c, y, e * 1000 if y >= 2008 else e, i / 7 if y >= 2008 else i) for c, y, e, i in rows]
    before, after = _forecasts(spark, rows), _forecasts(spark, changed)
    assert before.keys() == after.keys()
    for key, row in before.items():
        if key[2] <= 2008:
            assert after[key][1:] == pytest.approx(row[1:], rel=1e-9)
    assert any(after[k][1] > 2 * before[k][1] for k in before if k[2] > 2008)


def test_odd_series_get_finite_ranges(spark):
    sizes = [5e-324, 1.7e308, 1.0, 1e-300, 1e300, float("inf")]
    rows = [("wild", 2000 + i, v, 0.0) for i, v in enumerate(sizes)]
    rows += [("still", 2000 + i, 7.0, -1.0) for i in range(6)]
    rows += [("last", 2**31 - 1 - i, 1.0, 0.0) for i in range(6)]
    rows += [("short", 2000 + i, 7.0, 7.0) for i in range(4)]
    rows += [("gaps", y, 3.0, None) for y in (99, 1990, 1995, 2000, 2001)]
    found = _forecasts(spark, rows)
    assert {k: v[0] for k, v in found.items()} == {
        ("wild", "Export", 2005): float("inf"), ("wild", "Export", 2006): None,
        ("still", "Export", 2005): 7.0, ("still", "Export", 2006): None, ("gaps", "Export", 2002): None,
        ("last", "Export", 2**31 - 1): 1.0,
    }
    assert all(0 < low <= forecast <= high < math.inf for _, forecast, low, high in found.values())
    assert found["still", "Export", 2005][1] == pytest.approx(7.0)
    assert _forecasts(spark, []) == {}
