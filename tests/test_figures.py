"""Merged tables of revised figures, the exact median, and scores, against hand-written or plain-Python results."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tradelens.operators.medians import exact_median_by
from tradelens.plans.figures import price_indexes, publish_trade_profiles, trade_profiles, trade_trend
from tradelens.plans.harmonise import harmonise_rows
from tradelens.plans.specialisation import complexity_scores
from tradelens.sinks.files import scratch_folder
from tradelens.sources.revisions import current_figures, figure_history, files_taken, merge_figures, merge_history

START = datetime(2017, 1, 1)
LINES = "file_name string, line_no long, extracted_at timestamp, value string"


def extract(name: str, day: int, *records: str):
    """The lines of one made-up extract: country, year, price of each record."""
    lines = []
    for number, record in enumerate(records, 1):
        country, year, price = record.split()
        lines.append((name, number, START + timedelta(days=day), f"{country};{year};010110;Horses;Export;{price};;;;01_animals"))
    return lines


FILES = [
    extract("a", 1, "Chile 2015 10", "Peru 2015 7", "Chile 2015 11"),
    extract("b", 5, "CHILE 2015 13", "Chile 2016 20"),
    extract("c", 3, "Chile 2015 12", "Peru 2016 8"),  # late: older than b
    extract("d", 5, "Chile 2015 n/a"),  # as old as b, later by name
    extract("e", 7, "Peru 2015 7", "Chile 2016 20"),
    extract("f", 0, "Peru 2015 6"),  # late: older than all
]
CURRENT = {("Chile", 2015, None, "d"), ("Chile", 2016, 20.0, "e"), ("Peru", 2015, 7.0, "e"), ("Peru", 2016, 8.0, "c")}
HISTORY = {
    ("Chile", 2015, 11.0, 1, 3), ("Chile", 2015, 12.0, 3, 5), ("Chile", 2015, None, 5, None), ("Chile", 2016, 20.0, 5, None),
    ("Peru", 2015, 6.0, 0, 1), ("Peru", 2015, 7.0, 1, None), ("Peru", 2016, 8.0, 3, None),
}


def _figures(spark, root):
    return [(r.country, r.year, r.price, r.file_name) for r in current_figures(spark, root).collect()]


def _history(spark, root):
    def day(at):
        return None if at is None else (at - START).days

    return [(r.country, r.year, r.price, day(r.valid_from), day(r.valid_to)) for r in figure_history(spark, root).collect()]


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4, 5]], [[5], [4], [3], [2], [1], [0]], [[2, 4], [0, 1], [3, 5]]])
def test_the_version_decides_and_not_the_arrival(spark, order):
    figures, history = (scratch_folder(spark, name) for name in ("figures", "history"))
    landed = []
    for wave in order:
        landed += [line for i in wave for line in FILES[i]]
        lines = spark.createDataFrame(landed, LINES)
        assert merge_figures(lines, figures) == merge_history(lines, history) == len(wave)
    assert merge_figures(lines, figures) == merge_history(lines, history) == 0
    assert sorted(_figures(spark, figures), key=str) == sorted(CURRENT, key=str)
    assert sorted(_history(spark, history), key=str) == sorted(HISTORY, key=str)


def test_a_stopped_run_changes_nothing_and_starts_again(spark):
    root = scratch_folder(spark, "figures")
    merge_figures(spark.createDataFrame(FILES[0] + FILES[1], LINES), root)
    before = _figures(spark, root)
    lines = spark.createDataFrame([line for f in FILES for line in f], LINES)
    stops = F.when(F.col("file_name") == "e", F.raise_error(F.lit("the run is stopped"))).otherwise(F.col("value"))
    with pytest.raises(Exception, match="the run is stopped"):
        merge_figures(lines.withColumn("value", stops), root)
    assert _figures(spark, root) == before and files_taken(spark, root).count() == 2
    assert merge_figures(lines, root) == 4
    assert sorted(_figures(spark, root), key=str) == sorted(CURRENT, key=str)


def test_a_run_rewrites_only_the_years_it_speaks_of(spark):
    root = scratch_folder(spark, "figures")
    merge_figures(spark.createDataFrame(FILES[1], LINES), root)
    path = F.input_file_name()
    before = {r.year: r.path for r in current_figures(spark, root).select("year", path.alias("path")).collect()}
    merge_figures(spark.createDataFrame(FILES[3], LINES), root)
    after = {r.year: r.path for r in current_figures(spark, root).select("year", path.alias("path")).collect()}
    assert before[2016] == after[2016] and before[2015] != after[2015]


def test_no_lines_make_an_empty_table(spark):
    root = scratch_folder(spark, "figures")
    assert merge_figures(spark.createDataFrame([], LINES), root) == 0
    assert current_figures(spark, root).count() == figure_history(spark, root).count() == 0


def test_median_of_groups_of_any_shape(spark):
    rng = random.Random(4)
    groups = {
        "one": [5.0],
        "two": [1.0, 1e12],
        "same": [3.5] * 7,
        "close": [1 + i * 1e-12 for i in range(50)],
        "wide": [10.0 ** rng.uniform(-300, 300) for _ in range(101)],
        "hot": [rng.lognormvariate(3, 2) for _ in range(3000)],
        "limits": [5e-324, 1.7e308, 2.0, 3.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    assert dict(exact_median_by(df, ["g"], "v", "m").collect()) == {g: statistics.median(v) for g, v in groups.items()}


def test_harmonising_twice_changes_nothing(spark):
    rows = [
        ("Brazil", "Export", "01", "a"), ("BRAZİL", "export", "01", ""), ("Brazil", "export", "01", "b"),
        ("brazil ", None, "", ""), (None, "EXPORT", "02", ""), ("peru", "Import", None, "c"), ("PERU", "Import", "03", None),
    ]
    once = harmonise_rows(spark.createDataFrame(rows, "country string, flow string, commodity_code string, category string"))
    expected = [
        ("Brazil", "export", "01", "a"), ("Brazil", "export", "01", "a"), ("Brazil", "export", "01", "b"),
        ("brazil ", "", "", ""), ("", "export", "02", ""), ("PERU", "Import", None, "c"), ("PERU", "Import", "03", None),
    ]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, harmonise_rows(once).collect()), key=str) == sorted(expected, key=str)


def _scores(links, rounds):
    """Scores of one year's links (country, category), with both sides divided by their mean in every round."""
    country = {c: 1.0 for c, _ in links}
    category = {k: 1.0 for _, k in links}
    for _ in range(rounds):
        new_country = {c: sum(category[k] for x, k in links if x == c) for c in country}
        new_category = {k: 1 / sum(1 / country[c] for c, x in links if x == k) for k in category}
        country = {c: v / statistics.fmean(new_country.values()) for c, v in new_country.items()}
        category = {k: v / statistics.fmean(new_category.values()) for k, v in new_category.items()}
    return {("country", c): v for c, v in country.items()} | {("category", k): v for k, v in category.items()}


def test_complexity_matches_scores_that_are_scaled_in_every_round(spark):
    rng = random.Random(9)
    years = {y: sorted({(f"c{rng.randrange(12)}", f"k{rng.randrange(9)}") for _ in range(40)}) for y in (2001, 2002)}
    links = spark.createDataFrame([(y, *link) for y, pairs in years.items() for link in pairs], "year int, country string, category string")
    found = {(r.year, r.side, r.name): r.score for r in complexity_scores(links, 20).collect()}
    expected = {(y, *end): v for y, pairs in years.items() for end, v in _scores(pairs, 20).items()}
    assert found == pytest.approx(expected, rel=1e-9)


def test_profiles_replace_earlier_ones_as_a_whole(spark):
    def figures(*rows):
        schema = "country string, year int, commodity_code string, flow string, price double, category string"
        return spark.createDataFrame([(c, y, code, flow, price, k) for c, y, code, flow, price, k in rows], schema)

    root = scratch_folder(spark, "profiles")
    publish_trade_profiles(figures(("Peru", 2000, "01", "Export", 1.0, "a")), root)
    published = publish_trade_profiles(
        figures(
            ("Chile", 2001, "01", "Export", 30.0, "a"), ("Chile", 2001, "02", "EXPORT", 30.0, "b"),
            ("Chile", 2001, "999999", "Export", 60.0, "total"), ("Chile", 2001, "01", "Import", 5.0, ""),
            ("Chile", 2002, "03", "Export", 90.0, ""), ("Fiji", 2002, "01", "Re-Export", 4.0, "a"),
            ("Fiji", 2004, "01", "Export", float("nan"), "a"),
        ),
        root,
    )
    assert sorted(map(tuple, published.collect())) == [
        ("Chile", 2001, 60.0, 5.0, 55.0, 1.0, None, "a"),
        ("Chile", 2002, 90.0, 0.0, 90.0, 1.0, 0.5, None),
        ("Fiji", 2002, 0.0, 0.0, 0.0, 0.0, None, None),
    ]


def test_first_and_last_storable_years_are_no_neighbours(spark):
    schema = "country string, year int, commodity_code string, flow string, price double, unit string, amount double, category string"
    rows = [("Peru", year, "01", "Export", 4.0, "kg", 2.0, "a") for year in (-(2**31), 2000, 2**31 - 1)]
    figures = spark.createDataFrame(rows, schema)
    years = {year for _, year, *_ in rows}
    assert {(r.year, r.growth) for r in trade_trend(figures).collect()} == {(y, None) for y in years}
    assert {(r.year, r.export_growth) for r in trade_profiles(figures).collect()} == {(y, None) for y in years}
    assert {(r.year, r.base_year) for r in price_indexes(figures).collect()} == {(y, y) for y in years}
