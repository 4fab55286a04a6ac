"""Shape of the physical plans: what runs where, and what reaches the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tradelens.plans import batch, raw_feed, typed_table
from tradelens.plans.reports import REPORTS
from tradelens.sources.records import line_status


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("report", [r.name for r in REPORTS])
def test_raw_feed_reports_stay_in_the_jvm_and_split_once(spark, small_dir, report):
    df = getattr(raw_feed, report)(spark, small_dir)
    text = optimized_text(df)
    assert text.count("split(") == 1, text
    physical = plan_text(df)
    assert not any(node in physical for node in PYTHON_NODES)


@pytest.mark.parametrize("report", [r.name for r in REPORTS])
def test_reports_aggregate_partially_before_the_shuffle(spark, small_dir, report):
    df = getattr(typed_table, report)(spark, small_dir)
    physical = plan_text(df)
    exchange = physical.find("Exchange")
    assert exchange != -1 and physical.find("partial_", exchange) > exchange


def test_typed_filters_and_columns_reach_the_scan(spark, small_dir):
    df = typed_table.price_range(spark, small_dir)
    physical = plan_text(df)
    # The year test reaches the scan; the price check runs on the groups after the
    # aggregation, so it is not among the scan's filters.
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2016)]" in physical
    assert "ReadSchema: struct<country:string,year:int,price:double>" in physical


def test_full_batch_scans_its_source_once(spark, small_dir):
    physical = plan_text(batch.run_all_reports_job(spark, small_dir))
    assert physical.count("FileScan parquet") == 1, physical
    assert physical.count("Exchange hashpartitioning") == 1


def test_raw_scan_reads_only_the_line_text(spark, small_dir):
    physical = plan_text(raw_feed.transactions_by_year(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in physical


def test_line_status_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    lines = spark.range(1).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("value"))
    line_status(lines, keep=("line_no", "value")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes of bytecode for ever.
    assert sizes and max(sizes) <= 8000
