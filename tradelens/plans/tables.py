"""The stored tables the jobs read, by name, from a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``trade_lines``: the raw feed, one row per landed text line, with ``file_name``,
  ``line_no``, ``extracted_at`` and the line as ``value``;
* ``trade_fields``: records already split into ten raw text fields;
* ``trade_rows``: typed transaction records as a loader delivers them;
* ``report_requests``: parameter sets for per-country reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.lines import lines_of_table
from tradelens.sources.records import load_transactions, normalize_rows


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's line texts as ``value``."""
    return lines_of_table(read_table(spark, data_dir, "trade_lines"))


def feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions parsed from the raw feed (rejected lines dropped)."""
    return load_transactions(raw_lines(spark, data_dir))


def table_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table, NULL text read as empty."""
    return normalize_rows(read_table(spark, data_dir, "trade_rows"))
