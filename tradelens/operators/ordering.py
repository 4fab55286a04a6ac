"""Ordering of report rows.

Keys sort ascending: numbers numerically and text by Unicode code point (Spark
compares strings by their UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The report sorted by its keys, ascending (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def with_position(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``position``, 1 to n, following ascending key order.

    Rows are numbered inside each value of the first key, and each first-key value
    gets an offset from the row counts of the values before it. Only the small table
    of per-first-key counts is ordered as a whole, so no task has to hold all rows.
    """
    keys = list(keys)
    first, rest = keys[0], keys[1:]
    order = [F.col(k).asc_nulls_first() for k in rest] or [F.lit(1)]
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(first).orderBy(*order)))
    counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(first).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(first, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, on=first, how="inner")
    return joined.select((F.col("_offset") + F.col("_rn")).cast("bigint").alias(name), *df.columns)
