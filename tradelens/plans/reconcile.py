"""Reconciling two sets of formatted report lines.

Used to check a feed's reports against the reports of the rows it is expected to
yield: each distinct ``(report, value)`` line is counted on both sides with one
aggregation (no join of rows), and a line matches when both counts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_reports(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """``(report, value, actual_lines, expected_lines, matches)`` per distinct line."""
    tagged = actual.select("report", "value", F.lit(1).alias("_a"), F.lit(0).alias("_e")).unionByName(
        expected.select("report", "value", F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    )
    counts = tagged.groupBy("report", "value").agg(
        F.sum("_a").cast("bigint").alias("actual_lines"), F.sum("_e").cast("bigint").alias("expected_lines")
    )
    return counts.withColumn("matches", F.col("actual_lines") == F.col("expected_lines"))
