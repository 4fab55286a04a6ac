"""Reading landed trade extracts as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` as ``value``.

    Directories are searched recursively; gzip files are read by extension; LF, CRLF
    and CR all end a line. Invalid UTF-8 becomes U+FFFD.
    """
    return lines_of_table(spark.read.option("recursiveFileLookup", "true").text(path))


def lines_of_table(table: DataFrame) -> DataFrame:
    """The ``value`` column of a stored line table, with invalid UTF-8 repaired."""
    return table.select(F.make_valid_utf8("value").alias("value"))
