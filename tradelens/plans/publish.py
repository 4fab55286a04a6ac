"""Publishing the raw feed as a typed table partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans import reports
from tradelens.plans.tables import feed_transactions
from tradelens.sinks import files
from tradelens.sources.tables import publish_by_year, read_published


def publish_feed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Parse the raw feed once and publish it under ``root``; returns the table."""
    publish_by_year(feed_transactions(spark, data_dir), root)
    return read_published(spark, root)


def publish_transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed into a fresh folder under the session's checkpoint folder and
    read the whole table back."""
    return publish_feed(spark, data_dir, files.scratch_folder(spark, "published"))


def published_price_range(
    spark: SparkSession, root: str, country: str = reports.DEFAULT_COUNTRY, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """The one-year price range from the table published under ``root``.

    Only the requested year's partition is listed and read (partition pruning), so the
    cost of the report follows the size of one year, not of the whole table.
    """
    return reports.price_range(read_published(spark, root, year=year), country, year)


def published_transactions_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows per valid year from the table published under ``root``.

    The year is the partition column, so the count reads no data column at all:
    Spark only needs the row counts of each year's files.
    """
    return reports.transactions_by_year(read_published(spark, root))
