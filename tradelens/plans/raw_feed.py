"""Jobs over the raw feed: ingestion steps and reports on the ``trade_lines`` table.

Every function takes a session and the data folder and returns a DataFrame; nothing
is collected. Report jobs parse the feed with
:func:`tradelens.sources.records.load_transactions` and run the report declared in
:mod:`tradelens.plans.reports`, so only the fields a report reads are cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import aggregates
from tradelens.plans import reports
from tradelens.plans.tables import feed_transactions, raw_lines, read_table
from tradelens.functions.text import FIELDS
from tradelens.sources.records import LOAD_TRANSACTIONS_SQL, duck_fold, load_transactions, split_records


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line as ``value``, exactly as stored."""
    return raw_lines(spark, data_dir)


def split_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw fields of each line that has exactly ten."""
    return split_records(raw_lines(spark, data_dir))


def load_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows of the raw feed."""
    return feed_transactions(spark, data_dir)


def country_transaction_count(spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY) -> DataFrame:
    return reports.country_transaction_count(feed_transactions(spark, data_dir), country)


def transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_year(feed_transactions(spark, data_dir))


def transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_category(feed_transactions(spark, data_dir))


def transactions_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_flow(feed_transactions(spark, data_dir))


def avg_price_by_year(spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY) -> DataFrame:
    return reports.avg_price_by_year(feed_transactions(spark, data_dir), country)


def price_range(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    return reports.price_range(feed_transactions(spark, data_dir), country, year)


def avg_flow_price_by_year(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, flow: str = reports.DEFAULT_FLOW
) -> DataFrame:
    return reports.avg_flow_price_by_year(feed_transactions(spark, data_dir), country, flow)


def amount_range_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_range_by_year_country(feed_transactions(spark, data_dir))


def transactions_by_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (valid year, non-empty exact flow)."""
    rows = feed_transactions(spark, data_dir).where(F.col("year").isNotNull() & (F.col("flow") != ""))
    return aggregates.count_by(rows, ["year", "flow"])


def avg_price_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid price per (non-empty exact country, valid year)."""
    rows = feed_transactions(spark, data_dir).where(F.col("country") != "")
    return aggregates.mean_by(rows, ["country", "year"], "price")


def avg_price_by_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean valid price per (country, year, flow), all exact and set."""
    rows = feed_transactions(spark, data_dir).where(
        (F.col("country") != "") & (F.col("flow") != "") & F.col("year").isNotNull() & F.col("price").isNotNull()
    )
    return rows.groupBy("country", "year", "flow").agg(
        F.count(F.lit(1)).alias("transactions"), F.avg("price").alias("avg_price")
    )


def price_range_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest valid price per (valid year, non-empty exact country)."""
    rows = feed_transactions(spark, data_dir).where(F.col("country") != "")
    return aggregates.min_max_by(rows, ["year", "country"], "price")


def lines_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with its lineage columns ``file_name``, ``line_no``, ``extracted_at``."""
    return read_table(spark, data_dir, "trade_lines").withColumn("value", F.make_valid_utf8("value"))


# DuckDB statements of the raw-feed jobs, over a ``trade_lines`` view; tests compare
# the Spark jobs with them.
_FEED = f"({LOAD_TRANSACTIONS_SQL})"
_IS_BRAZIL = f"{duck_fold('country')} = 'brazil'"

SCAN_LINES_SQL = "SELECT value FROM trade_lines"

SPLIT_RECORDS_SQL = (
    "SELECT " + ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(FIELDS)) + " FROM (SELECT string_split("
    "CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, ';') AS p FROM trade_lines) "
    "WHERE len(p) = 10"
)

LOAD_TRANSACTIONS_SQL_VIEW = f"SELECT * FROM {_FEED}"

COUNTRY_TRANSACTION_COUNT_SQL = (
    f"SELECT 'Brazil' AS country, count(*)::BIGINT AS transactions FROM {_FEED} WHERE {_IS_BRAZIL} HAVING count(*) > 0"
)

TRANSACTIONS_BY_YEAR_SQL = (
    f"SELECT year, count(*)::BIGINT AS transactions FROM {_FEED} WHERE year IS NOT NULL GROUP BY year"
)

TRANSACTIONS_BY_CATEGORY_SQL = (
    f"SELECT category, count(*)::BIGINT AS transactions FROM {_FEED} WHERE category <> '' GROUP BY category"
)

TRANSACTIONS_BY_FLOW_SQL = f"SELECT flow, count(*)::BIGINT AS transactions FROM {_FEED} WHERE flow <> '' GROUP BY flow"

AVG_PRICE_BY_YEAR_SQL = (
    f"SELECT year, avg(price) AS avg_price FROM {_FEED} "
    f"WHERE {_IS_BRAZIL} AND year IS NOT NULL AND price IS NOT NULL GROUP BY year"
)

PRICE_RANGE_SQL = (
    f"SELECT 'Brazil_2016' AS label, min(price) AS min_price, max(price) AS max_price FROM {_FEED} "
    f"WHERE {_IS_BRAZIL} AND year = 2016 AND price IS NOT NULL HAVING count(*) > 0"
)

AVG_FLOW_PRICE_BY_YEAR_SQL = (
    f"SELECT year, avg(price) AS avg_price FROM {_FEED} "
    f"WHERE {_IS_BRAZIL} AND {duck_fold('flow')} = 'export' AND year IS NOT NULL AND price IS NOT NULL GROUP BY year"
)

AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL = (
    f"SELECT year, country, min(amount) AS min_amount, max(amount) AS max_amount FROM {_FEED} "
    f"WHERE country <> '' AND year IS NOT NULL AND amount IS NOT NULL GROUP BY year, country"
)

TRANSACTIONS_BY_YEAR_FLOW_SQL = (
    f"SELECT year, flow, count(*)::BIGINT AS transactions FROM {_FEED} "
    f"WHERE year IS NOT NULL AND flow <> '' GROUP BY year, flow"
)

AVG_PRICE_BY_COUNTRY_YEAR_SQL = (
    f"SELECT country, year, avg(price) AS avg_price FROM {_FEED} "
    f"WHERE country <> '' AND year IS NOT NULL AND price IS NOT NULL GROUP BY country, year"
)

AVG_PRICE_BY_COUNTRY_YEAR_FLOW_SQL = (
    f"SELECT country, year, flow, count(*)::BIGINT AS transactions, avg(price) AS avg_price FROM {_FEED} "
    f"WHERE country <> '' AND flow <> '' AND year IS NOT NULL AND price IS NOT NULL GROUP BY country, year, flow"
)

PRICE_RANGE_BY_YEAR_COUNTRY_SQL = (
    f"SELECT year, country, min(price) AS min_price, max(price) AS max_price FROM {_FEED} "
    f"WHERE country <> '' AND year IS NOT NULL AND price IS NOT NULL GROUP BY year, country"
)
