"""Jobs over the typed transaction table ``trade_rows``.

Text columns are read with NULL as empty (:func:`tradelens.sources.records.normalize_rows`);
a NULL year or number means the source value was invalid. The eight reports are the
same declarations as for the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import aggregates, filters
from tradelens.operators.ordering import with_position
from tradelens.plans import reports
from tradelens.plans.tables import read_table, table_transactions
from tradelens.sinks import text as text_sink
from tradelens.sinks.files import checkpointed
from tradelens.sources.records import duck_fold, duck_format


def country_transaction_count(spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY) -> DataFrame:
    return reports.country_transaction_count(table_transactions(spark, data_dir), country)


def transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_year(table_transactions(spark, data_dir))


def transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_category(table_transactions(spark, data_dir))


def transactions_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_flow(table_transactions(spark, data_dir))


def avg_price_by_year(spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY) -> DataFrame:
    return reports.avg_price_by_year(table_transactions(spark, data_dir), country)


def price_range(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    return reports.price_range(table_transactions(spark, data_dir), country, year)


def avg_flow_price_by_year(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, flow: str = reports.DEFAULT_FLOW
) -> DataFrame:
    return reports.avg_flow_price_by_year(table_transactions(spark, data_dir), country, flow)


def amount_range_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_range_by_year_country(table_transactions(spark, data_dir))


def where_equals_ignore_case(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, flow: str = reports.DEFAULT_FLOW
) -> DataFrame:
    """Stored rows (unchanged) whose country and flow match, ignoring case."""
    return filters.where_equals_ignore_case(read_table(spark, data_dir, "trade_rows"), country=country, flow=flow)


def require_non_empty(spark: SparkSession, data_dir: str, column: str = "category") -> DataFrame:
    """Stored rows (unchanged) whose ``column`` is neither NULL nor empty."""
    return filters.require_non_empty(read_table(spark, data_dir, "trade_rows"), column)


def count_by(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("country", "flow")) -> DataFrame:
    """Rows per exact key combination; NULL and empty text form one group."""
    return aggregates.count_by(table_transactions(spark, data_dir), list(keys))


def mean_by(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("year", "flow"), value: str = "price"
) -> DataFrame:
    """Mean of ``value`` per key, over rows with valid keys and value."""
    return aggregates.mean_by(table_transactions(spark, data_dir), list(keys), value)


def min_max_by(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("category",), value: str = "price") -> DataFrame:
    """Lowest and highest ``value`` per key."""
    return aggregates.min_max_by(table_transactions(spark, data_dir), list(keys), value)


def group_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, price range and amount range per (year, exact country)."""
    return aggregates.group_by_composite(table_transactions(spark, data_dir))


def labelled_total(
    spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """One labelled row of row and priced-row counts for a country and year; no row
    for an empty slice."""
    rows = filters.where_year(
        filters.where_equals_ignore_case(table_transactions(spark, data_dir), country=country), year
    )
    return aggregates.labelled_total(
        rows,
        f"{country}_{year}",
        F.count(F.lit(1)).alias("transactions"),
        F.count("price").alias("priced"),
    )


def transactions_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (country, category), both non-empty and exact."""
    rows = table_transactions(spark, data_dir).where((F.col("country") != "") & (F.col("category") != ""))
    return aggregates.count_by(rows, ["country", "category"])


def avg_price_by_year_cents(spark: SparkSession, data_dir: str, country: str = reports.DEFAULT_COUNTRY) -> DataFrame:
    """One country's mean price per year on whole cents, rounded half up."""
    rows = filters.where_equals_ignore_case(table_transactions(spark, data_dir), country=country)
    return aggregates.mean_rounded_by(rows, ["year"], "price", scale=2)


def approx_distinct_commodities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commodity codes per exact, non-empty country."""
    rows = table_transactions(spark, data_dir).where(F.col("country") != "")
    return aggregates.approx_distinct_by(rows, ["country"], "commodity_code", "commodities")


def approx_median_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per year over valid, non-NaN prices."""
    rows = table_transactions(spark, data_dir).where(
        F.col("year").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    )
    return aggregates.approx_median_by(rows, ["year"], "price", "median_price")


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount-range report with its 1-based position in (year, country) order.

    Numbering reads the report twice, so the small aggregated report is stored first.
    """
    report = checkpointed(amount_range_by_year_country(spark, data_dir))
    return with_position(report, ["year", "country"])


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount-range report rendered as tab-separated lines."""
    return text_sink.format_report(amount_range_by_year_country(spark, data_dir))


# DuckDB statements of the typed-table jobs, over a ``trade_rows`` view; tests compare
# the Spark jobs with them.
_ROWS = (
    "(SELECT coalesce(country, '') AS country, year, coalesce(commodity_code, '') AS commodity_code, "
    "coalesce(commodity, '') AS commodity, coalesce(flow, '') AS flow, price, weight, coalesce(unit, '') AS unit, "
    "amount, coalesce(category, '') AS category FROM trade_rows)"
)
_IS_BRAZIL = f"{duck_fold('country')} = 'brazil'"

COUNTRY_TRANSACTION_COUNT_FROM_TABLE_SQL = (
    f"SELECT 'Brazil' AS country, count(*)::BIGINT AS transactions FROM {_ROWS} WHERE {_IS_BRAZIL} HAVING count(*) > 0"
)
TRANSACTIONS_BY_YEAR_FROM_TABLE_SQL = (
    f"SELECT year, count(*)::BIGINT AS transactions FROM {_ROWS} WHERE year IS NOT NULL GROUP BY year"
)
TRANSACTIONS_BY_CATEGORY_FROM_TABLE_SQL = (
    f"SELECT category, count(*)::BIGINT AS transactions FROM {_ROWS} WHERE category <> '' GROUP BY category"
)
TRANSACTIONS_BY_FLOW_FROM_TABLE_SQL = (
    f"SELECT flow, count(*)::BIGINT AS transactions FROM {_ROWS} WHERE flow <> '' GROUP BY flow"
)
AVG_PRICE_BY_YEAR_FROM_TABLE_SQL = (
    f"SELECT year, avg(price) AS avg_price FROM {_ROWS} "
    f"WHERE {_IS_BRAZIL} AND year IS NOT NULL AND price IS NOT NULL GROUP BY year"
)
PRICE_RANGE_FROM_TABLE_SQL = (
    f"SELECT 'Brazil_2016' AS label, min(price) AS min_price, max(price) AS max_price FROM {_ROWS} "
    f"WHERE {_IS_BRAZIL} AND year = 2016 AND price IS NOT NULL HAVING count(*) > 0"
)
AVG_FLOW_PRICE_BY_YEAR_FROM_TABLE_SQL = (
    f"SELECT year, avg(price) AS avg_price FROM {_ROWS} WHERE {_IS_BRAZIL} AND {duck_fold('flow')} = 'export' "
    f"AND year IS NOT NULL AND price IS NOT NULL GROUP BY year"
)
AMOUNT_RANGE_BY_YEAR_COUNTRY_FROM_TABLE_SQL = (
    f"SELECT year, country, min(amount) AS min_amount, max(amount) AS max_amount FROM {_ROWS} "
    f"WHERE country <> '' AND year IS NOT NULL AND amount IS NOT NULL GROUP BY year, country"
)
WHERE_EQUALS_IGNORE_CASE_SQL = (
    f"SELECT * FROM trade_rows WHERE {duck_fold('country')} = 'brazil' AND {duck_fold('flow')} = 'export'"
)
REQUIRE_NON_EMPTY_SQL = "SELECT * FROM trade_rows WHERE category IS NOT NULL AND category <> ''"
COUNT_BY_SQL = f"SELECT country, flow, count(*)::BIGINT AS transactions FROM {_ROWS} GROUP BY country, flow"
MEAN_BY_SQL = (
    f"SELECT year, flow, avg(price) AS avg_price FROM {_ROWS} "
    f"WHERE year IS NOT NULL AND price IS NOT NULL GROUP BY year, flow"
)
MIN_MAX_BY_SQL = (
    f"SELECT category, min(price) AS min_price, max(price) AS max_price FROM {_ROWS} "
    f"WHERE price IS NOT NULL GROUP BY category"
)
GROUP_BY_COMPOSITE_SQL = (
    f"SELECT year, country, count(*)::BIGINT AS transactions, min(price) AS min_price, max(price) AS max_price, "
    f"min(amount) AS min_amount, max(amount) AS max_amount FROM {_ROWS} "
    f"WHERE year IS NOT NULL AND country <> '' GROUP BY year, country"
)
LABELLED_TOTAL_SQL = (
    f"SELECT 'Brazil_2016' AS label, count(*)::BIGINT AS transactions, count(price)::BIGINT AS priced FROM {_ROWS} "
    f"WHERE {_IS_BRAZIL} AND year = 2016 HAVING count(*) > 0"
)
TRANSACTIONS_BY_COUNTRY_CATEGORY_SQL = (
    f"SELECT country, category, count(*)::BIGINT AS transactions FROM {_ROWS} "
    f"WHERE country <> '' AND category <> '' GROUP BY country, category"
)
AVG_PRICE_BY_YEAR_CENTS_SQL = (
    f"SELECT year, floor(sum(round(price * 100))::DOUBLE / count(*) + 0.5) / 100 AS avg_price FROM {_ROWS} "
    f"WHERE {_IS_BRAZIL} AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) "
    f"GROUP BY year"
)
ORDER_REPORT_SQL = (
    f"SELECT row_number() OVER (ORDER BY year, country)::BIGINT AS position, * FROM "
    f"({AMOUNT_RANGE_BY_YEAR_COUNTRY_FROM_TABLE_SQL})"
)
FORMAT_REPORT_SQL = (
    f"SELECT concat_ws(chr(9), {duck_format('year', 'int')}, {duck_format('country', 'text')}, "
    f"{duck_format('min_amount', 'double')}, {duck_format('max_amount', 'double')}) AS value "
    f"FROM ({AMOUNT_RANGE_BY_YEAR_COUNTRY_FROM_TABLE_SQL})"
)
WRITE_REPORT_SQL = (
    f"SELECT concat_ws(chr(9), CAST(year AS VARCHAR), CAST(transactions AS VARCHAR)) AS value "
    f"FROM ({TRANSACTIONS_BY_YEAR_FROM_TABLE_SQL})"
)
