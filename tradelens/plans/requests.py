"""Answering a batch of per-country report requests in one job.

Each request names a country and, optionally, a year and a flow. Instead of joining
every transaction to the requests (which would send all rows of a hot country to one
task), the transactions are first aggregated per folded country, and within it per year,
per folded flow and per both. Those rows are few, bounded by the number of distinct
combinations, and each request is joined with exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import TRIM_CHARS, fold_case
from tradelens.plans.tables import feed_transactions, read_table, table_transactions
from tradelens.sources.records import LOAD_TRANSACTIONS_SQL, duck_fold


def country_states(rows: DataFrame) -> DataFrame:
    """Aggregates per folded country, with and without its years and folded flows.

    ``_any_year`` and ``_any_flow`` tell the totals over all years or flows from the rows
    of one year or flow, so every request finds its answer in a single row.
    """
    price = F.col("price")
    # Rows are combined per year and flow first, so the totals add up few partial results.
    parts = rows.groupBy(
        fold_case(F.col("country")).alias("_country"),
        F.col("year").alias("_year"),
        fold_case(F.col("flow")).alias("_flow"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(price).alias("priced"),
        F.sum(price).alias("total"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    country, year, flow = F.col("_country"), F.col("_year"), F.col("_flow")
    sets = [[country, year, flow], [country, year], [country, flow], [country]]
    return parts.groupingSets(sets, country, year, flow).agg(
        (F.grouping("_year") == 1).alias("_any_year"),
        (F.grouping("_flow") == 1).alias("_any_flow"),
        F.sum("n").alias("transactions"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"),
    )


def reports_for_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per request: matching transactions, and min, max and mean price.

    A row matches when its country equals the request's (surrounding spaces removed)
    ignoring case, and the request's year and flow, when given, equal the row's (flow
    ignoring case). Requests with no match get 0 transactions and NULL prices.
    """
    wanted = requests.select(
        "request_id",
        F.nullif(fold_case(F.btrim(F.col("country"), F.lit(TRIM_CHARS))), F.lit("")).alias("_rc"),
        F.col("year").alias("_ry"),
        fold_case(F.col("flow")).alias("_rf"),
    )
    states = country_states(rows)
    cond = (
        (wanted["_rc"] == states["_country"])
        & wanted["_ry"].eqNullSafe(states["_year"])
        & wanted["_rf"].eqNullSafe(states["_flow"])
        & (wanted["_ry"].isNull() == states["_any_year"])
        & (wanted["_rf"].isNull() == states["_any_flow"])
    )
    return wanted.join(states, cond, "left").select(
        "request_id",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "min_price",
        "max_price",
        "avg_price",
    )


def reports_for_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_for_requests(read_table(spark, data_dir, "report_requests"), table_transactions(spark, data_dir))


def reports_for_requests_from_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request batch over the raw feed: every line is parsed once for all requests."""
    return reports_for_requests(read_table(spark, data_dir, "report_requests"), feed_transactions(spark, data_dir))


def _duck_requests(rows: str) -> str:
    """DuckDB statement of the request batch over ``report_requests`` and ``rows``."""
    trimmed = "regexp_replace(r.country, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""
SELECT r.request_id, count(t.country)::BIGINT AS transactions, min(t.price) AS min_price,
       max(t.price) AS max_price, avg(t.price) AS avg_price
FROM report_requests r
LEFT JOIN (SELECT coalesce(country, '') AS country, year, coalesce(flow, '') AS flow, price FROM {rows}) t
  ON {duck_fold(trimmed)} = {duck_fold("t.country")}
 AND {trimmed} <> ''
 AND (r.year IS NULL OR r.year = t.year)
 AND (r.flow IS NULL OR {duck_fold("r.flow")} = {duck_fold("t.flow")})
GROUP BY r.request_id
"""


# DuckDB statements of the request batch, over the typed table and over the raw feed.
REPORTS_FOR_REQUESTS_SQL = _duck_requests("trade_rows")
REPORTS_FOR_REQUESTS_FROM_FEED_SQL = _duck_requests(f"({LOAD_TRANSACTIONS_SQL})")
