"""Judging and completing trade records by what is usual for their commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import FIELDS, equals_ignore_case
from tradelens.operators.medians import exact_median_by
from tradelens.plans.raw_feed import lines_with_ids
from tradelens.plans.specialisation import is_finite
from tradelens.sinks.files import stored
from tradelens.sources.records import duck_fold, duck_load_transactions, load_transactions

_LINE = ("file_name", "line_no")


def estimate_weights(rows: DataFrame) -> DataFrame:
    """``rows`` with missing weights filled in, and ``weight_source``.

    * ``reported``: the row's own weight, whatever it is.
    * ``amount``: the quantity, where it is given in kilograms net.
    * ``price``: the price divided by the commodity's usual price per kilogram, the exact median over all rows
      of that code with a positive price and reported weight. Estimates take no part in it.
    * ``none``: there is nothing to go by, and the weight stays NULL.

    ``rows`` is read twice, so pass a stored table.
    """
    usable = {c: is_finite(c) & (F.col(c) > 0) for c in ("price", "weight", "amount")}
    per_kg = rows.where(usable["price"] & usable["weight"] & (F.col("commodity_code") != "")).select(
        "commodity_code", (F.col("price") / F.col("weight")).alias("per_kg")
    )
    usual = stored(exact_median_by(per_kg, ["commodity_code"], "per_kg", "usual_per_kg"), "usual-prices")
    source = (
        F.when(F.col("weight").isNotNull(), "reported")
        .when(equals_ignore_case("unit", "kg net") & usable["amount"], "amount")
        .when(usable["price"] & F.col("usual_per_kg").isNotNull(), "price")
        .otherwise("none")
    )
    weight = (
        F.when(F.col("weight_source") == "amount", F.col("amount"))
        .when(F.col("weight_source") == "price", F.col("price") / F.col("usual_per_kg"))
        .otherwise(F.col("weight"))
    )
    return (
        rows.join(usual, "commodity_code", "left")
        .withColumn("weight_source", source)
        .withColumn("weight", weight)
        .select(*rows.columns, "weight_source")
    )


def price_outliers(rows: DataFrame, factor: float = 100.0) -> DataFrame:
    """Rows whose price per unit is ``factor`` times the usual one or more, or that much below it.

    The usual price per unit is the exact median over all rows of the same commodity code and unit. Rows without
    either, or without a positive finite price and amount, take no part. ``rows`` is read twice, so
    pass a stored table.
    """
    priced = (
        rows.where((F.col("commodity_code") != "") & (F.col("unit") != ""))
        .where(is_finite("price") & (F.col("price") > 0) & is_finite("amount") & (F.col("amount") > 0))
        .withColumn("unit_price", F.col("price") / F.col("amount"))
    )
    keys = ["commodity_code", "unit"]
    usual = stored(exact_median_by(priced, keys, "unit_price", "usual_unit_price"), "usual-unit-prices")
    low, high = F.col("usual_unit_price") / factor, F.col("usual_unit_price") * factor
    far = priced.join(usual, keys).where((F.col("unit_price") >= high) | (F.col("unit_price") <= low))
    return far.select(*rows.columns, "unit_price", "usual_unit_price")


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted rows of the raw feed with their file and line, parsed once."""
    return stored(load_transactions(lines_with_ids(spark, data_dir), keep=_LINE), "feed-rows")


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted line of the raw feed with its weight, reported or estimated."""
    return estimate_weights(_feed_rows(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str, factor: float = 100.0) -> DataFrame:
    """Lines of the raw feed whose price per unit is far from what is usual for the commodity."""
    columns = ("country", "year", "commodity_code", "flow", "unit", "price", "amount")
    return price_outliers(_feed_rows(spark, data_dir), factor).select(*_LINE, *columns, "unit_price", "usual_unit_price")


# DuckDB statements of the jobs, over a ``trade_lines`` view.
_FEED = f"({duck_load_transactions(keep=_LINE)})"
ESTIMATE_MISSING_WEIGHTS_SQL = f"""
WITH usual AS (
  SELECT commodity_code AS code, median(price / weight) AS per_kg FROM {_FEED}
  WHERE commodity_code <> '' AND isfinite(price) AND price > 0 AND isfinite(weight) AND weight > 0 GROUP BY ALL
), sourced AS (
  SELECT *, CASE WHEN weight IS NOT NULL THEN 'reported'
                 WHEN {duck_fold('unit')} = 'kg net' AND isfinite(amount) AND amount > 0 THEN 'amount'
                 WHEN isfinite(price) AND price > 0 AND per_kg IS NOT NULL THEN 'price' ELSE 'none' END AS weight_source
  FROM {_FEED} LEFT JOIN usual ON code = commodity_code
)
SELECT {', '.join(_LINE)}, {', '.join(c for c in FIELDS[:6])},
       CASE weight_source WHEN 'amount' THEN amount WHEN 'price' THEN price / per_kg ELSE weight END AS weight,
       {', '.join(FIELDS[7:])}, weight_source FROM sourced
"""
UNIT_PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT *, price / amount AS unit_price FROM {_FEED}
  WHERE commodity_code <> '' AND unit <> '' AND isfinite(price) AND price > 0 AND isfinite(amount) AND amount > 0
)
SELECT {', '.join(_LINE)}, country, year, commodity_code, flow, unit, price, amount, unit_price, usual_unit_price
FROM priced JOIN (SELECT commodity_code, unit, median(unit_price) AS usual_unit_price FROM priced GROUP BY ALL)
USING (commodity_code, unit)
WHERE unit_price >= 100 * usual_unit_price OR unit_price <= usual_unit_price / 100
"""
