"""Reports over the current figures of the raw feed, where no superseded or repeated figure counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import equals_ignore_case_sql
from tradelens.plans.harmonise import duck_harmonised, harmonise_rows
from tradelens.plans.raw_feed import lines_with_ids
from tradelens.plans.specialisation import ALL_GOODS, is_finite
from tradelens.sinks import files
from tradelens.sources import revisions
from tradelens.sources.records import duck_fold
from tradelens.sources.tables import publish_table, read_published_table

_MEASURED = ("country", "year", "commodity_code", "flow", "price", "unit", "amount", "category")


def merge_revised_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current figures after merging all files of the raw feed into a new table."""
    root = files.scratch_folder(spark, "figures")
    revisions.merge_figures(lines_with_ids(spark, data_dir), root)
    return revisions.current_figures(spark, root)


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all figures after merging all files of the raw feed into a new table."""
    root = files.scratch_folder(spark, "figure-history")
    revisions.merge_history(lines_with_ids(spark, data_dir), root)
    return revisions.figure_history(spark, root)


def named_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current figures with one spelling per country and flow, and missing categories filled in."""
    return harmonise_rows(merge_revised_figures(spark, data_dir).select(*_MEASURED))


def _priced(figures: DataFrame) -> DataFrame:
    return figures.where(is_finite("price"))


def _single_goods(figures: DataFrame) -> DataFrame:
    """Without the figures that are totals over all goods."""
    return figures.where(F.col("commodity_code") != ALL_GOODS)


def _year_before(keys: list[str], column: str) -> Column:
    """``column`` of the calendar year before, NULL where that year has no row."""
    in_time = Window.partitionBy(*keys).orderBy("year")
    return F.when(F.lag("year").over(in_time) + 1 == F.col("year"), F.lag(column).over(in_time))


def trade_profiles(figures: DataFrame) -> DataFrame:
    """One row per country and year: exports, imports, balance, share of world exports, growth, leading category.

    ``figures`` have one spelling per name. Totals over all goods and prices that aren't finite don't count.
    Growth compares with the calendar year before. Share and growth are NULL where
    there is nothing above 0 to divide by, and the leading category where no exports have a category. The
    figures are summed per category first, so a country with most of them is no burden.
    """

    def flow_is(flow: str) -> Column:
        return F.expr(equals_ignore_case_sql("flow", flow))

    by_category = (
        _single_goods(_priced(figures))
        .groupBy("country", "year", "category")
        .agg(
            F.sum(F.when(flow_is("Export"), F.col("price"))).alias("exports"),
            F.sum(F.when(flow_is("Import"), F.col("price"))).alias("imports"),
        )
    )
    leads = F.col("exports").isNotNull() & (F.col("category") != "")
    countries = by_category.groupBy("country", "year").agg(
        F.coalesce(F.sum("exports"), F.lit(0.0)).alias("exports"),
        F.coalesce(F.sum("imports"), F.lit(0.0)).alias("imports"),
        F.min(F.when(leads, F.struct(-F.col("exports"), "category")))["category"].alias("top_export_category"),
    )
    world, before = F.sum("exports").over(Window.partitionBy("year")), _year_before(["country"], "exports")
    return countries.select(
        "country", "year", "exports", "imports",
        (F.col("exports") - F.col("imports")).alias("balance"),
        F.when(world > 0, F.col("exports") / world).alias("export_share"),
        F.when(before > 0, F.col("exports") / before - 1).alias("export_growth"),
        "top_export_category",
    )


def publish_trade_profiles(figures: DataFrame, root: str) -> DataFrame:
    """Publish the profiles under ``root`` in place of any earlier ones; returns the published table."""
    publish_table(trade_profiles(figures), root)
    return read_published_table(figures.sparkSession, root)


def country_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade profiles of the raw feed, published as a table in a new folder."""
    return publish_trade_profiles(named_figures(spark, data_dir), files.scratch_folder(spark, "profiles"))


def reconcile_totals(figures: DataFrame) -> DataFrame:
    """Per country, year and flow, the reported total over all goods beside the sum of its commodities.

    A side that is missing leaves its numbers NULL (the total and the difference) or 0 (the commodities), so
    undelivered totals and undelivered commodities both show. One aggregation; nothing is joined.
    """
    is_total = F.col("commodity_code") == ALL_GOODS
    return (
        _priced(figures)
        .groupBy("country", "year", "flow")
        .agg(
            F.sum(F.when(is_total, F.col("price"))).alias("reported_total"),
            F.count_if(~is_total).alias("commodities"),
            F.coalesce(F.sum(F.when(~is_total, F.col("price"))), F.lit(0.0)).alias("commodity_total"),
        )
        .withColumn("difference", F.col("reported_total") - F.col("commodity_total"))
    )


def reconcile_reported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported totals of the raw feed against the sums of their commodities."""
    return reconcile_totals(named_figures(spark, data_dir))


def trade_trend(figures: DataFrame) -> DataFrame:
    """World trade per year, flow and category, and its growth over countries that reported both years.

    A country reports a year and flow when it has any positive figure there. ``value`` sums all countries;
    ``comparable_value`` and ``comparable_before`` only those that reported the flow in this year and
    the one before, so a late reporter doesn't look like a slump. ``growth`` is NULL without a comparable
    year before.
    """
    sums = (
        _single_goods(_priced(figures)).where((F.col("price") > 0) & (F.col("category") != ""))
        .groupBy("country", "flow", "year", "category").agg(F.sum("price").alias("value"))
        .transform(files.stored, "category-sums")
    )
    reported = sums.select("country", "flow", "year").distinct()
    reported_before = reported.withColumns({"year": F.try_add("year", F.lit(1)), "both": F.lit(True)})
    both = reported.join(reported_before, ["country", "flow", "year"])
    # Each sum counts in its own year, and as the year before in the next one.
    own = sums.select("*", F.lit(0.0).alias("before"))
    following = sums.select("country", "flow", F.try_add("year", F.lit(1)), "category", F.lit(0.0), F.col("value").alias("before"))
    comparable = F.col("both").isNotNull()
    return (
        own.union(following)
        .join(both, ["country", "flow", "year"], "left")
        .groupBy("year", "flow", "category")
        .agg(
            F.sum("value").alias("value"),
            F.sum(F.when(comparable, F.col("value")).otherwise(0.0)).alias("comparable_value"),
            F.sum(F.when(comparable, F.col("before")).otherwise(0.0)).alias("comparable_before"),
        )
        # The year after the last one that a flow was reported has no row.
        .join(reported.select("year", "flow").distinct(), ["year", "flow"], "left_semi")
        .withColumn("growth", F.when(F.col("comparable_before") > 0, F.col("comparable_value") / F.col("comparable_before") - 1))
    )


def world_trade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of world trade per category in the raw feed."""
    return trade_trend(named_figures(spark, data_dir))


def price_indexes(figures: DataFrame) -> DataFrame:
    """Value, chained price index and value at constant prices per country, flow and year.

    Commodities with a quantity in the same unit in this and the previous calendar year are compared. The link
    between two years is the Fisher index: the geometric mean of the price change weighted by the old and
    by the new quantities. A year without such a commodity starts a new chain at 1, named by ``base_year``.
    """
    kept = _single_goods(_priced(figures)).where(F.col("price") > 0)
    measured = is_finite("amount") & (F.col("amount") > 0)
    quantity = F.when(measured, F.col("amount"))
    rows = kept.select("country", "flow", "year", "commodity_code", "unit", "price", quantity.alias("q1"))
    goods = ["country", "flow", "commodity_code"]
    q0, p0, unit0 = (_year_before(goods, c) for c in ("q1", "price", "unit"))
    compared = rows.select("*", q0.alias("q0"), p0.alias("v0"), unit0.alias("unit0"))
    # With prices p = value / quantity, p1 * q0 is v1 / q1 * q0, and p0 * q1 is v0 / q0 * q1.
    matched = (F.col("unit") == F.col("unit0")) & F.col("q0").isNotNull() & F.col("q1").isNotNull()

    def total(value: Column) -> Column:
        return F.sum(F.when(matched, value))

    v1, v0, q1, q0 = (F.col(c) for c in ("price", "v0", "q1", "q0"))
    link = F.sqrt(total(v1 / q1 * q0) / total(v0) * (total(v1) / total(v0 / q0 * q1)))
    years = compared.groupBy("country", "flow", "year").agg(F.sum("price").alias("value"), link.alias("link"))
    in_time = Window.partitionBy("country", "flow").orderBy("year")
    chain = Window.partitionBy("country", "flow", "base_year").orderBy("year")
    return (
        years.withColumn("base_year", F.last(F.when(F.col("link").isNull(), F.col("year")), ignorenulls=True).over(in_time))
        .withColumn("price_index", F.exp(F.sum(F.coalesce(F.ln("link"), F.lit(0.0))).over(chain)))
        .select(
            "country", "flow", "year", "value", "price_index", "base_year",
            (F.col("value") / F.col("price_index")).alias("constant_value"),
        )
    )


def trade_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price indexes and values at constant prices for each country's flows in the raw feed."""
    return price_indexes(named_figures(spark, data_dir))


# DuckDB statements of the jobs, over a ``trade_lines`` view.
_NAMED = f"WITH figures AS ({revisions.CURRENT_FIGURES_SQL}), named AS ({duck_harmonised('figures')})"
COUNTRY_TRADE_PROFILE_SQL = f"""
{_NAMED}, kept AS (
  SELECT country, year, category, CASE WHEN {duck_fold('flow')} = 'export' THEN price END AS e,
         CASE WHEN {duck_fold('flow')} = 'import' THEN price END AS i
  FROM named WHERE isfinite(price) AND commodity_code <> '{ALL_GOODS}'
), per AS (
  SELECT country, year, coalesce(sum(e), 0) AS exports, coalesce(sum(i), 0) AS imports FROM kept GROUP BY ALL
), top AS (
  SELECT country, year, category FROM kept WHERE e IS NOT NULL AND category <> '' GROUP BY country, year, category
  QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY sum(e) DESC, category) = 1
), world AS (SELECT year, sum(exports) AS w FROM per GROUP BY ALL)
SELECT p.country, p.year, p.exports, p.imports, p.exports - p.imports AS balance,
       CASE WHEN w > 0 THEN p.exports / w END AS export_share,
       CASE WHEN b.exports > 0 THEN p.exports / b.exports - 1 END AS export_growth, t.category AS top_export_category
FROM per p JOIN world ON world.year = p.year
LEFT JOIN per b ON b.country = p.country AND b.year = p.year - 1
LEFT JOIN top t ON t.country = p.country AND t.year = p.year
"""
RECONCILE_REPORTED_TOTALS_SQL = f"""
{_NAMED}, totals AS (
  SELECT country, year, flow, price AS reported_total FROM named WHERE isfinite(price) AND commodity_code = '{ALL_GOODS}'
), goods AS (
  SELECT country, year, flow, count(*) AS commodities, sum(price) AS commodity_total
  FROM named WHERE isfinite(price) AND commodity_code <> '{ALL_GOODS}' GROUP BY ALL
)
SELECT country, year, flow, reported_total, coalesce(commodities, 0) AS commodities,
       coalesce(commodity_total, 0) AS commodity_total, reported_total - coalesce(commodity_total, 0) AS difference
FROM totals FULL JOIN goods USING (country, year, flow)
"""
_POSITIVE = f"SELECT * FROM named WHERE isfinite(price) AND price > 0 AND commodity_code <> '{ALL_GOODS}'"
WORLD_TRADE_TREND_SQL = f"""
{_NAMED}, kept AS ({_POSITIVE} AND category <> ''),
reporters AS (SELECT DISTINCT country, flow, year FROM kept),
repeated AS (SELECT a.* FROM reporters a JOIN reporters b ON a.country = b.country AND a.flow = b.flow AND a.year = b.year + 1),
cells AS (
  SELECT DISTINCT r.year, r.flow, k.category FROM (SELECT DISTINCT year, flow FROM reporters) r
  JOIN kept k ON k.flow = r.flow AND k.year IN (r.year, r.year - 1)
), sums AS (
  SELECT year, flow, category,
    (SELECT coalesce(sum(price), 0) FROM kept k WHERE k.year = c.year AND k.flow = c.flow AND k.category = c.category) AS value,
    (SELECT coalesce(sum(price), 0) FROM kept k JOIN repeated b ON b.country = k.country AND b.flow = k.flow AND b.year = k.year
     WHERE k.year = c.year AND k.flow = c.flow AND k.category = c.category) AS comparable_value,
    (SELECT coalesce(sum(price), 0) FROM kept k JOIN repeated b ON b.country = k.country AND b.flow = k.flow AND b.year = k.year + 1
     WHERE k.year = c.year - 1 AND k.flow = c.flow AND k.category = c.category) AS comparable_before
  FROM cells c
)
SELECT *, CASE WHEN comparable_before > 0 THEN comparable_value / comparable_before - 1 END AS growth FROM sums
"""
TRADE_PRICE_INDEX_SQL = f"""
{_NAMED}, kept AS ({_POSITIVE}),
links AS (
  SELECT a.country, a.flow, a.year, sqrt(sum(a.price / a.amount * b.amount) / sum(b.price)
         * sum(a.price) / sum(b.price / b.amount * a.amount)) AS link
  FROM kept a JOIN kept b ON a.country = b.country AND a.flow = b.flow AND a.commodity_code = b.commodity_code
       AND a.unit = b.unit AND a.year = b.year + 1
  WHERE isfinite(a.amount) AND a.amount > 0 AND isfinite(b.amount) AND b.amount > 0 GROUP BY ALL
), years AS (
  SELECT k.*, link, max(CASE WHEN link IS NULL THEN year END) OVER (PARTITION BY country, flow ORDER BY year) AS base_year
  FROM (SELECT country, flow, year, sum(price) AS value FROM kept GROUP BY ALL) k LEFT JOIN links USING (country, flow, year)
), indexed AS (
  SELECT *, exp(sum(ln(coalesce(link, 1))) OVER (PARTITION BY country, flow, base_year ORDER BY year)) AS price_index FROM years
)
SELECT country, flow, year, value, price_index, base_year, value / price_index AS constant_value FROM indexed
"""
