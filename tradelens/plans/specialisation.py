"""What countries specialise in: advantage per export category, complexity, and what could come next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import equals_ignore_case
from tradelens.operators.filters import require_non_empty
from tradelens.plans.harmonise import HARMONISE_TRADE_ROWS_SQL, harmonise_trade_rows
from tradelens.sinks.files import checkpointed, stored
from tradelens.sources.records import duck_fold

# The commodity code of rows that hold a total over all goods.
ALL_GOODS = "999999"
# An advantage of 1 or more, but for rounding.
STRONG = 0.999999999


def is_finite(column: str) -> Column:
    """True for a number other than NaN and the infinities; NULL is false."""
    return F.coalesce(F.abs(F.col(column)) < float("inf"), F.lit(False))


def advantages(rows: DataFrame) -> DataFrame:
    """Exports and revealed advantage per year, country and category.

    The advantage is the category's share in the country's exports, divided by its share in all
    countries' exports of that year. Above 1 the country specialises in it. ``rows`` have one spelling
    per name; rows without a country, category, year or positive finite price take no part, nor do totals
    over all goods. One aggregation; the totals are summed from its small result.
    """
    exports = (
        rows.where(equals_ignore_case("flow", "Export") & is_finite("price") & (F.col("price") > 0))
        .where(~F.col("commodity_code").eqNullSafe(F.lit(ALL_GOODS)) & F.col("year").isNotNull())
        .transform(require_non_empty, "country")
        .transform(require_non_empty, "category")
        .groupBy("year", "country", "category")
        .agg(F.sum("price").alias("exports"))
    )

    def total(*keys: str) -> Column:
        return F.sum("exports").over(Window.partitionBy(*keys))

    share = F.col("exports") / total("year", "country")
    world_share = total("year", "category") / total("year")
    return exports.withColumn("advantage", share / world_share)


def complexity_scores(strengths: DataFrame, rounds: int = 20) -> DataFrame:
    """Fitness of countries and complexity of categories, from links (year, country, category).

    A country scores the sum of its categories' scores, and a category 1 over the sum of 1 / score of its
    countries: what weak countries export too can't be hard to make. All start at 1. At the end each
    side's scores of a year are divided by their mean. Doing so in every round would give the same, as a
    common factor on one side only puts a common factor on the other.

    Each link carries the scores of its two ends. A round is one short job whose result
    is stored, so the plan is the same in every round.
    """
    links = strengths.select("year", "country", "category", F.lit(1.0).alias("of_country"), F.lit(1.0).alias("of_category"))
    for _ in range(rounds):
        links = links.select(
            "year", "country", "category",
            F.sum("of_category").over(Window.partitionBy("year", "country")).alias("of_country"),
            (1 / F.sum(1 / F.col("of_country")).over(Window.partitionBy("year", "category"))).alias("of_category"),
        ).transform(checkpointed)
    ends = F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.col(side).alias("name"), F.col(f"of_{side}").alias("score"))
            for side in ("country", "category")
        )
    )
    scores = links.select("year", F.inline(ends)).groupBy("year", "side", "name").agg(F.max("score").alias("score"))
    return scores.withColumn("score", F.col("score") / F.avg("score").over(Window.partitionBy("year", "side")))


def next_exports(advantage: DataFrame) -> DataFrame:
    """How close each country is to the categories it isn't strong in, from :func:`advantages`.

    Two categories are near each other when the same countries are strong in both: their proximity is the
    number of those, divided by the number strong in the more common one. ``closeness`` is the part of a
    category's proximities that lies in what the country is already strong in; NULL where no
    category is near it. Sizes are bounded by the number of countries and categories, not by trade rows.
    """
    advantage = stored(advantage.select("year", "country", "category", "advantage"), "advantages")
    strong = advantage.where(F.col("advantage") >= STRONG).select("year", "country", "category")
    holders = strong.groupBy("year", "category").agg(F.count(F.lit(1)).alias("holders"))
    other = strong.withColumnRenamed("category", "other")
    proximity = (
        strong.join(other, ["year", "country"])
        .where("category != other")
        .groupBy("year", "category", "other")
        .agg(F.count(F.lit(1)).alias("both"))
        .join(holders, ["year", "category"])
        .join(holders.select("year", F.col("category").alias("other"), F.col("holders").alias("of_other")), ["year", "other"])
        .select("year", "category", "other", (F.col("both") / F.greatest("holders", "of_other")).alias("proximity"))
        .transform(stored, "proximities")
    )
    near = proximity.groupBy("year", "category").agg(F.sum("proximity").alias("near"))
    reached = (
        proximity.join(strong.withColumnRenamed("category", "other"), ["year", "other"])
        .groupBy("year", "country", "category")
        .agg(F.sum("proximity").alias("reached"))
    )
    pairs = advantage.select("year", "country").distinct().join(advantage.select("year", "category").distinct(), "year")
    return (
        pairs.join(advantage, ["year", "country", "category"], "left")
        .where(F.coalesce("advantage", F.lit(0.0)) < STRONG)
        .join(near, ["year", "category"], "left")
        .join(reached, ["year", "country", "category"], "left")
        .withColumn("share", F.coalesce("reached", F.lit(0.0)) / F.col("near"))
        .select(
            "year", "country", "category",
            F.coalesce("advantage", F.lit(0.0)).alias("advantage"),
            # Sums in another order may leave a share just above 1.
            F.when(F.col("share") > 1, 1.0).otherwise(F.col("share")).alias("closeness"),
        )
    )


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advantages over the typed transaction table, with one spelling per name."""
    return advantages(harmonise_trade_rows(spark, data_dir))


def economic_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complexity scores of the countries and export categories of the typed transaction table."""
    return complexity_scores(comparative_advantage(spark, data_dir).where(F.col("advantage") >= STRONG))


def export_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the typed transaction table that each country could export next."""
    return next_exports(comparative_advantage(spark, data_dir))


# DuckDB statements of the jobs, over a ``trade_rows`` view.
COMPARATIVE_ADVANTAGE_SQL = f"""
WITH e AS (
  SELECT year, country, category, sum(price) AS exports FROM ({HARMONISE_TRADE_ROWS_SQL})
  WHERE country <> '' AND category <> '' AND year IS NOT NULL AND isfinite(price) AND price > 0
    AND commodity_code IS DISTINCT FROM '{ALL_GOODS}' AND {duck_fold('flow')} = 'export'
  GROUP BY ALL
)
SELECT year, country, category, exports,
       (exports / (SELECT sum(exports) FROM e x WHERE x.year = e.year AND x.country = e.country))
       / ((SELECT sum(exports) FROM e x WHERE x.year = e.year AND x.category = e.category)
          / (SELECT sum(exports) FROM e x WHERE x.year = e.year)) AS advantage
FROM e
"""
EXPORT_OPPORTUNITIES_SQL = f"""
WITH a AS ({COMPARATIVE_ADVANTAGE_SQL}),
strong AS (SELECT year, country, category FROM a WHERE advantage >= {STRONG}),
n AS (SELECT year, category, count(*) AS n FROM strong GROUP BY ALL),
proximity AS (
  SELECT x.year, x.category, y.category AS other, count(*) / max(greatest(nx.n, ny.n)) AS p
  FROM strong x JOIN strong y ON x.year = y.year AND x.country = y.country AND x.category <> y.category
  JOIN n nx ON nx.year = x.year AND nx.category = x.category JOIN n ny ON ny.year = y.year AND ny.category = y.category
  GROUP BY ALL
)
SELECT c.year, c.country, k.category, coalesce(a.advantage, 0) AS advantage,
       (SELECT coalesce(sum(p.p), 0) FROM proximity p JOIN strong s ON s.year = p.year AND s.category = p.other
        WHERE p.year = c.year AND p.category = k.category AND s.country = c.country)
       / (SELECT sum(p.p) FROM proximity p WHERE p.year = c.year AND p.category = k.category) AS closeness
FROM (SELECT DISTINCT year, country FROM a) c JOIN (SELECT DISTINCT year, category FROM a) k ON c.year = k.year
LEFT JOIN a ON a.year = c.year AND a.country = c.country AND a.category = k.category
WHERE coalesce(a.advantage, 0) < {STRONG}
"""
