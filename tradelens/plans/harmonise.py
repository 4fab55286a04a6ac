"""One spelling per country and flow, and a category for every commodity that has one.

Reporters write their own name in several cases, which splits one country over several rows of a grouped
report. Here the most frequent spelling of each name replaces the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import fold_case
from tradelens.plans.tables import read_table
from tradelens.sinks.files import stored
from tradelens.sources.records import TRANSACTION_SCHEMA, duck_fold


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def usual_values(rows: DataFrame) -> DataFrame:
    """What to write for each name or code: ``kind``, ``of`` and ``usual``.

    ``kind`` is ``country`` or ``flow``, with each spelling as ``of`` and the most frequent spelling
    of the same name (case ignored) as ``usual``; or ``category``, with a commodity code and its most
    frequent category. On a tie the first by code point wins.

    One pass over ``rows``. Equal values are counted within each task first, so what is shuffled is the
    list of names, however many rows a country has.
    """

    def entry(kind: str, group: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), group.alias("group"), value.alias("value"))

    entries = F.array(
        *(entry(c, fold_case(_text(c)), _text(c)) for c in ("country", "flow")),
        entry("category", _text("commodity_code"), _text("category")),
    )
    counts = (
        rows.select(F.inline(entries))
        .where("kind != 'category' OR (`group` != '' AND value != '')")
        .groupBy("kind", "group", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min(F.struct(-F.col("n"), F.col("value").alias("usual")))["usual"]
    is_category = F.col("kind") == "category"
    usual = counts.groupBy("kind", "group").agg(
        first.alias("usual"), F.collect_set(F.when(~is_category, F.col("value"))).alias("spellings")
    )
    return usual.select("kind", F.explode(F.when(is_category, F.array("group")).otherwise(F.col("spellings"))).alias("of"), "usual")


def harmonise_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with one spelling per country and flow, and empty categories filled in.

    A NULL country or flow becomes empty. Names are the same when they are equal as a whole but for
    case; white space counts. An empty category becomes the usual one of exactly the same commodity
    code, and stays where there is none. All other columns stay, and repeated rows each keep their row.
    Applying this to its own result changes nothing.

    ``rows`` is read twice, so pass a stored table. The list of names is stored too: the planner sends it
    to every task where it is small, and otherwise splits a name that holds most of the rows.
    """
    usual = stored(usual_values(rows), "usual-values")

    def of(kind: str) -> DataFrame:
        return usual.where(F.col("kind") == kind).select(F.col("of").alias(f"_{kind}"), F.col("usual").alias(f"_usual_{kind}"))

    empty = _text("category") == ""
    return (
        rows.withColumns({"country": _text("country"), "flow": _text("flow")})
        .join(of("country"), F.col("country") == F.col("_country"), "left")
        .join(of("flow"), F.col("flow") == F.col("_flow"), "left")
        .join(of("category"), empty & (F.col("commodity_code") == F.col("_category")), "left")
        .withColumns({"country": F.col("_usual_country"), "flow": F.col("_usual_flow")})
        .withColumn("category", F.when(empty, F.coalesce("_usual_category", "category")).otherwise(F.col("category")))
        .select(*rows.columns)
    )


def harmonise_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table with one spelling per name and missing categories filled in."""
    return harmonise_rows(read_table(spark, data_dir, "trade_rows").select(*TRANSACTION_SCHEMA.fieldNames()))


def duck_harmonised(source: str) -> str:
    """DuckDB form of :func:`harmonise_rows` over the table or statement ``source``."""

    def usual(name: str, group: str, where: str = "true") -> str:
        return (
            f"SELECT g, v FROM (SELECT {group} AS g, coalesce({name}, '') AS v, count(*) AS n FROM {source} "
            f"WHERE {where} GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY g ORDER BY n DESC, v) = 1"
        )

    def folded(name: str) -> str:
        return duck_fold(f"coalesce({name}, '')")

    return f"""
SELECT r.* REPLACE (c.v AS country, f.v AS flow,
       CASE WHEN coalesce(r.category, '') = '' THEN coalesce(k.v, r.category) ELSE r.category END AS category)
FROM {source} r
JOIN ({usual('country', folded('country'))}) c ON c.g = {folded('r.country')}
JOIN ({usual('flow', folded('flow'))}) f ON f.g = {folded('r.flow')}
LEFT JOIN ({usual('category', 'commodity_code', "category <> '' AND commodity_code <> ''")}) k ON k.g = r.commodity_code
"""


# DuckDB statement of the job, over a ``trade_rows`` view.
HARMONISE_TRADE_ROWS_SQL = duck_harmonised("trade_rows")
