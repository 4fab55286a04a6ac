"""Forecasts of each country's exports and imports, with past forecasts beside what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.figures import country_trade_profile
from tradelens.sinks import files

EARLIER_VALUES = 5  # a series is forecast once it has so many
RECENT_VALUES = 5  # values in the mean of the latest ones
ERROR_YEARS = 20  # forecasts learn from the errors of so many years before
COVERAGE = 0.8  # share of values that ranges are to hold
NORMAL_REACH = 1.2816  # standard deviations that hold this share of a normal distribution
FEW_ERRORS = 10  # so many more errors of 0 keep a correction from resting on a few series
LEAST_SPREAD = 0.01
LARGEST_LOG = 700.0  # its exponential is finite, and that of its negative above 0
STEPS = 20  # reaches are counted in steps of 1 / STEPS of their logarithm
LAST_YEAR = 2**31 - 1  # of the integers that years are stored as

SERIES = ("country", "flow")
GUESSES = ("latest", "recent", "usual")


def _in_range(log: Column) -> Column:
    return F.greatest(F.lit(-LARGEST_LOG), F.least(F.lit(LARGEST_LOG), log))


def _for_later_years(errors: DataFrame) -> DataFrame:
    """Each row once for every year that learns from it."""
    return errors.withColumn("year", F.explode(F.sequence(F.col("year") + 1, F.col("year") + ERROR_YEARS)))


def _guesses(profiles: DataFrame) -> DataFrame:
    """The rows to forecast: ``actual``, its logarithm ``log``, three guesses of it and the ``spread`` of earlier ones."""
    flows = F.expr("stack(2, 'Export', exports, 'Import', imports) AS (flow, actual)")
    values = (
        profiles.select("country", F.col("year").cast("long"), flows).where(F.col("actual") > 0)
        .withColumn("log", _in_range(F.ln("actual")))
    )
    coming = values.groupBy(*SERIES).agg((F.max("year") + 1).alias("year")).where(F.col("year") <= LAST_YEAR)
    in_time = Window.partitionBy(*SERIES).orderBy("year")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    return (
        values.unionByName(coming, allowMissingColumns=True)
        .select(
            *SERIES, "year", "actual", "log",
            F.lag("log").over(in_time).alias("latest"),
            F.avg("log").over(in_time.rowsBetween(-RECENT_VALUES, -1)).alias("recent"),
            F.avg("log").over(earlier).alias("usual"),
            F.greatest(F.stddev_samp("log").over(earlier), F.lit(LEAST_SPREAD)).alias("spread"),
            F.count("log").over(earlier).alias("before"),
        )
        .where(F.col("before") >= EARLIER_VALUES)
    )


def _past_errors(guesses: DataFrame) -> DataFrame:
    """Per year, how far each guess was off in the years before: on average, and squared."""
    errors = {g: F.col("log") - F.col(g) for g in GUESSES}
    by_year = guesses.where(F.col("log").isNotNull()).groupBy("year").agg(
        F.count("*").alias("n"),
        *(F.sum(e).alias(f"{g}_sum") for g, e in errors.items()),
        *(F.sum(e * e).alias(f"{g}_squares") for g, e in errors.items()),
    )
    learnt = _for_later_years(by_year).groupBy("year")
    return learnt.agg(
        *((F.sum(f"{g}_sum") / (F.sum("n") + FEW_ERRORS)).alias(f"{g}_off") for g in GUESSES),
        *((F.sum(f"{g}_squares") / F.sum("n")).alias(f"{g}_error") for g in GUESSES),
    )


def _reaches(expected: DataFrame) -> DataFrame:
    """Per year, the number of spreads within which the share ``COVERAGE`` of the forecasts before came true."""
    missed_by = F.greatest(F.abs(F.col("log") - F.col("expected")) / F.col("spread"), F.lit(1e-6))
    steps = (
        expected.where(F.col("log").isNotNull())
        .groupBy("year", F.ceil(F.ln(missed_by) * STEPS).alias("step")).agg(F.count("*").alias("n"))
    )
    of_year = Window.partitionBy("year")
    return (
        _for_later_years(steps).groupBy("year", "step").agg(F.sum("n").alias("n"))
        .select("year", "step", F.sum("n").over(of_year.orderBy("step")).alias("within"), F.sum("n").over(of_year).alias("all"))
        # One more than all: the value to come is as likely to be the farthest off as any before.
        .where(F.col("within") >= COVERAGE * (F.col("all") + 1))
        .groupBy("year").agg(F.exp(F.min("step") / STEPS).alias("reach"))
    )


def forecast_trade(profiles: DataFrame) -> DataFrame:
    """Forecasts of exports and imports for the coming year of each country, and for each year that has passed.

    ``profiles`` have one row per country and year with ``exports`` and ``imports``; values that aren't above 0 are
    missing. A year is forecast from at least five earlier values, and only from what was known before it. The forecast
    mixes the latest value, the mean of the latest five and the mean of all (of logarithms). Each counts by how well it did for all
    countries in the 20 years before, and is corrected by how far it was off on average. From ``low`` to
    ``high`` is as wide as would have held 80% of the values of those years, in proportion to how much the
    series varies. ``actual`` is NULL for the coming year.

    What is learnt is summed per year, so its size depends on the number of years and not on that of series.
    """
    guesses = _guesses(profiles).transform(files.stored, "trade-guesses")

    def weight(guess: str) -> Column:
        return F.coalesce(F.pow(F.col(f"{guess}_error") + 1e-6, F.lit(-2.0)), F.lit(1.0))

    mixed = sum(weight(g) * (F.col(g) + F.coalesce(f"{g}_off", F.lit(0.0))) for g in GUESSES)
    expected = guesses.join(_past_errors(guesses), "year", "left").select(
        *SERIES, "year", "actual", "log", "spread", (mixed / sum(weight(g) for g in GUESSES)).alias("expected")
    )
    half = F.coalesce("reach", F.lit(NORMAL_REACH)) * F.col("spread")
    return expected.join(_reaches(expected), "year", "left").select(
        *SERIES, F.col("year").cast("int"), "actual",
        F.exp(_in_range(F.col("expected"))).alias("forecast"),
        F.exp(_in_range(F.col("expected") - half)).alias("low"),
        F.exp(_in_range(F.col("expected") + half)).alias("high"),
    )


def trade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from the trade profiles of the raw feed."""
    return forecast_trade(country_trade_profile(spark, data_dir))
