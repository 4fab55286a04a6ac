"""Grouped aggregates over transaction rows.

All of them are ordinary ``groupBy().agg()`` calls: Spark plans a partial aggregate
before the shuffle and a final one after it, so a hot key (one country holding a large
share of rows) is collapsed on the map side and never lands whole in one task.

Groups are formed with exact, case-sensitive equality. A row whose key is NULL or
whose measure is NULL takes no part, so a group without a valid measure has no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _valid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def count_by(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per combination of key values, as ``transactions``."""
    keys = _keys(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("transactions"))


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str, scale: int | None = None) -> DataFrame:
    """Unweighted mean of ``value`` per key, as ``avg_<value>``.

    The mean is the total over the count of all rows, never a mean of partial means;
    a NaN makes it NaN. With ``scale`` the values are first rounded to that many
    decimals and summed as integers, so that every engine gives the same result
    rounded half up at that scale (see :func:`mean_rounded_by`).
    """
    if scale is not None:
        return mean_rounded_by(df, keys, value, scale)
    keys = _keys(keys)
    return _valid(df, [*keys, value]).groupBy(*keys).agg(F.avg(value).alias(f"avg_{value}"))


def mean_rounded_by(df: DataFrame, keys: str | Sequence[str], value: str, scale: int = 2) -> DataFrame:
    """Mean of ``value`` per key on whole units of ``10**-scale``.

    Each finite value is rounded half away from zero to an integer count of units;
    the mean of those integers is rounded half up, then scaled back. NaN and infinite
    values are skipped. Summing integers makes the result independent of the order
    in which partial sums are combined.

    A double of 2**53 units or more has no digits left below one unit, so a group with
    such a value gets its plain mean.
    """
    keys = _keys(keys)
    v = F.col(value)
    factor = 10**scale
    exact = F.abs(v) < 2.0**53 / factor
    units = F.when(exact, F.round(v * factor)).cast("decimal(18,0)")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    summed = _valid(df.where(finite), keys).groupBy(*keys).agg(
        F.sum(units.cast("decimal(38,0)")).alias("_units"),
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(exact).alias("_exact"),
        # Scaled down by a power of two, which loses nothing here, the sum cannot overflow.
        (F.avg(v * 2.0**-64) * 2.0**64).alias("_plain"),
    )
    # floor(total / n + 1/2) == floor((2 total + n) / (2 n)), computed exactly.
    num = F.col("_units") * 2 + F.col("_n")
    den = F.col("_n") * 2
    rounded = ((num - F.pmod(num, den)) / den).cast("double") / F.lit(float(factor))
    return summed.select(*keys, F.when(F.col("_exact"), rounded).otherwise(F.col("_plain")).alias(f"avg_{value}"))


def min_max_by(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Lowest and highest ``value`` per key in one pass, as ``min_<value>`` and
    ``max_<value>``. NaN counts as larger than every number."""
    keys = _keys(keys)
    return (
        _valid(df, [*keys, value])
        .groupBy(*keys)
        .agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))
    )


def group_by_composite(df: DataFrame, keys: Sequence[str] = ("year", "country")) -> DataFrame:
    """Count, price range and amount range per (year, country) in one aggregation.

    Rows need a year and a non-empty country; a range is NULL when the group has no
    valid value of that measure.
    """
    keys = _keys(keys)
    kept = _valid(df, keys).where(F.col("country") != "")
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def labelled_total(df: DataFrame, label: str, *aggs: Column, label_column: str = "label") -> DataFrame:
    """Aggregate the whole input under one constant key.

    Unlike a bare ``agg``, an empty input gives no row at all instead of a row of
    zeros or NULLs.
    """
    return df.groupBy(F.lit(label).alias(label_column)).agg(*aggs)


def approx_distinct_by(
    df: DataFrame, keys: str | Sequence[str], value: str, alias: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct ``value`` per key (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; the sketch per group
    has a fixed size, so memory does not grow with the data. Estimates are at least 1
    for a group that exists.
    """
    keys = _keys(keys)
    est = F.approx_count_distinct(value, rsd)
    return df.groupBy(*keys).agg(F.greatest(est, F.lit(1)).cast("bigint").alias(alias))


def approx_median_by(df: DataFrame, keys: str | Sequence[str], value: str, alias: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of ``value`` per key; the returned value is one of the
    inputs, and its rank is within ``1/accuracy`` of the middle."""
    keys = _keys(keys)
    return df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias(alias))
