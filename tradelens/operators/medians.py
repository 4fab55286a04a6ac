"""The exact median of a measure per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices of each doubling of the values; one slice spans about one percent of a value.
SLICES_PER_DOUBLING = 64


def exact_median_by(rows: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """The exact median of the positive doubles in ``value`` per exact ``keys``, as ``alias``.

    With an even number of rows it is the mean of the two middle ones. Rows with a NULL key or value
    take no part, and NaN counts as the largest value.

    The built-in exact median gathers all values of a group in one task. Here equal values are counted
    first, then cut into narrow slices on a logarithmic scale. The counts per slice tell which
    slices hold the middle ranks, and only their values are put in order. A group with
    most of the rows is thus spread over all tasks until about its middle percent is left.
    """
    keys = list(keys)
    counted = (
        rows.dropna(subset=[*keys, value])
        .groupBy(*keys, F.col(value).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        # A ratio may be rounded to zero or infinity; the outermost slices take it.
        .withColumn("_doublings", F.least(F.greatest(F.log2("_value"), F.lit(-1100.0)), F.lit(1100.0)))
        .withColumn("_slice", F.floor(F.col("_doublings") * SLICES_PER_DOUBLING))
    )
    group = Window.partitionBy(*keys)
    middle = (
        counted.groupBy(*keys, "_slice")
        .agg(F.sum("_n").alias("_in_slice"))
        .withColumn("_before", F.sum("_in_slice").over(group.orderBy("_slice")) - F.col("_in_slice"))
        .withColumn("_total", F.sum("_in_slice").over(group))
        .withColumn("_lower", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_upper", F.floor(F.col("_total") / 2) + 1)
        .where("_before < _upper AND _before + _in_slice >= _lower")
        .drop("_in_slice", "_total")
    )
    in_order = Window.partitionBy(*keys, "_slice").orderBy("_value")
    ranked = counted.join(middle, [*keys, "_slice"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(in_order))

    def at(rank: str):
        return F.max(F.when((F.col("_upto") >= F.col(rank)) & (F.col("_upto") - F.col("_n") < F.col(rank)), F.col("_value")))

    return ranked.groupBy(*keys).agg(((at("_lower") + at("_upper")) / 2).alias(alias))
