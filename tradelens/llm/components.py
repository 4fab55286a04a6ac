"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sinks.files import checkpointed, freeing_shuffles


def _are_stars(links: DataFrame) -> bool:
    """Whether each larger end of ``links`` has one link only, and none is also a smaller end."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(False).alias("centre")).union(
        links.select("b", F.lit(0), F.lit(True))
    )
    links_of = ends.groupBy("node").agg(F.sum("links").alias("links"), F.bool_or("centre").alias("centre"))
    with freeing_shuffles(links.sparkSession):
        return links_of.where("links > 1 OR (links = 1 AND centre)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for the nodes of ``links`` (a, b).

    Alternates large-star and small-star steps until each component is a star around its smallest node:
    every node hands its larger, then its smaller, neighbours on to its smallest one.
    That takes a number of steps logarithmic in the size of the largest component, and none where the links
    are such stars already. Only minima are aggregated, so a node with very many links is no burden. Nodes are
    numbers, not NULL.
    """
    larger_first = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = larger_first.distinct().transform(checkpointed)
    while not _are_stars(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a")
        stars = (
            small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(small.select("a", F.col("root").alias("b")))
            .distinct()
            .transform(checkpointed)
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
