"""Mix the sources of a corpus to target weights, within a token budget.

Sources form a tree, for example domain, language, source. The budget flows from the root to
the leaves in proportion to the weights. A node can take no more than its documents hold in the
epochs allowed; what it cannot take goes to its siblings, and only what all siblings together
cannot take goes back up to the siblings of their parent.

Each leaf then reads its documents in a seeded order per epoch: as many whole epochs as its
budget covers, and of one more epoch the longest prefix that fits. The end of that prefix is
found by radix selection on the order's hash, from sums per digit, so no task ever sorts a leaf
and the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.expressions import whole_text
from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed, stored

# Places in an epoch's order are 63-bit hashes; three digits of 8 bits leave a few rows at most.
_PLACE_BITS, _DIGIT_BITS, _DIGITS = 63, 8, 3


def approximate_tokens(text: Column) -> Column:
    """Words and punctuation marks, a stand-in for the tokens of any tokenizer."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long")


def _place(order: Column, epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(order, epoch), 64 - _PLACE_BITS)


def share_budget(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its child rows by ``weight``, up to their ``capacity``.

    Adds ``share``. Children are filled from the smallest capacity per weight up; those that are
    not full all get the same amount per weight. A child of weight 0 gets nothing.
    """
    siblings = W.partitionBy(*parents)
    by_need = siblings.orderBy("fills_at", "capacity", "weight")
    before = by_need.rowsBetween(W.unboundedPreceding, -1)
    rest = by_need.rowsBetween(0, W.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.nullif(
        F.sum("weight").over(rest), F.lit(0.0)
    )
    return (
        nodes.withColumn(
            "fills_at", F.when(F.col("weight") > 0, F.try_divide("capacity", "weight")).otherwise(F.lit(float("inf")))
        )
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(siblings))
        .withColumn(
            "share",
            F.when(F.col("weight") <= 0, 0.0).otherwise(
                F.least(F.col("capacity").cast("double"), F.coalesce(F.col("weight") * F.col("level"), "capacity"))
            ),
        )
        .drop("fills_at", "level")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: float, max_epochs: int
) -> DataFrame:
    """The columns of ``leaves`` (the ``levels`` and ``tokens``) and each leaf's ``budget`` in tokens.

    ``weights`` has a mapping per level from the level's value to its weight among its siblings;
    values that it doesn't name weigh 1. A node can take what its leaves can; one of weight 0 takes
    nothing, nor does anything below it.
    """
    shares = leaves.select(*levels, "tokens", F.lit(float(budget)).alias("budget"))
    weight = [
        F.coalesce(*(F.when(F.col(level) == value, F.lit(float(w))) for value, w in by_value.items()), F.lit(1.0))
        for level, by_value in zip(levels, weights, strict=True)
    ]
    for depth in range(1, len(levels) + 1):
        node, parents = list(levels[:depth]), list(levels[: depth - 1])
        is_open = F.lit(True)
        for below in weight[depth:]:
            is_open &= below > 0
        nodes = shares.groupBy(*node).agg(
            (F.sum(F.when(is_open, F.col("tokens")).otherwise(0)) * max_epochs).alias("capacity"),
            F.first("budget").alias("budget"),
        )
        nodes = share_budget(nodes.withColumn("weight", weight[depth - 1]), parents)
        shares = _join_null_safe(shares.drop("budget"), nodes.select(*node, F.col("share").alias("budget")), node)
    return shares


def _join_null_safe(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``other``, where NULL keys equal each other."""
    renamed = other.select(*(F.col(c).alias(f"_{c}" if c in keys else c) for c in other.columns))
    condition = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(renamed, condition, how).drop(*(f"_{k}" for k in keys))


def _prefix_ends(places: DataFrame, plan: DataFrame, levels: Sequence[str]) -> DataFrame:
    """The last place taken of each leaf's partial epoch, as ``last_place``.

    ``places`` has a row per document with the levels, ``place`` and ``tokens``; ``plan`` has a row
    per leaf with the tokens that are left for the partial epoch in ``rest``. Documents at equal
    places are taken together.
    """
    bounds = plan.select(*levels, "rest", F.lit(0).cast("long").alias("prefix"))
    by_leaf = W.partitionBy(*levels)
    for digit in range(1, _DIGITS + 1):
        shift = _PLACE_BITS - digit * _DIGIT_BITS
        inside = _join_null_safe(places, bounds, levels).where(
            F.shiftright("place", shift + _DIGIT_BITS) == F.col("prefix")
        )
        sums = inside.groupBy(*levels, "rest", F.shiftright("place", shift).alias("prefix")).agg(
            F.sum("tokens").alias("tokens")
        )
        upto = F.sum("tokens").over(by_leaf.orderBy("prefix"))
        # The first digit that does not fit whole holds the end of the prefix.
        bounds = (
            sums.withColumn("upto", upto)
            .where(F.col("upto") > F.col("rest"))
            .groupBy(*levels)
            .agg(F.min_by(F.struct((F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest"), "prefix"), "prefix").alias("b"))
            .select(*levels, "b.rest", "b.prefix")
            .transform(checkpointed)
        )
    shift = _PLACE_BITS - _DIGITS * _DIGIT_BITS
    last = _join_null_safe(places, bounds, levels).where(F.shiftright("place", shift) == F.col("prefix"))
    upto = F.sum("tokens").over(by_leaf.orderBy("place"))
    return (
        last.withColumn("upto", upto)
        .groupBy(*levels, "prefix")
        .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("last"))
        .select(*levels, F.coalesce("last", F.shiftleft("prefix", shift) - 1).alias("last_place"))
    )


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    text_col: str = "text",
    id_col: str = "doc_id",
    budget_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """The documents of the mixture: ``doc`` (a struct of the row), the levels, ``n_tokens``, ``epoch``.

    ``levels`` names the tree's levels from the root down, each with its column; NULL is a value
    like any other. ``budget_tokens`` defaults to the tokens of all documents. A document comes
    once per epoch that takes it, ``epoch`` counting from 0. Equal rows share one place in the order
    and are taken together. Documents without tokens (NULL or empty text) ride along with their
    neighbours in the order; a leaf of only such documents gives none.
    """
    names = list(levels)
    text = whole_text(text_col)
    rows = docs.select(
        F.struct("*").alias("doc"),
        *(column.cast("string").alias(name) for name, column in levels.items()),
        approximate_tokens(text).alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("order"),
    )
    counted = rows.select(*names, F.col("n_tokens").alias("tokens"), "order").transform(checkpointed)
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")).transform(checkpointed)
    budget = (leaves.agg(F.sum("tokens")).first()[0] or 0) if budget_tokens is None else budget_tokens
    epochs = F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)))
    plan = (
        leaf_budgets(leaves, names, weights, budget, max_epochs)
        # Shares are sums of doubles; a whole epoch must not fail by a rounding error.
        .withColumn("budget", F.floor(F.col("budget") + 0.001))
        .withColumn("epochs", F.coalesce(epochs, F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
        .transform(stored, "mixing-plan")
    )
    places = _join_null_safe(counted, plan.select(*names, "epochs"), names).select(
        *names, "tokens", _place(F.col("order"), F.col("epochs")).alias("place")
    )
    ends = _prefix_ends(places, plan, names)
    plan = _join_null_safe(plan.select(*names, "epochs", "rest"), ends, names, "left").transform(stored, "mixing-plan")

    in_prefix = (F.col("rest") > 0) & (_place(F.col("order"), F.col("epochs")) <= F.col("last_place"))
    taken = F.col("epochs") + F.when(in_prefix, 1).otherwise(0)
    return (
        _join_null_safe(rows, plan, names)
        .withColumn("taken", taken)
        .where(F.col("taken") > 0)
        .select("doc", *names, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("epoch"))
    )


# Sources by domain; all others are "other".
DOMAINS = {"crawl": ("src0",), "reference": ("src1", "src2", "src3", "src4")}
WEIGHTS = (
    {"crawl": 0.4, "reference": 0.3, "other": 0.3},
    {"en": 0.7, "de": 0.1, "fr": 0.1, "es": 0.1},
    {},
)


def document_levels() -> dict[str, Column]:
    """Domain, language and source of a row of ``documents``."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "language": F.col("lang"), "origin": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` mixed to the target weights, one row per document and epoch."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), document_levels(), WEIGHTS)
    return mixed.select("doc.doc_id", "domain", "language", F.col("origin").alias("source"), "n_tokens", "epoch")
