"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

A tree halves its shard at the median of the widest dimension until the leaves are small,
and keeps the tight bounding box of each leaf. No vector in a box can score more with a query
than the box's best corner, so a query visits leaves from the highest such bound down and
stops when the bound falls below its k-th best score. Every query first searches its home
shard; the k-th score found there goes with it to all other shards, which can then skip most
leaves at once. The result is exact whatever the bounds save.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed

# Below any score, so that a query without k results yet accepts every vector.
NO_SCORE = np.iinfo(np.int64).min
HITS = "query_id long, vec_id long, score long"


def kd_leaves(vectors: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Row numbers of each leaf, from median splits along the widest dimension."""
    leaves, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        spread = np.ptp(vectors[rows], axis=0) if len(rows) > leaf_rows else np.zeros(1)
        if not spread.any():
            # Small enough, or all equal: equal vectors have a box that is a single point.
            leaves.append(np.sort(rows))
            continue
        middle = len(rows) // 2
        order = np.argpartition(vectors[rows, spread.argmax()], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


def _merge_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, equal scores by smaller id."""
    order = np.lexsort((ids, ~scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_shard(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
    k: int, leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` scores and ids of one shard for each query, none of them below its floor.

    Unused places hold ``NO_SCORE``. A vector with the query's own id is left out.
    """
    # Whole numbers up to 2**53 are exact as doubles, whose products are much faster.
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    kind = np.float64 if float(largest) ** 2 * vectors.shape[1] < 2**53 else np.int64
    by_id = np.argsort(ids, kind="stable")
    vectors, ids, queries = vectors[by_id].astype(kind), ids[by_id], queries.astype(kind)

    leaves = kd_leaves(vectors, leaf_rows)
    low = np.stack([vectors[leaf].min(axis=0) for leaf in leaves])
    high = np.stack([vectors[leaf].max(axis=0) for leaf in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    best = np.full((len(queries), k), NO_SCORE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = visits[active, step]
        needed = np.maximum(best[active, -1], floors[active])
        open_ = bounds[active, leaf_of] >= needed
        active, leaf_of = active[open_], leaf_of[open_]
        if not len(active):
            break
        for leaf in np.unique(leaf_of):
            rows, members = active[leaf_of == leaf], leaves[leaf]
            scores = (queries[rows] @ vectors[members].T).astype(np.int64)
            scores[query_ids[rows][:, None] == ids[members][None, :]] = NO_SCORE
            # Members are in id order, so a stable sort puts the smaller id first.
            top = np.argsort(~scores, axis=1, kind="stable")[:, :k]
            best[rows], best_ids[rows] = _merge_best(
                np.hstack([best[rows], np.take_along_axis(scores, top, 1)]),
                np.hstack([best_ids[rows], ids[members][top]]),
                k,
            )
    best[best < floors[:, None]] = NO_SCORE
    return best, best_ids


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _searcher(k: int, leaf_rows: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return schema.empty_table()
        query_ids = queries["query_id"].to_numpy()
        best, ids = search_shard(
            _matrix(vectors["vector"], len(vectors)), vectors["vec_id"].to_numpy(),
            _matrix(queries["asked"], len(queries)), query_ids, queries["floor"].to_numpy(), k, leaf_rows,
        )
        row, place = np.nonzero(best != NO_SCORE)
        return pa.table([query_ids[row], ids[row, place], best[row, place]], schema=schema)

    return search


def top_k_inner_product(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    shard_rows: int = 20_000,
    min_shards: int = 48,
    block_rows: int = 5_000,
    leaf_rows: int = 64,
) -> DataFrame:
    """For each query row its ``k`` best other rows: query_id, rank (from 1), vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); the rows for which the SQL
    condition ``is_query`` holds are the queries. Only vectors of equal length are compared,
    a row never matches its own id, and equal scores are ranked by smaller id. Rows with a
    NULL id, a NULL or empty vector or a NULL component take no part. Repeated query rows
    give one result. A task holds one shard and one block of queries.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)").select(
        "vec_id", "vector", F.size("vector").alias("length")
    )
    counts = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(is_query)).alias("queries")).first()
    n_shards = max(min_shards, math.ceil(counts["n"] / shard_rows))
    n_blocks = max(1, math.ceil(counts["queries"] / block_rows))
    home_shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int")
    keys = ["length", "shard", "block"]

    sharded = usable.withColumn("shard", home_shard).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    queries = (
        usable.where(is_query)
        .distinct()
        .select(
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("asked"),
            F.col("length").alias("length"),
            home_shard.alias("home"),
            block.alias("block"),
        )
    )

    def search(asked: DataFrame) -> DataFrame:
        return sharded.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_searcher(k, leaf_rows), HITS)

    home = search(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(int(NO_SCORE)))).transform(checkpointed)
    kth = home.groupBy("query_id").agg(
        F.when(F.count("score") >= k, F.min("score")).otherwise(F.lit(int(NO_SCORE))).alias("found")
    )
    elsewhere = (
        queries.join(kth, "query_id", "left")
        .withColumn("floor", F.coalesce("found", F.lit(int(NO_SCORE))))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .where(F.col("shard") != F.col("home"))
    )
    best_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.union(search(elsewhere))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other embeddings for every 50th one, components scaled by 256 and floored."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    table = read_table(spark, data_dir, "embeddings")
    return top_k_inner_product(table.where(finite).select("vec_id", scaled.alias("vector")), "vec_id % 50 = 0")
