"""A prefix trie of conversations: which turns many conversations begin with, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are cut into blocks of a fixed number of
turns, and a block is named by a hash of all turns up to its end. Conversations are grouped by whole blocks first,
so a beginning shared by very many of them soon is one row per block. Only where a node is followed by several
different blocks can conversations part inside one, and only there are the single turns grouped.

Sums over subtrees need no walk over the trie. Each node belongs to its smallest conversation, and
the nodes of one conversation form one unbroken part of its path. The nodes below any node are
therefore those its members own, which takes one more grouping of the same kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.large_groups import join_groups
from tradelens.sinks.files import stored

# Turns of a block.
BLOCK_TURNS = 4


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def conversation_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation and block: ``above``, ``through`` (the nodes before and at its end) and its ``turns``.

    A node is 128 bits: two hashes of every turn with its place, each combined over all turns so far. Texts are
    hashed before the rows are shuffled. The root is a block of its own, without turns.
    """
    hashed = turns.select(
        "conv_id", "turn", F.octet_length(_text("text")).cast("long").alias("bytes"),
        F.xxhash64(_text("role"), _text("text")).alias("x"), F.xxhash64(_text("text"), _text("role")).alias("y"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("long"))
    placed = placed.withColumns({c: F.xxhash64("depth", c) for c in "xy"})
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    nodes = placed.withColumns({f"all_{c}": F.bit_xor(c).over(so_far) for c in "xy"}).select(
        "conv_id", "depth", "bytes",
        F.struct(F.col("all_x").alias("x"), F.col("all_y").alias("y")).alias("node"),
        F.struct(F.col("all_x").bitwiseXOR(F.col("x")).alias("x"), F.col("all_y").bitwiseXOR(F.col("y")).alias("y")).alias("parent"),
    )
    blocks = nodes.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "parent", "bytes"))).alias("turns")
    )
    root = F.expr("named_struct('x', 0L, 'y', 0L)")
    top = F.struct(F.lit(0).cast("long").alias("depth"), root.alias("node"), F.when(F.lit(False), root).alias("parent"), F.lit(0).cast("long").alias("bytes"))
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(-1).cast("long"), F.array(top))
    return blocks.union(roots).select(
        "conv_id", "block", "turns",
        F.get("turns", F.lit(0))["parent"].alias("above"), F.element_at("turns", -1)["node"].alias("through"),
    )


def _by_node(blocks: DataFrame, **combine: Callable[[str], Column]) -> DataFrame:
    """One row per node: ``node``, ``parent``, ``depth``, ``bytes`` and the ``combine`` columns of ``blocks`` over its members."""

    def combined() -> list[Column]:
        return [function(name).alias(name) for name, function in combine.items()]

    whole = (
        blocks.groupBy("through")
        .agg(F.any_value("above").alias("above"), F.any_value("turns").alias("turns"), *combined())
        .transform(stored, "conversation-blocks")
    )
    # Where only one block follows, all conversations that go on agree in each of its turns.
    only = whole.groupBy("above").agg(F.count(F.lit(1)).alias("n"), F.min("through").alias("through")).where("n = 1")
    marked = whole.join(only.select("through", F.lit(True).alias("agreed")), "through", "left")
    turns = marked.select("agreed", *combine, F.inline("turns"))
    columns = ["node", "parent", "depth", "bytes"]
    parted = turns.where("agreed IS NULL").groupBy(*columns).agg(*combined())
    return turns.where("agreed").select(*columns, *combine).union(parted)


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """One row per node of the trie of :func:`conversation_blocks`.

    ``conv_id`` is the smallest member, a member being a conversation that begins with the node's turns;
    ``n_convs`` counts them, ``n_children`` the nodes one turn further, and ``n_leaves`` the nodes without
    children in the subtree, the node itself included. ``saved_tokens`` is what the subtree saves when every shared turn
    is kept once: for each node, the bytes of its last turn's text times its members but for one. ``parent``
    and ``parent_conv_id`` are NULL for the root. Without conversations there is no node.
    """
    nodes = _by_node(blocks.withColumn("n_convs", F.lit(1)), n_convs=F.sum, conv_id=F.min).transform(stored, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    owner = Window.partitionBy("conv_id")
    downwards = owner.orderBy(F.desc("depth"))
    own = {"saved": (F.col("n_convs") - 1) * F.col("bytes"), "leaves": (F.col("n_children") == 0).cast("long")}
    owned = (
        nodes.join(children, "node", "left").fillna(0, ["n_children"])
        .withColumns(own)
        .withColumns({f"{c}_from_here": F.sum(c).over(downwards) for c in own} | {f"{c}_in_all": F.sum(c).over(owner) for c in own})
        .transform(stored, "trie-owners")
    )
    owners = owned.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in own))
    by_members = _by_node(blocks.join(owners, "conv_id"), saved=F.sum, leaves=F.sum)
    # Of the node's own conversation only the part from here on lies below it; all other members own nothing above.
    summed = owned.drop(*own).join(by_members.select("node", *own), "node").withColumns(
        {c: F.col(c) - F.col(f"{c}_in_all") + F.col(f"{c}_from_here") for c in own}
    )
    trie = summed.select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
    ).transform(stored, "trie")
    parents = trie.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings")
    )
    below_root = join_groups(trie.where("parent IS NOT NULL"), parents, ["parent"], "siblings").drop("siblings")
    root = trie.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below_root.unionByName(root)


def conversation_ends(blocks: DataFrame) -> DataFrame:
    """The ``node`` at which each ``conv_id`` ends."""
    return blocks.groupBy("conv_id").agg(F.max_by("through", "block").alias("node"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; its rows follow each other. No list is ever held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        x, y, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("x", "y", "conv_id"))
        starts = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])]) if len(x) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(x)]):
            joined = ",".join(map(str, ids[start:end].tolist()))
            if (x[start], y[start]) == node:
                digest.update(f",{joined}".encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (x[start], y[start]), hashlib.sha256(joined.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    xs, ys, digests = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(xs, pa.int64()), pa.array(ys, pa.int64()), pa.array(digests, pa.string())], names=["x", "y", "ends_sha256"]
    )


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), without their internal names.

    Turns are in the order of ``turn``, NULL first, and equal ones in an order that depends on their content
    alone. A NULL role or text is empty. ``conversations`` lists all ``conv_id``, those without turns included;
    repeated ones count once. ``ends_sha256`` is the hash of the comma-joined ids of the conversations that end at the
    node, in ascending order. Other columns are described at :func:`prefix_trie`.
    """
    blocks = stored(conversation_blocks(turns, conversations), "conversation-turns")
    ends = (
        conversation_ends(blocks).select("node.x", "node.y", "conv_id")
        .repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
        .mapInArrow(_list_digests, "x long, y long, ends_sha256 string")
        .select(F.struct("x", "y").alias("node"), "ends_sha256")
    )
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return prefix_trie(blocks).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
