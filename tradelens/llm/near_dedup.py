"""Near-duplicate documents by DartMinHash signatures and banded joining.

Darts are thrown at a plane of (element, weight) regions in a random but fixed order. A document
is hit by the darts that fall into its elements, up to each element's weight. Every dart belongs
to one coordinate of the signature, and the earliest hit of each coordinate is kept, so two
documents agree in a coordinate with the probability of their weighted Jaccard similarity. Only
the first few darts per document are ever looked at, however long the signature.

Documents that agree in a whole band of coordinates are candidates. In each bucket of a band, all
members are compared with a leader, never all with each other, and links are confirmed by the exact
similarity of the word shingles. Where a bucket's members did not all join one class, they meet
several new leaders once more.

Leaders join most of a large class with few comparisons, but miss a link between two members that
were never drawn. So an exact search ends the work: two sets of high similarity share one of their
rarest shingles, and all members of different classes that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.bpe import text_batches
from tradelens.llm.components import connected_components
from tradelens.llm.expressions import free_names
from tradelens.llm.suffix_dedup import SEGMENT, SpanHashes
from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed

SHINGLE_WORDS = 5
# 25 bands of 5 coordinates find a pair of similarity 0.8 with a probability of 0.99995.
BANDS, BAND_ROWS = 25, 5
# Leaders drawn at once from a bucket whose members did not all join one class.
NEW_LEADERS = 8
# Holders of one shingle that meet all others of it in one task.
HOLDERS = 512


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """Hash of each lower-cased word, words being runs of characters above U+0020."""
    data = text.lower().encode()
    found, begin = [np.empty(0, np.uint64)], 0
    while begin < len(data):
        end = begin + SEGMENT
        if end < len(data):  # cut a long text between words
            end = max(data.rfind(b, begin, end) for b in (b" ", b"\n", b"\t", b"\r")) + 1 or len(data)
        part = data[begin:end]
        inside = np.frombuffer(part, np.uint8) > 32
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        found.append(SpanHashes(part).of(edges[::2], edges[1::2]))
        begin = end
    return np.concatenate(found)


def shingle_set(text: str) -> np.ndarray:
    """Distinct hashes of all runs of five words; a text of fewer words is one run."""
    words = word_hashes(text)
    runs = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = _mixed(total + words[i : i + runs] + np.uint64(i))
    return np.unique(total)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """Signature of each owner, a row of ``size`` dart ids (0: the owner has no elements).

    ``elements`` are hashes, ``weights`` their positive weights and ``owner`` whose they are.
    Equal elements of one owner must not repeat.
    """
    # A region is cut into slabs of height 1; the last one may be lower than that.
    slabs = np.ceil(weights).astype(np.int64)
    slab = np.arange(slabs.sum()) - np.repeat(np.cumsum(slabs) - slabs, slabs)
    height = np.minimum(np.repeat(weights, slabs) - slab, 1.0)
    key = _mixed(np.repeat(elements, slabs) + _mixed(slab.astype(np.uint64)))
    owner = np.repeat(owner, slabs)
    signature = np.zeros((owners, size), np.uint64)
    total = np.bincount(owner, height, owners)
    # Time within which an owner's darts are expected to hit every coordinate.
    time = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    while len(key):
        live, clock, hits = np.arange(len(key)), np.zeros(len(key)), []
        throw = 0
        while len(live):
            dart = _mixed(key[live] + np.uint64(throw * 0x9E3779B97F4A7C15 % 2**64))
            clock[live] -= np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            live, dart = (x[clock[live] <= time[owner[live]]] for x in (live, dart))
            where = _mixed(dart + np.uint64(1))
            low_enough = (where >> np.uint64(40)).astype(np.float64) * 2.0**-24 < height[live]
            slot = owner[live] * size + (where & np.uint64(0xFFFFFF)).astype(np.int64) % size
            hits.append((slot[low_enough], clock[live][low_enough], dart[low_enough]))
            throw += 1
        slot, at, dart = (np.concatenate(x) for x in zip(*hits))
        order = np.lexsort((at, slot))
        slot, first = np.unique(slot[order], return_index=True)
        signature.ravel()[slot] = dart[order][first] | np.uint64(1)
        # Owners with a coordinate that no dart hit yet wait longer.
        missed = np.flatnonzero((signature == 0).any(axis=1) & (total > 0))
        time[missed] *= 2
        again = np.isin(owner, missed)
        key, owner, height = key[again], owner[again], height[again]
    return signature


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches, "text"):
        sets = [shingle_set(t) for t in texts]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        signature = dart_signatures(np.concatenate(sets), np.ones(len(owner)), owner, len(sets), BANDS * BAND_ROWS)
        filled = np.flatnonzero([len(s) > 0 for s in sets])
        bands = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            bands = _mixed(bands + signature[filled, row::BAND_ROWS])
        nodes = batch["node"].take(pa.array(np.repeat(filled, BANDS)))
        yield pa.RecordBatch.from_arrays([nodes, pa.array(bands.ravel().view(np.int64))], names=["node", "band"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches, "text"):
        sets = [shingle_set(t).tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], names=["node", "shingles"])


def _similar(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["of_a"], batch["of_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    keep.append(False)
                    continue
                joint = np.sort(np.concatenate([x, y]), kind="stable")
                common = np.count_nonzero(joint[1:] == joint[:-1])
                keep.append(common >= threshold * (len(joint) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def near_duplicate_classes(docs: DataFrame, text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``node`` and ``component`` of each distinct text that has near-duplicates among the others.

    A node is the 64-bit hash of a whole text (see :func:`text_node`). Two texts are linked when
    the Jaccard similarity of their sets of five-word shingles reaches ``threshold``; classes are
    the connected components of the links. Texts without words are near nothing.
    """
    texts = docs.select(text_node(text_col).alias("node"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Stored, as signatures cost more than all that follows.
    bands = texts.mapInArrow(_bands, "node long, band long").transform(checkpointed)
    shared = bands.groupBy("band").agg((F.min("node") != F.max("node")).alias("several")).where("several")
    buckets = bands.join(shared.select("band"), "band").distinct().transform(checkpointed)
    near_others = buckets.select("node").distinct()
    shingles = (
        texts.join(near_others, "node", "left_semi").mapInArrow(_shingles, "node long, shingles binary")
        .dropDuplicates(["node"]).transform(checkpointed)
    )

    classes = near_others.select("node", F.col("node").alias("component"))
    for turn in range(2):
        classes = _joined(classes, _similar_pairs(_leader_pairs(buckets, classes, turn), shingles, threshold))
    pairs = _rare_shingle_pairs(_unsettled(buckets, classes), shingles, threshold)
    return _joined(classes, _similar_pairs(pairs, shingles, threshold))


def _joined(classes: DataFrame, found: DataFrame) -> DataFrame:
    """``classes`` after the links ``found`` (a, b) have joined some of them."""
    # Links join whole classes, so the graph is one of the classes so far.
    of_a, of_b = (classes.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    between = found.join(of_a, "a").join(of_b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return (
        classes.join(joined, "component", "left")
        .select("node", F.coalesce("into", "component").alias("component"))
        .transform(checkpointed)
    )


def _unsettled(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``buckets`` whose bucket holds more than one class, with each member's ``component``."""
    members = buckets.join(classes, "node")
    mixed = members.groupBy("band").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed")
    return members.join(mixed.select("band"), "band")


def _leader_pairs(buckets: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Members of each bucket with leaders of other classes, as distinct pairs (a, b).

    The first turn has one leader per bucket, the same one in most buckets of a class. Later
    turns draw several new ones from each bucket that still holds more than one class.
    """
    draws = F.array(*(F.lit(turn * NEW_LEADERS + i) for i in range(NEW_LEADERS if turn else 1)))
    here = _unsettled(buckets, classes).withColumn("draw", F.explode(draws))
    leaders = here.groupBy("band", "draw").agg(
        F.min(F.struct(F.xxhash64("node", "draw"), "node", F.col("component").alias("its"))).alias("leader")
    )
    return (
        here.join(leaders, ["band", "draw"])
        .where(F.col("component") != F.col("leader.its"))
        .select(F.greatest("node", "leader.node").alias("a"), F.least("node", "leader.node").alias("b"))
        .distinct()
    )


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            sets = [np.frombuffer(s.as_buffer(), np.int64) for s in part["shingles"]]
            sizes = np.array([len(s) for s in sets], np.int32)
            owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
            columns = [part["node"].take(owner), part["component"].take(owner), pa.array(sizes).take(owner)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate(sets))], names=["node", "component", "size", "shingle"]
            )


def _rare_shingle_pairs(members: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of ``members`` in different classes that can reach the similarity.

    Each set is put in one common order, rarest shingles first. Two similar sets have their first
    common shingle so early in both that enough shingles follow it; only such pairs are returned.
    """
    sets = shingles.join(members.select("node", "component").distinct(), "node").select("node", "component", "shingles")
    held = sets.mapInArrow(_exploded, "node long, component long, size int, shingle long").transform(checkpointed)
    # Shingles of one holder link nothing. They come first in the order, so their number is enough.
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").transform(checkpointed)
    ordered = (
        held.join(holders, "shingle")
        .groupBy("node", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    )
    # ``left`` counts the shingles from each one to the end of its set; a little slack covers rounding.
    early = (
        ordered.select("node", "component", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("at", "s"))
        .select("node", "component", "size", "s.*", (F.col("n_shared") - F.col("at")).alias("left"))
        .where(F.col("left") >= threshold * F.col("size") - 1e-6)
        .transform(checkpointed)
    )
    # The holders of a common shingle are dealt to several tasks, each of which sees all others.
    parts = F.ceil(F.col("holders") / HOLDERS).cast("int")
    one = early.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).alias("x")
    other = early.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("y")
    enough = threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) - 1e-6
    return (
        one.join(
            other,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.part") == F.col("y.part"))
            & (F.col("x.node") > F.col("y.node"))
            & (F.col("x.component") != F.col("y.component"))
            & (F.least("x.left", "y.left") >= enough),
        )
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )


def _similar_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets reach the similarity."""
    return (
        pairs.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b")
        .mapInArrow(_similar(threshold), "a long, b long")
        .transform(checkpointed)
    )


def text_node(text_col: str = "text") -> Column:
    """The number that stands for a whole text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def class_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``: its id as ``id``, its text's ``node``, and ``class``.

    Rows share a class when their texts are equal or near-duplicates, directly or by way of others.
    Rows without words are equal or apart. Repeated rows each keep their row.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_node(text_col).alias("node"))
    classes = near_duplicate_classes(docs, text_col, threshold)
    return rows.join(classes, "node", "left").select("id", "node", F.coalesce("component", "node").alias("class"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with only one row of each class of near-duplicates, the one of smallest id."""
    kept = class_members(docs, id_col, text_col, threshold).groupBy("class").agg(F.min(F.struct("id", "node")).alias("kept"))
    # The join and the removal of repeated rows go by the same two keys, so texts are shuffled once.
    keys = free_names(docs, "node", "row")
    kept = kept.select(F.col("kept.node").alias(keys[0]), F.xxhash64("kept.id", "kept.node").alias(keys[1]))
    marks = text_node(text_col), F.xxhash64(F.col(id_col), text_node(text_col))
    return docs.withColumns(dict(zip(keys, marks))).join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its class of near-duplicates, named by the smallest doc_id in it."""
    members = class_members(read_table(spark, data_dir, "documents")).transform(checkpointed)
    names = members.groupBy("class").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members.join(names, "class").select(F.col("id").alias("doc_id"), "class_id", "class_size")
