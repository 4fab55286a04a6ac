"""What each filter of a chain removes, for every order of the filters, from one pass over the texts.

Every document either passes or fails each of five filters. So all that can be said of the chain lies in a
tensor of 2 x 2 x 2 x 2 x 2 counts per part of the corpus. The documents removed at a step passed the
filters before it, failed this one, and did either at those after it: a contraction of the tensor with one
selector per axis. All 120 orders are answered from the counts, and no filter is run twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.expressions import whole_text
from tradelens.plans.tables import read_table
from tradelens.sinks.files import stored

# Short, repetitive vocabulary, capitals, symbols, copy of another document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
COPY = FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
# Bytes of UTF-8 that continue a character.
_CONTINUED = bytes(range(0x80, 0xC0))

# Selectors along an axis, whose places are "passes" and "fails".
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
# Parts whose tensors are contracted at once.
PARTS_AT_ONCE = 256


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: the first filter is the lowest bit."""
    words = text.split()  # at ASCII white space
    characters = len(text) - _count(text, _CONTINUED)
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * _count(text, _CAPITALS) > MAX_CAPITALS_PERCENT * characters,
        _count(text, _SYMBOLS) > 0,
    )
    return sum(fail << axis for axis, fail in enumerate(fails))


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails, digests = [], []
        for value in batch["text"]:
            text = value.as_py()
            fails.append(failed_filters(text))
            digests.append(hashlib.sha256(text).digest())
        columns = [batch["id"], batch["part"], pa.array(fails, pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "fails", "digest"])


def outcome_counts(
    docs: DataFrame, labels: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``part``, ``fails`` and the numbers ``n``, ``good`` and ``toxic`` of documents that fail just those filters.

    ``fails`` holds a bit per filter. All documents of one text share their outcome in the first four filters;
    the first of them, by id, passes the fifth and all others fail it. So every document is counted as a copy,
    and the first of each text is then moved: no group of equal texts is ever gathered or joined.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        whole_text(text_col).cast("binary").alias("text"),
    )
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = (
        texts.mapInArrow(_marked, f"id {id_type}, part string, fails int, digest binary")
        .join(known, "id", "left")
        .fillna(0, ["good", "toxic"])
        .transform(stored, "filter-outcomes")
    )
    as_copy = F.col("fails").bitwiseOR(F.lit(1 << COPY))
    every = rows.select("part", as_copy.alias("fails"), F.lit(1).alias("n"), "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")
    moved = first.select("part", "fails", F.lit(1).alias("n"), "good", "toxic").union(
        first.select("part", as_copy, F.lit(-1), -F.col("good"), -F.col("toxic"))
    )
    return every.union(moved).groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def _steps() -> list[tuple[str, int]]:
    return [("".join(order), step) for order in permutations(FILTERS) for step in range(len(FILTERS))]


def _selectors(before: tuple, own: tuple, after: tuple) -> list[np.ndarray]:
    """Per axis, one selector for each step of each order."""
    chosen = np.empty((len(FILTERS), len(_steps()), 2), np.int64)
    for i, (order, step) in enumerate(_steps()):
        for place, name in enumerate(order):
            chosen[FILTERS.index(name), i] = before if place < step else own if place == step else after
    return list(chosen)


def step_measures(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """The :data:`MEASURES` of every step of every order, each as parts x steps.

    ``tensors`` has the axes part, count (all, good, toxic), and then the filters from the last to the first.
    """

    def select(*places: tuple) -> np.ndarray:
        return np.einsum("pnedcba,sa,sb,sc,sd,se->nps", tensors, *_selectors(*places), optimize=True)

    removed, good_lost, toxic_lost = select(PASS, FAIL, ALL)
    own = np.array([FILTERS.index(order[step]) for order, step in _steps()])
    over_orders = np.stack([removed[:, own == axis].sum(axis=1) for axis in range(len(FILTERS))], axis=1)
    return {
        "kept": select(PASS, PASS, ALL)[0],
        "removed": removed,
        "redundant": select(ALL, FAIL, ALL)[0] - removed,
        "unique_fails": select(PASS, FAIL, PASS)[0],
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": over_orders[:, own],
    }


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, steps = zip(*_steps())
    for batch in batches:
        for start in range(0, len(batch), PARTS_AT_ONCE):
            parts = batch.slice(start, PARTS_AT_ONCE)
            tensors = np.zeros((len(parts), 3, 2 ** len(FILTERS)), np.int64)
            for i, cells in enumerate(parts["cells"].to_pylist()):
                for cell in cells:
                    tensors[i, :, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
            measures = step_measures(tensors.reshape(len(parts), 3, *[2] * len(FILTERS)))
            names = parts["part"].take(pa.array(np.repeat(np.arange(len(parts)), len(steps))))
            columns = [names, pa.array(orders * len(parts)), pa.array(np.tile(np.array(steps, np.int32) + 1, len(parts)))]
            columns += [pa.array(measures[m].ravel()) for m in MEASURES]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *MEASURES])


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The :data:`MEASURES` for every part, order of the filters and step, zeros included.

    * ``kept``, ``removed``: documents left after the step, and taken out by it.
    * ``redundant``: documents that fail the step's filter, but were out already.
    * ``unique_fails``: documents that fail only this filter.
    * ``good_lost``, ``toxic_lost``: removed documents with that label.
    * ``shapley``: documents the filter removes, summed over all orders; a fair share of the whole chain.

    Parts are the values of ``part_col``; NULL is the empty string, and so is a NULL text. Repeated rows of the
    smallest id of a text count as copies but for one. ``labels`` may lack documents and may repeat
    them. Without documents there is no part and no row.
    """
    cells = outcome_counts(docs, labels, part_col, id_col, text_col)
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    measures = ", ".join(f"{m} long" for m in MEASURES)
    return by_part.mapInArrow(_audited, f"part string, filter_order string, step int, {measures}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five common filters over ``documents`` by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
