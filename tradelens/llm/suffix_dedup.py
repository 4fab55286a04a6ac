"""Remove text that occurs elsewhere, by a depth-limited radix sort of suffixes.

Two suffixes that agree in their first ``length`` bytes start the same repeated window; how they
continue doesn't matter. So suffixes are only sorted that deep, by passes from the coarsest digit
to the finest, and a group that a pass leaves with one suffix drops out:

1. Every window names an anchor, the place of its smallest short hash. Equal windows have equal
   anchors at equal distance, so the windows of one anchor are sorted as one suffix range, first by
   the anchor's bytes, then by all bytes of the range.
2. Ranges that share the anchor but not the whole range (where a repeated passage begins or ends)
   are sorted window by window through all ``length`` bytes.

The groups that remain are exactly the repeated windows. Digits are hashes of their bytes, and two
windows only count as equal when the digits of both passes agree, 96 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.bpe import text_batches, with_fields
from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed, release_finished_shuffles

# Window starts handled at once in a long text, and the bits that hold a position among them.
SEGMENT, POSITION_BITS = 1 << 20, 21
# Share of a window that anchors are made of. Larger anchors mean more ranges in the first pass
# and fewer windows in the second.
ANCHOR_SHARE = 0.5
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte, and the powers of the hash's base and of its inverse."""
    of_byte = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.full(size, pow(_BASE, e, 2**64), np.uint64) for e in (1, -1)]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return of_byte, *powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """Hashes of any spans of some bytes, from running sums."""

    def __init__(self, data: bytes):
        # Room for a whole segment and its last window, so the tables are made once.
        of_byte, self._powers, self._inverse = _tables(max(SEGMENT * 2, 1 << (len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(of_byte[np.frombuffer(data, np.uint8)] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, size: int) -> np.ndarray:
        n = len(self._sums) - size
        return _mixed((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values, from running minima of blocks of that size."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks, n = padded.reshape(-1, size), len(values) - size + 1
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[size - 1 : size - 1 + n])


def suffix_ranges(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of ``data`` by anchor: first starts, counts, anchor hashes and range hashes.

    The range hash covers all bytes of the range's windows and their distance to the anchor.
    """
    anchor = max(1, int(length * ANCHOR_SHARE))
    for begin in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = data[begin : begin + SEGMENT + length - 1]
        hashes = SpanHashes(part)
        rolled = hashes.rolling(anchor)
        low = np.uint64((1 << POSITION_BITS) - 1)
        # The leftmost of equal hashes wins, as positions fill the low bits.
        smallest = _window_minimum((rolled & ~low) | np.arange(len(rolled), dtype=np.uint64), length - anchor + 1)
        at = (smallest & low).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        counts = np.diff(first, append=len(at))
        inner = rolled[at[first]]
        outer = _mixed(hashes.of(first, first + counts - 1 + length) ^ (at[first] - first).astype(np.uint64))
        yield first + begin, counts, inner, outer


def _ranges_table(length: int):
    schema = T.StructType.fromDDL("_id long, _mark int, first int, n int, inner long, outer long")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            found = [(i, r) for i, text in enumerate(texts) for r in suffix_ranges(text.encode(), length)]
            if not found:
                continue
            row = np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])
            first, counts, inner, outer = (np.concatenate(x) for x in zip(*(r for _, r in found)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_id"].take(pa.array(row)), batch["_mark"].take(pa.array(row)),
                    pa.array(first, pa.int32()), pa.array(counts, pa.int32()),
                    pa.array(inner.view(np.int64)), pa.array(outer.view(np.int64)),
                ],
                names=schema.names,
            )

    return ranges, schema


def _windows_table(length: int, text_col: str):
    schema = T.StructType.fromDDL("_id long, _mark int, start int, known boolean, digit long, anchor int")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text_col):
            for i, (text, ranges) in enumerate(zip(texts, batch["_ranges"].to_pylist())):
                asked = sorted((r["first"], r["n"], r["repeated"], r["inner"]) for r in ranges or () if r["open"])
                data = text.encode() if asked else b""
                for begin in range(0, len(data), SEGMENT):
                    own = [r for r in asked if begin <= r[0] < begin + SEGMENT]
                    if not own:
                        continue
                    counts = np.array([r[1] for r in own])
                    starts = np.repeat([r[0] - begin - (c - k) for r, c, k in zip(own, np.cumsum(counts), counts)], counts)
                    starts += np.arange(len(starts))
                    digits = SpanHashes(data[begin : begin + SEGMENT + length - 1]).of(starts, starts + length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(batch["_id"][i], len(starts)), pa.repeat(batch["_mark"][i], len(starts)),
                            pa.array(starts + begin, pa.int32()), pa.array(np.repeat([r[2] for r in own], counts)),
                            pa.array(digits.view(np.int64)),
                            pa.array(np.repeat(np.array([r[3] for r in own]), counts).astype(np.int32)),
                        ],
                        names=schema.names,
                    )

    return windows, schema


def covered_bytes(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a window that begins in one of the given ranges of starts."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def _whole_characters(data: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``out``, extended to all bytes of each UTF-8 character that it touches."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return (np.bincount(character, out) > 0)[character]


def _without_repeats(length: int, text_col: str, schema: T.StructType, kept: list[str], whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text_col):
            rest, removed, spans, sizes = [], [], [], []
            for text, ranges, starts in zip(texts, batch["_ranges"].to_pylist(), batch["_starts"].to_pylist()):
                data = text.encode()
                found = [(r["first"], r["n"]) for r in ranges or () if r["repeated"]] + [(s, 1) for s in starts or ()]
                if found:
                    first, counts = np.array(found).T
                    out = covered_bytes(len(data), first, counts, length)
                    content = np.frombuffer(data, np.uint8)
                    if whole_characters:
                        out = _whole_characters(content, out)
                    rest.append(content[~out].tobytes())
                    spans.append(int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)))
                else:
                    rest.append(data)
                    spans.append(0)
                sizes.append(len(data))
                removed.append(len(data) - len(rest[-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in kept), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()), pa.array(rest, pa.binary()),
                ],
                names=schema.names,
            )

    return remove


def remove_repeated_text(
    docs: DataFrame, length: int = 200, text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """``docs`` with every byte removed that a window of ``length`` bytes covers which also starts elsewhere.

    Adds n_bytes, n_removed, n_spans (removed runs) and ``kept``, the remaining bytes in a row.
    Windows lie within one text, as UTF-8; elsewhere is any other place in any row, the same text
    included, so of repeated rows none keeps a window. All windows are judged on the input. A NULL
    text counts as empty. With ``whole_characters`` the other bytes of a character that a removed run
    touches go too, so that ``kept`` is always text. Existing columns of these names are replaced; names must be unique
    and must not be ``_id``, ``_mark``, ``_ranges`` or ``_starts``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Identifies a row by its text, whatever columns it has; equal texts have equal results.
    rows = docs.withColumns({"_id": F.xxhash64(text), "_mark": F.hash(text, F.length(text))})
    ranges, schema = _ranges_table(length)
    suffixes = rows.select("_id", "_mark", text.alias("text")).mapInArrow(ranges, schema)

    shared = suffixes.groupBy("inner").agg(F.count(F.lit(1)).alias("n_ranges")).where("n_ranges > 1").select("inner")
    grouped = suffixes.join(shared, "inner").transform(checkpointed)
    here = F.struct("_id", "_mark", "first")
    whole = grouped.groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("copies"), F.min(here).alias("one"))
    variants = whole.groupBy("inner").agg(F.count(F.lit(1)).alias("variants"))
    # Of ranges that repeat as a whole, one stands for all in the comparison with the others.
    by_text = (
        grouped.join(whole, ["inner", "outer"])
        .join(variants, "inner")
        .withColumn("repeated", F.col("copies") > 1)
        .withColumn("open", (F.col("variants") > 1) & (F.col("one") == here))
        .where("repeated OR open")
        .groupBy("_id", "_mark")
        .agg(F.collect_set(F.struct("first", "n", "inner", "repeated", "open")).alias("_ranges"))
        .transform(checkpointed)
    )
    release_finished_shuffles(docs.sparkSession)

    with_ranges = rows.join(by_text, ["_id", "_mark"], "left")
    asked, schema = _windows_table(length, text_col)
    windows = with_ranges.mapInArrow(asked, schema)
    twice = windows.groupBy("digit", "anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digit", "anchor")
    starts = (
        windows.where("NOT known")
        .join(twice, ["digit", "anchor"])
        .groupBy("_id", "_mark")
        .agg(F.collect_set("start").alias("_starts"))
        .transform(checkpointed)
    )
    # The texts are shuffled again for the result; what the windows took need not stay until then.
    release_finished_shuffles(docs.sparkSession)

    new = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    schema = with_fields(docs, *new)
    kept = [f.name for f in schema][: -len(new)]
    return with_ranges.join(starts, ["_id", "_mark"], "left").mapInArrow(
        _without_repeats(length, text_col, schema, kept, whole_characters), schema
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated runs of 200 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
