"""Token ids of a corpus as ORC files in document order, and reading them back.

ORC stores the ids with integer run-length encoding in stripes that are read in parallel. Each
stripe has row indexes, and Bloom filters on the document id, so a reader that looks for some
documents skips all other stripes and row groups by their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradelens.llm.bpe import WordMemory, id_lists, read_tokenizer, text_batches
from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed, scratch_folder

FILE_SCHEMA = "position long, doc_id long, ids array<int>"
# Lower bits of a position count the rows of one file; the upper ones number the files.
_FILE_BITS = 33


class LibraryTokenizer(WordMemory):
    """The ``tokenizers`` library, asked once for each distinct word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}

        decoded = (self._tokenizer.decode([i], skip_special_tokens=False) for i in range(self._tokenizer.get_vocab_size()))
        self._starts_word = np.array([text.startswith(" ") for text in decoded])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words of a space and letters split in a row as they do alone, and the space tells where each
        # begins; one call for all of them costs half as much as one result per word.
        joined = np.fromiter((w[0] == " " and w[1:].isalpha() for w in words), bool, len(words))
        row = np.array(self._tokenizer.encode("".join(compress(words, joined)), add_special_tokens=False).ids, np.int64)
        alone = [e.ids for e in self._tokenizer.encode_batch_fast(list(compress(words, ~joined)), add_special_tokens=False)]
        counts = np.empty(len(words), np.int64)
        counts[joined] = np.diff(np.flatnonzero(self._starts_word[row]), append=len(row))
        counts[~joined] = [len(x) for x in alone]
        ids = np.concatenate([row, np.array([i for x in alone for i in x], np.int64)])
        owner = np.concatenate([np.repeat(np.flatnonzero(mask), counts[mask]) for mask in (joined, ~joined)])
        return counts, ids[np.argsort(owner, kind="stable")]


@lru_cache(maxsize=1)
def _library_tokenizer(tokenizer_json: str) -> LibraryTokenizer:
    return LibraryTokenizer(tokenizer_json)


def write_token_files(
    docs: DataFrame, path: str, end_id: int, text_col: str = "text", tokenizer: str | None = None, stripe_mb: int = 32
) -> None:
    """Write the ids of each whole text, then ``end_id``, in ascending ``doc_id`` order to ``path``.

    Files hold consecutive ranges of documents, and ``position`` ascends through all of them. A
    NULL text counts as empty; NULL ids come first; rows of equal id are ordered by their text.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_tokenizer(content.value)
        for batch, texts in text_batches(batches, "text"):
            ids = [np.append(x, np.int32(end_id)) for x in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], id_lists(ids)], names=["doc_id", "ids"])

    ordered = (
        docs.select("doc_id", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    (
        ordered.mapInArrow(encode, "doc_id long, ids array<int>")
        .select(F.monotonically_increasing_id().alias("position"), "doc_id", "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(stripe_mb << 20))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a filter on ``doc_id`` skips stripes by their statistics and Bloom filters."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_offsets(stored: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers the ids as
    little-endian unsigned 32-bit integers. Running sums are taken within each file and then
    shifted by the totals of the files before, so no task holds more than one file's counts.
    """
    schema = T.StructType.fromDDL("position long, doc_id long, n_tokens long, ids_crc32 long")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["position"], batch["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=schema.names,
            )

    counted = stored.mapInArrow(summarise, schema).withColumn("file", F.shiftright("position", _FILE_BITS)).transform(checkpointed)
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    files = counted.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("files_before"))
    in_file = W.partitionBy("file").orderBy("position").rowsBetween(W.unboundedPreceding, -1)
    return (
        counted.withColumn("rows_before", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("files_before") + F.col("rows_before")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``documents`` into ORC files and describe what reading them back gives."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=2)
    return token_offsets(read_token_files(spark, path))
