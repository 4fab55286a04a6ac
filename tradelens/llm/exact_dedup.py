"""Exact duplicates by an extendible-hash index on shared files.

The index holds every distinct text once, under the 64-bit hash of the text. A bucket is a range of hashes
that begin with the same bits. An overfull bucket is split by one more bit, which doubles the directory
of hash beginnings, until no bucket is overfull. One task owns a bucket: it reads the bucket's texts in the
order of their hashes, chains texts of equal hash and compares them byte by byte, so two texts
whose hashes collide stay apart.

Copies of one text can't be split by hash. So tasks that read the documents join equal texts, again by
comparing bytes, before they send them to the owner. An owner sees a text about once per reading task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.expressions import whole_text
from tradelens.llm.large_groups import join_groups
from tradelens.plans.tables import read_table
from tradelens.sinks.files import scratch_folder, stored

# Distinct texts that a bucket holds before it is split.
BUCKET_TEXTS = 16_384
# First bits of a hash by which the directory can tell buckets apart.
DIRECTORY_BITS = 20
# Bytes of texts that a task holds to join copies, and that it hands on at once.
HELD_BYTES = 32 << 20


def bucket_directory(keys: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> tuple[DataFrame, int]:
    """The ``bucket`` of every ``cell``, and how many first bits of a ``key`` make a cell.

    The keys are counted by their first :data:`DIRECTORY_BITS` bits, which gives the counts of every shorter
    beginning. A bucket is the shortest beginning that isn't overfull, as it would be after doubling the
    directory step by step. The longest of them tells how far the directory had to be doubled, so it has about as
    many cells as there are buckets.
    """
    first_bits = F.expr(f"shiftrightunsigned(key, {64 - DIRECTORY_BITS})").alias("bits")
    counts = keys.select("key").distinct().groupBy(first_bits).agg(F.count(F.lit(1)).alias("n"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    # A one in front of a beginning's bits tells beginnings of different lengths apart.
    beginning = f"(shiftleft(1L, depth) | shiftrightunsigned(bits, {DIRECTORY_BITS} - depth))"
    beginnings = (
        counts.select("n", "bits", depths).groupBy(F.expr(beginning).alias("bucket"), "depth").agg(F.sum("n").alias("n"))
        .transform(stored, "text-key-counts")
    )
    is_full = (F.col("n") > bucket_texts) & (F.col("depth") < DIRECTORY_BITS)
    # Halves of an overfull bucket that aren't overfull themselves, or the root if all fits in it.
    halves = beginnings.where(is_full).select(F.explode(F.expr("array(2 * bucket, 2 * bucket + 1)")).alias("bucket"))
    root = keys.sparkSession.range(1, 2).select(F.col("id").alias("bucket"))
    buckets = beginnings.where(~is_full).join(halves.union(root), "bucket", "left_semi").transform(stored, "text-buckets")
    doubled = buckets.agg(F.max("depth")).first()[0] or 0
    cells = f"explode(sequence(shiftleft(bucket, {doubled} - depth), shiftleft(bucket + 1, {doubled} - depth) - 1))"
    directory = buckets.select(F.expr(cells).alias("cell"), "bucket").withColumn("cell", F.col("cell") - (1 << doubled))
    return directory, doubled


def cell_of_key(bits: int) -> Column:
    """The directory cell of a ``key``: its first ``bits`` bits."""
    return F.expr(f"shiftrightunsigned(key, {64 - bits})") if bits else F.lit(0).cast("long")


def _last(a, b):
    """The larger of two ids; a missing one is the smallest."""
    return b if a is None or (b is not None and b > a) else a


def _add(chain: list[list], text: bytes, digest: str, last_id, copies: int) -> bool:
    """Adds a text to the chain of its hash; false if the chain has it already."""
    for entry in chain:
        if entry[0] == text:
            entry[2] = _last(entry[2], last_id)
            entry[3] += copies
            return False
    chain.append([text, digest, last_id, copies])
    return True


def _entries(chains: dict[int, list[list]], buckets: dict[int, int], schema: pa.Schema) -> pa.RecordBatch:
    rows = [(buckets.get(key), key, *entry) for key, chain in chains.items() for entry in chain]
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _joined(in_order: bool):
    """Rows (bucket, key, text, digest, last_id, copies) with equal texts joined.

    ``in_order`` says that the rows are sorted by key: then a chain is whole when the next key comes.
    Otherwise equal texts are joined as far as the task can hold texts.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains: dict[int, list[list]] = {}
        buckets: dict[int, int] = {}
        size, schema = 0, None
        for batch in batches:
            schema = batch.schema
            columns = (batch[name].to_pylist() for name in schema.names)
            for bucket, key, *entry in zip(*columns):
                if size > HELD_BYTES and not (in_order and key in chains):
                    yield _entries(chains, buckets, schema)
                    chains, buckets, size = {}, {}, 0
                buckets[key] = bucket
                if _add(chains.setdefault(key, []), *entry):
                    size += len(entry[0])
        if chains:
            yield _entries(chains, buckets, schema)

    return join


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all distinct texts of ``docs`` to ``path``; returns ``id``, ``key`` and ``digest`` per row.

    The index has one row per distinct text: its ``bucket``, ``key``, ``text`` (UTF-8 bytes), ``digest`` (SHA-256),
    ``last_id`` (largest id of its rows) and ``copies``. A file holds whole buckets, in order of keys.
    """
    text = whole_text(text_col)
    marks = [F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("digest")]
    members = stored(docs.select(F.col(id_col).alias("id"), *marks), "text-keys")
    directory, bits = bucket_directory(members)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"bucket long, key long, text binary, digest string, last_id {id_type}, copies long"
    texts = docs.select(
        F.lit(None).cast("long").alias("bucket"), marks[0], text.cast("binary").alias("text"), marks[1],
        F.col(id_col).alias("last_id"), F.lit(1).cast("long").alias("copies"),
    ).mapInArrow(_joined(in_order=False), schema)
    (
        texts.drop("bucket").withColumn("cell", cell_of_key(bits)).join(stored(directory, "text-directory"), "cell")
        .select("bucket", "key", "text", "digest", "last_id", "copies")
        .repartition("bucket").sortWithinPartitions("bucket", "key")
        .mapInArrow(_joined(in_order=True), schema)
        .write.parquet(path)
    )
    return members


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its text.

    Rows are in one group when their texts are identical; NULL is the empty text. The row with the largest
    id stays, so a later crawl replaces an earlier one. Repeated rows count, and share their
    verdict. A NULL id is smaller than any other. The columns of ``docs`` besides the two named aren't read.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "text-index")
    members = build_index(docs, path, id_col, text_col)
    groups = spark.read.parquet(path).select(
        "key", "digest", F.col("last_id").alias("keep_id"), F.col("copies").alias("group_size")
    )
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_groups(members, groups, ["key", "digest"], "group_size").select("id", "keep_id", "group_size", kept, "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with the document that stays of its group of equal texts."""
    groups = exact_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
