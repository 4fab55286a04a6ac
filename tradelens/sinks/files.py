"""File-system steps done through the session's Hadoop ``FileSystem``.

They work the same on local disk and on a cluster's shared storage. Nothing here
deletes a path it was given: replacing a file is an atomic rename over it, and only
staging folders created in the same call are removed.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's own switch for deleting an action's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return hadoop_path(spark, path).getFileSystem(_conf(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hadoop_path(spark, path)))


def matches_any(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, a folder or a glob) names at least one existing entry."""
    found = filesystem(spark, path).globStatus(hadoop_path(spark, path))
    return found is not None and len(found) > 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs = filesystem(spark, folder)
    p = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, folder: str) -> None:
    filesystem(spark, folder).mkdirs(hadoop_path(spark, folder))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move file ``source`` to ``target``, atomically replacing an existing target."""
    jvm = _jvm(spark)
    src = hadoop_path(spark, source)
    dst = hadoop_path(spark, target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), _conf(spark))
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder that the caller created in this run."""
    filesystem(spark, folder).delete(hadoop_path(spark, folder), True)


def single_part_file(spark: SparkSession, folder: str) -> str:
    fs = filesystem(spark, folder)
    parts = [
        s.getPath().toString()
        for s in fs.listStatus(hadoop_path(spark, folder))
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a pointer or a marker) atomically."""
    staging = f"{path}.{uuid.uuid4().hex}.tmp"
    fs = filesystem(spark, staging)
    out = fs.create(hadoop_path(spark, staging), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_file(spark, staging, path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which holds all intermediate results.

    On a cluster ``spark.checkpoint.dir`` names shared storage that survives the loss
    of an executor. Only a local session without one gets a new folder in the
    machine's temporary space.
    """
    checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
    if checkpoint.isDefined():
        return checkpoint.get()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="tradelens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each action when it ends.

    Otherwise they stay until the driver happens to collect garbage, which may be long after a job with several
    large passes has filled the executors' disks. Only DataFrames made within the block count. The results of these actions are stored, so nothing needs the files again.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, where its lineage ends."""
    ensure_checkpoint_folder(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        # Spark reads its switch when a DataFrame is made, so ``df`` itself would keep its shuffles.
        return df.select("*").checkpoint()


def release_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier results that nothing refers to any more.

    Actions of this module free theirs by themselves. Those of a caller stay until the driver collects garbage, so
    a job that needs much disk calls this before its largest pass.
    """
    # Python's references go first; the second round finds what they held on the JVM's side.
    for _ in range(2):
        gc.collect()
        _jvm(spark).System.gc()
        time.sleep(0.5)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate table, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as an intermediate table and read again.

    The planner knows the true size of a stored table, so it sends one to every task only where it is small.
    """
    path = scratch_folder(df.sparkSession, name)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
