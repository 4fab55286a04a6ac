"""Typed tables written from the raw feed: a year-partitioned published table, and an
append-only table fed incrementally with newly landed files.

Both keep readers away from half-written data without any service: a write goes to
a new folder, and a small marker written by an atomic rename makes it visible.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sinks import files
from tradelens.sources.records import TRANSACTION_SCHEMA, duck_load_transactions, load_transactions

CURRENT = "_CURRENT"
_COMMITS = "_commits"


def new_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_by_year(rows: DataFrame, root: str) -> str:
    """Publish typed rows as a table partitioned by ``year`` under ``root``.

    The rows go to a new snapshot folder; the ``_CURRENT`` pointer is then replaced
    atomically, so a rerun replaces the table as a whole and a stopped run leaves the
    previous snapshot in use. Rows with a NULL year get a partition of their own.
    The ``rebalance`` hint lets adaptive execution split a hot year across several
    writers and merge small ones, so file sizes stay even.
    """
    spark = rows.sparkSession
    snapshot = f"snapshot={new_id()}"
    rows.hint("rebalance", "year").write.partitionBy("year").parquet(f"{root}/{snapshot}")
    files.write_text_file(spark, f"{root}/{CURRENT}", snapshot)
    return snapshot


def read_published(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """The current snapshot of a published table; with ``year``, only that partition
    is read (partition pruning)."""
    snapshot = files.read_text_file(spark, f"{root}/{CURRENT}")
    if snapshot is None:
        raise FileNotFoundError(f"no published table under {root}")
    path = f"{root}/{snapshot.strip()}"
    df = spark.read.schema(TRANSACTION_SCHEMA).parquet(path).select(*TRANSACTION_SCHEMA.fieldNames())
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df


def publish_table(rows: DataFrame, root: str) -> None:
    """Publish ``rows`` under ``root`` in place of any earlier table there.

    As in :func:`publish_by_year`, readers see the old table or the new one, never a part of either.
    """
    snapshot = f"snapshot={new_id()}"
    rows.write.parquet(f"{root}/{snapshot}")
    files.write_text_file(rows.sparkSession, f"{root}/{CURRENT}", snapshot)


def read_published_table(spark: SparkSession, root: str) -> DataFrame:
    """The table last published under ``root`` by :func:`publish_table`."""
    snapshot = files.read_text_file(spark, f"{root}/{CURRENT}")
    if snapshot is None:
        raise FileNotFoundError(f"no published table under {root}")
    return spark.read.parquet(f"{root}/{snapshot}")


def _committed(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    """Rows of ``kind`` of every committed run.

    Runs are partitions of one table, joined with the commit markers, so the plan stays
    the same however many runs there have been.
    """
    commits = f"{root}/{_COMMITS}"
    if not files.path_exists(spark, commits):
        return spark.createDataFrame([], schema)
    markers = spark.read.text(commits).where(~F.col("_metadata.file_name").endswith(".tmp"))
    rows = spark.read.schema(f"{schema}, run string").parquet(f"{root}/{kind}")
    return rows.join(markers.select(F.trim("value").alias("run")), "run", "left_semi").drop("run")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every committed run of an incrementally fed table."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields)
    return _committed(spark, root, "data", f"file_name string, line_no bigint, {fields}")


def ingested_files(spark: SparkSession, root: str) -> DataFrame:
    """Names of the files taken by committed runs, one row each (the run manifests)."""
    return _committed(spark, root, "files", "file_name string")


def ingest_new_files(lines: DataFrame, root: str) -> int:
    """Append the accepted rows of files not yet in the table at ``root``.

    ``lines`` has ``file_name``, ``line_no`` and ``value``. A run works on file names
    first: the distinct names of the landed lines (combined before the shuffle, so one
    row per file and task) are anti-joined with the manifests of committed runs, and
    the new names are written as this run's manifest. Only then are lines read, with
    a semi join against that manifest, for which the planner goes by the manifest's size:
    a few new names (the usual incremental case) are sent to every task. The rows go to a new run folder, and the run becomes visible
    only when its commit marker is written; a run stopped before that is ignored and
    its files are taken again next time. Returns the number of files taken.
    """
    spark = lines.sparkSession
    run = new_id()
    run_files = f"{root}/files/run={run}"
    landed = lines.select("file_name").distinct()
    landed.join(ingested_files(spark, root), on="file_name", how="left_anti").write.parquet(run_files)
    manifest = spark.read.schema("file_name string").parquet(run_files)
    new_files = manifest.count()
    if new_files == 0:
        files.remove_own_folder(spark, run_files)
        return 0
    new_lines = lines.join(manifest, on="file_name", how="left_semi")
    rows = load_transactions(new_lines, keep=("file_name", "line_no"))
    rows.write.parquet(f"{root}/data/run={run}")
    files.make_dirs(spark, f"{root}/{_COMMITS}")
    files.write_text_file(spark, f"{root}/{_COMMITS}/{run}", run)
    return new_files


# DuckDB statements of the tables' contents, over a ``trade_lines`` view.
INGESTED_ROWS_SQL = duck_load_transactions(keep=("file_name", "line_no"))
PUBLISHED_ROWS_SQL = duck_load_transactions()
