"""Structured Streaming jobs over landed trade files.

Landed files are Parquet files with the raw-feed layout (``file_name``, ``line_no``,
``extracted_at``, ``value``), dropped into a landing folder in any order. The file
source records in its checkpoint which files it has taken, so a stopped job resumes
where it stopped and never takes a file twice.

* Ingestion appends parsed rows through the file sink, whose commit log makes the
  output exactly-once.
* Quarantine writes two tables per micro-batch with ``foreachBatch``; each attempt
  writes new folders and then a per-batch commit marker, so a batch run again after a
  restart is read once, from its last committed attempt.
* Reports are ordinary streaming aggregations, kept in Spark's state store. No
  watermark is set: a late file counts toward its own groups however late it lands,
  and state stays bounded because it holds one row per report group (years,
  countries, flows, extract days), not per line. Each micro-batch publishes the
  complete result as a new snapshot and moves a pointer to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.plans import reports
from tradelens.plans.batch import audit_rows, leak_counts, warn_on_leaks, write_report_files
from tradelens.plans.reports import REPORTS, ReportParams
from tradelens.sinks import files
from tradelens.sources.records import duck_load_transactions, line_status, load_transactions, type_fields

LINE_SCHEMA = "file_name string, line_no bigint, extracted_at timestamp, value string"

_CURRENT = "_CURRENT"
_COMMITS = "_commits"


# Landed files taken per micro-batch unless the caller says otherwise. A first start
# over a large backlog is then worked off in many bounded batches (an available-now
# run honours the limit too) instead of one batch holding every file.
DEFAULT_FILES_PER_TRIGGER = 1000

# The file source skips files much older than the newest one it has seen (seven days unless
# told otherwise). Deliveries may come at any delay, so no file is ever too old; the
# checkpoint keeps the path of each file taken.
MAX_FILE_AGE = "36500d"


def stream_lines(
    spark: SparkSession, landing: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of landed lines; each file is read once, in arrival order, at most
    ``max_files_per_trigger`` files per micro-batch."""
    reader = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return reader.parquet(landing).withColumn("value", F.make_valid_utf8("value"))


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Snapshots: each micro-batch of a complete-mode aggregation writes its result to a
# folder of its own and then moves the pointer, so a reader always sees one whole
# result.


def snapshot_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that publishes each batch's complete result as a new
    snapshot folder and then moves the ``_CURRENT`` pointer to it.

    Every attempt writes a folder of its own, so a batch run again after a restart
    never has to remove or overwrite an earlier attempt; readers follow the pointer.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"snapshot-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{out}/{name}")
        files.write_text_file(batch.sparkSession, f"{out}/{_CURRENT}", name)

    return write


def read_snapshot(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """The latest complete result written by :func:`snapshot_writer`."""
    name = files.read_text_file(spark, f"{out}/{_CURRENT}")
    if name is None:
        if schema is None:
            raise FileNotFoundError(f"no result under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/{name.strip()}")


def ingest_lines(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every accepted line, parsed, with ``file_name`` and ``line_no``, to the
    Parquet table ``table``; rejected lines give no row. Exactly-once across restarts."""
    rows = load_transactions(lines, keep=("file_name", "line_no"))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    return _run(writer.outputMode("append"), available_now)


def quarantine_writer(accepted: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer routing accepted rows to ``accepted`` and rejected lines,
    with their reason, to ``quarantine``.

    Each call parses the batch once and writes a new attempt folder in both tables;
    only then is the batch's commit marker written, naming that attempt. A batch
    written again after a restart gets a fresh attempt and its marker moves, so
    readers (:func:`read_batches`) see every line exactly once and nothing is ever
    deleted or overwritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        status = line_status(batch, keep=("file_name", "line_no", "value"))
        # Accepted lines are kept as fields only, so the stored batch doesn't hold their text twice.
        # One column of whole rows is stored much faster than a compressed column for each field.
        status = status.withColumn("value", F.when(F.col("status") != "accepted", F.col("value")))
        stored = status.select(F.struct("*").alias("line")).persist()
        status = stored.select("line.*")
        try:
            ok = status.where(F.col("status") == "accepted")
            typed = type_fields(ok, keep=("file_name", "line_no"))
            typed.write.parquet(f"{accepted}/attempt={attempt}")
            bad = status.where(F.col("status") != "accepted").select(
                "file_name", "line_no", "value", F.col("status").alias("reason")
            )
            bad.write.parquet(f"{quarantine}/attempt={attempt}")
        finally:
            stored.unpersist()
        spark = batch.sparkSession
        for table in (accepted, quarantine):
            files.make_dirs(spark, f"{table}/{_COMMITS}")
            files.write_text_file(spark, f"{table}/{_COMMITS}/{batch_id}", attempt)

    return write


def quarantine_lines(
    lines: DataFrame, accepted: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route accepted rows and rejected lines of a stream with :func:`quarantine_writer`."""
    writer = lines.writeStream.foreachBatch(quarantine_writer(accepted, quarantine))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The committed attempt of every batch of a table written by :func:`quarantine_lines`.

    Attempts are partitions of one table, joined with the commit markers (one small file
    per batch), so the plan and the driver's work don't grow with the batches written.
    """
    commits = f"{table}/{_COMMITS}"
    if not files.path_exists(spark, commits):
        return spark.createDataFrame([], schema)
    markers = spark.read.text(commits).where(~F.col("_metadata.file_name").endswith(".tmp"))
    committed = markers.select(F.trim("value").alias("attempt"))
    rows = spark.read.schema(f"{schema}, attempt string").parquet(table)
    return rows.join(committed, "attempt", "left_semi").drop("attempt")


def report_stream(
    lines: DataFrame,
    report: str,
    out: str,
    checkpoint: str,
    params: ReportParams | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one report up to date: a complete-mode aggregation over all accepted
    rows seen so far; means are over all rows, never means of per-batch means."""
    result = reports.run_report(load_transactions(lines), report, params)
    writer = result.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def counts_by_extract_day(lines: DataFrame) -> DataFrame:
    """Accepted rows per UTC calendar day of their file's ``extracted_at``."""
    rows = load_transactions(lines, keep=("extracted_at",))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / F.lit(86400)).cast("int"))
    return rows.groupBy(day.alias("extract_day")).agg(F.count(F.lit(1)).alias("transactions"))


def extract_day_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-extract-day counts up to date; late files count toward their own
    day, however late they land."""
    writer = counts_by_extract_day(lines).writeStream.outputMode("complete").foreachBatch(snapshot_writer(out))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def all_reports_stream(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    params: ReportParams | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep all eight reports up to date from one stream.

    One stateful aggregation holds every report's groups
    (:func:`tradelens.plans.reports.report_states`), so each arriving file is read
    and parsed once. Every micro-batch snapshots the states under ``out/states`` and
    rewrites the eight report files in ``out`` (each replaced atomically).
    """
    params = params or ReportParams()
    states = reports.report_states(load_transactions(lines), REPORTS, params)
    snapshot = snapshot_writer(f"{out}/states")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            snapshot(batch, batch_id)
            write_report_files(batch, out, params)
        finally:
            batch.unpersist()

    writer = states.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def leak_audit_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the header-leak audit of the category and flow keys up to date.

    The two counts are one running aggregate over all accepted rows; each
    micro-batch snapshots them as ``(column, leaked_rows)`` rows and logs a warning
    for a count above zero, without failing the stream.
    """
    counts = leak_counts(load_transactions(lines))
    snapshot = snapshot_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        audit = audit_rows(batch)
        snapshot(audit, batch_id)
        warn_on_leaks(read_snapshot(batch.sparkSession, out))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def read_all_reports(spark: SparkSession, out: str, params: ReportParams | None = None) -> DataFrame:
    """The formatted ``(report, value)`` lines of the latest states snapshot."""
    states = read_snapshot(spark, f"{out}/states")
    return reports.formatted_from_states(states, REPORTS, params)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to take every landed file, then stop."""
    _finish(query)



# DuckDB statements of the final results, over a ``trade_lines`` view holding every
# landed line.
INGEST_LINES_SQL = duck_load_transactions(keep=("file_name", "line_no"))
COUNTS_BY_EXTRACT_DAY_SQL = (
    "SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS extract_day, count(*)::BIGINT AS transactions "
    f"FROM ({duck_load_transactions(keep=('extracted_at',))}) GROUP BY 1"
)
