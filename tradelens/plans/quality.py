"""Data-quality jobs over the raw feed: rejected lines, validity counts, duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_double, parse_int32
from tradelens.functions.text import FIELDS
from tradelens.plans.raw_feed import lines_with_ids
from tradelens.plans.tables import raw_lines
from tradelens.sinks import files
from tradelens.sources.records import (
    CLEANED_RECORDS_SQL,
    DUCK_HEADER,
    LOAD_TRANSACTIONS_SQL,
    clean_fields,
    drop_header_rows,
    duck_cleaned_lines,
    line_status,
    load_transactions,
    split_records,
)

log = logging.getLogger(__name__)

# The checks of the validity summary, in report order.
VALIDITY_CHECKS = (
    "lines",
    "rejected_field_count",
    "rejected_header",
    "accepted",
    "valid_year",
    "valid_price",
    "valid_amount",
    "non_empty_country",
    "non_empty_flow",
    "non_empty_category",
)


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line the loader rejects, with ``reason``: ``blank``, ``field_count`` or
    ``header``. The line's ``value`` and the ``keep`` columns are copied unchanged."""
    status = line_status(lines, keep=(*keep, "value"))
    return status.where(F.col("status") != "accepted").select(*keep, "value", F.col("status").alias("reason"))


def row_validity_summary(lines: DataFrame) -> DataFrame:
    """Counts of lines accepted and rejected, and of accepted rows with each field
    usable by the reports; all ten checks in one pass, 0 where nothing counts."""
    s = line_status(lines)
    accepted = F.col("status") == "accepted"
    counts = s.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status").isin("blank", "field_count")).alias("rejected_field_count"),
        F.count_if(F.col("status") == "header").alias("rejected_header"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(accepted & parse_int32("year").isNotNull()).alias("valid_year"),
        F.count_if(accepted & parse_double("price").isNotNull()).alias("valid_price"),
        F.count_if(accepted & parse_double("amount").isNotNull()).alias("valid_amount"),
        F.count_if(accepted & (F.col("country") != "")).alias("non_empty_country"),
        F.count_if(accepted & (F.col("flow") != "")).alias("non_empty_flow"),
        F.count_if(accepted & (F.col("category") != "")).alias("non_empty_category"),
    )
    checks = F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in VALIDITY_CHECKS]
    )
    return counts.select(F.explode(checks).alias("r")).select("r.check", "r.rows")


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Accepted records, as their ten cleaned text fields, that occur more than once,
    with ``copies``. Partial counts are combined before the shuffle, so a record
    repeated many times never gathers its copies in one task."""
    cleaned = drop_header_rows(clean_fields(split_records(lines)))
    return cleaned.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def line_outcomes_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: its lines, how many the loader accepts, and how many it
    rejects for each reason (blank, field count, header).

    This tells which deliveries to ask for again. One aggregation keyed by file name;
    each task combines its lines before the shuffle, so the shuffle carries one row
    per file and task.
    """
    status = F.col("status")
    return (
        line_status(lines, keep=("file_name",))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(status == "accepted").alias("accepted"),
            F.count_if(status == "blank").alias("rejected_blank"),
            F.count_if(status == "field_count").alias("rejected_field_count"),
            F.count_if(status == "header").alias("rejected_header"),
        )
    )


def line_outcomes_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_outcomes_by_file(lines_with_ids(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into a typed table and a quarantine table (in a fresh folder
    under the session's checkpoint folder), log the count per reason, and return the
    quarantine table."""
    folder = files.scratch_folder(spark, "quarantine")
    ingest_with_quarantine(lines_with_ids(spark, data_dir), f"{folder}/accepted", f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/rejected")


def ingest_with_quarantine(lines: DataFrame, accepted_path: str, quarantine_path: str) -> dict[str, int]:
    """Write accepted rows to a new typed table and rejected lines to a new quarantine
    table, and log the count per reason. Existing tables are refused, never replaced.

    The feed is read twice, once per table: a second read costs less than keeping
    every parsed line of a large feed in memory or on disk between the two writes.
    """
    load_transactions(lines, keep=("file_name", "line_no")).write.parquet(accepted_path)
    rejected_lines(lines).write.parquet(quarantine_path)
    spark = lines.sparkSession
    counts = {
        r["reason"]: r["n"]
        for r in spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for reason, n in sorted(counts.items()):
        log.info("quarantined %d lines: %s", n, reason)
    return counts


def row_validity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_validity_summary(raw_lines(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_records(raw_lines(spark, data_dir))


# DuckDB statements of the quality jobs, over a ``trade_lines`` view.
_TEN = duck_cleaned_lines()
_FEED = f"({LOAD_TRANSACTIONS_SQL})"

ROW_VALIDITY_SUMMARY_SQL = f"""
SELECT 'lines' AS "check", count(*)::BIGINT AS rows FROM trade_lines
UNION ALL SELECT 'rejected_field_count', ((SELECT count(*) FROM trade_lines) - (SELECT count(*) FROM ({_TEN})))::BIGINT
UNION ALL SELECT 'rejected_header', count(*)::BIGINT FROM ({_TEN}) WHERE {DUCK_HEADER}
UNION ALL SELECT 'accepted', count(*)::BIGINT FROM {_FEED}
UNION ALL SELECT 'valid_year', count(year)::BIGINT FROM {_FEED}
UNION ALL SELECT 'valid_price', count(price)::BIGINT FROM {_FEED}
UNION ALL SELECT 'valid_amount', count(amount)::BIGINT FROM {_FEED}
UNION ALL SELECT 'non_empty_country', count(*) FILTER (WHERE country <> '')::BIGINT FROM {_FEED}
UNION ALL SELECT 'non_empty_flow', count(*) FILTER (WHERE flow <> '')::BIGINT FROM {_FEED}
UNION ALL SELECT 'non_empty_category', count(*) FILTER (WHERE category <> '')::BIGINT FROM {_FEED}
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, value, 'blank' AS reason FROM trade_lines
WHERE regexp_full_match(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, '[\\x00-\\x20]*')
UNION ALL
SELECT file_name, line_no, value, 'field_count' FROM trade_lines
WHERE NOT regexp_full_match(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, '[\\x00-\\x20]*')
  AND len(string_split(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, ';')) <> 10
UNION ALL
SELECT file_name, line_no, value, 'header' FROM ({duck_cleaned_lines(keep=("file_name", "line_no", "value"))})
WHERE {DUCK_HEADER}
"""

DUPLICATE_TRANSACTIONS_SQL = (
    f"SELECT {', '.join(FIELDS)}, count(*)::BIGINT AS copies FROM ({CLEANED_RECORDS_SQL}) "
    f"GROUP BY {', '.join(FIELDS)} HAVING count(*) > 1"
)

_BODY = "CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END"
LINE_OUTCOMES_BY_FILE_SQL = f"""
WITH per_file AS (
  SELECT file_name, count(*) AS n,
         count(*) FILTER (WHERE regexp_full_match({_BODY}, '[\\x00-\\x20]*')) AS blank
  FROM trade_lines GROUP BY file_name
), ten AS (
  SELECT file_name, count(*) AS n_ten,
         count(*) FILTER (WHERE {DUCK_HEADER}) AS header,
         count(*) FILTER (WHERE NOT {DUCK_HEADER}) AS accepted
  FROM ({duck_cleaned_lines(keep=("file_name",))}) GROUP BY file_name
)
SELECT p.file_name, p.n::BIGINT AS lines, coalesce(t.accepted, 0)::BIGINT AS accepted,
       p.blank::BIGINT AS rejected_blank, (p.n - p.blank - coalesce(t.n_ten, 0))::BIGINT AS rejected_field_count,
       coalesce(t.header, 0)::BIGINT AS rejected_header
FROM per_file p LEFT JOIN ten t USING (file_name)
"""
