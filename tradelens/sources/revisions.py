"""Tables into which revised extracts are merged: the current figures, and their history.

A figure is one yearly value of a country, commodity and flow. Later extracts deliver it again, revised or
unchanged, and files don't arrive in the order in which they were extracted. So the version of a row decides,
never its arrival: the time of its extract, then its file name, then its line number.

A merged table is partitioned by year. A run parses only files that the table hasn't taken, and rewrites only
the years that they speak of; all other years stay where earlier runs put them. Its one pointer file names the
folder of each year and the list of files taken, and is replaced by an atomic rename at the very end. A run
that is stopped before that changes nothing and is simply started again. One run at a time may write.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import FIELDS, fold_case
from tradelens.sinks import files
from tradelens.sources.records import TRANSACTION_SCHEMA, duck_fold, duck_load_transactions, load_transactions
from tradelens.sources.tables import CURRENT, new_id

LINEAGE = ("file_name", "line_no", "extracted_at")
_FIGURE = ("_country", "_flow", "year", "commodity_code")
_TYPED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields)


def figure_versions(lines: DataFrame) -> DataFrame:
    """Accepted rows that name a figure: a year and a non-empty country, commodity code and flow."""
    named = (F.col("country") != "") & (F.col("commodity_code") != "") & (F.col("flow") != "")
    return load_transactions(lines, keep=LINEAGE).where(named & F.col("year").isNotNull()).select(*FIELDS, *LINEAGE)


def _with_figure(rows: DataFrame) -> DataFrame:
    """Adds the case-folded names, by which rows belong to the same figure."""
    return rows.withColumns({"_country": fold_case(F.col("country")), "_flow": fold_case(F.col("flow"))})


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each figure, every column from that one line.

    Spark drops older versions within each task before it shuffles, so a figure that was
    delivered very often is no burden.
    """
    newest = Window.partitionBy(*_FIGURE).orderBy(*(F.desc(c) for c in ("extracted_at", "file_name", "line_no")))
    ranked = _with_figure(rows).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    return ranked.select(*FIELDS, *LINEAGE)


def dated_versions(rows: DataFrame) -> DataFrame:
    """The last version of each figure per extract time, with ``changed`` and ``valid_to``.

    ``changed`` tells whether a version differs from the one before it in any typed column, and
    ``valid_to`` is the time of the next one that does. Unchanged versions stay in the table: a late
    file may put another value between two equal ones.
    """
    rows = rows.select(*FIELDS, *LINEAGE)
    last = Window.partitionBy(*_FIGURE, "extracted_at").orderBy(F.desc("file_name"), F.desc("line_no"))
    counted = _with_figure(rows).withColumn("_rank", F.row_number().over(last)).where("_rank = 1")
    in_time = Window.partitionBy(*_FIGURE).orderBy("extracted_at")
    later = in_time.rowsBetween(1, Window.unboundedFollowing)
    before = F.lag(F.struct(*FIELDS)).over(in_time)
    return (
        counted.withColumn("changed", ~before.eqNullSafe(F.struct(*FIELDS)))
        .withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("extracted_at"))).over(later))
        .select(*FIELDS, *LINEAGE, "changed", "valid_to")
    )


def _pointer(spark: SparkSession, root: str) -> dict:
    text = files.read_text_file(spark, f"{root}/{CURRENT}")
    return json.loads(text) if text else {"files": None, "years": {}}


def _read_years(spark: SparkSession, root: str, years: dict[str, str], extra: str = "") -> DataFrame:
    """The rows of the given years, each from the folder of the run that wrote it last."""
    schema = f"{_TYPED}, file_name string, line_no bigint, extracted_at timestamp{extra}"
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    if not years:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/rows/run={run}/{year}" for year, run in years.items()]
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*paths).select(*names)


def files_taken(spark: SparkSession, root: str) -> DataFrame:
    """``file_name`` of every file merged so far and the ``run`` that took it."""
    taken = _pointer(spark, root)["files"]
    schema = "file_name string, run string"
    return spark.read.schema(schema).parquet(f"{root}/{taken}") if taken else spark.createDataFrame([], schema)


def _merge(lines: DataFrame, root: str, rule: Callable[[DataFrame], DataFrame]) -> int:
    """Merge the files of ``lines`` that the table at ``root`` hasn't taken; returns their number.

    ``rule`` reduces versions to those the table keeps, and gives the same result
    whether it sees all versions at once or is applied again to its own result and more of them.
    """
    spark, run = lines.sparkSession, new_id()
    now = _pointer(spark, root)
    earlier = files_taken(spark, root)
    landed = lines.select("file_name").distinct().join(earlier, "file_name", "left_anti")
    earlier.unionByName(landed.withColumn("run", F.lit(run))).write.parquet(f"{root}/files/{run}")
    taken = spark.read.schema("file_name string, run string").parquet(f"{root}/files/{run}").where(F.col("run") == run)
    number = taken.count()
    if not number:
        return 0

    arrived = rule(figure_versions(lines.join(taken, "file_name", "left_semi")))
    _write_years(arrived, root, f"{run}-new")
    years = {name: f"{run}-new" for name in files.list_names(spark, f"{root}/rows/run={run}-new") if name.startswith("year=")}
    revised = {year: folder for year, folder in now["years"].items() if year in years}
    if revised:
        both = _read_years(spark, root, revised).unionByName(_read_years(spark, root, {y: years[y] for y in revised}))
        _write_years(rule(both), root, run)
        years |= dict.fromkeys(revised, run)
    state = {"files": f"files/{run}", "years": now["years"] | years}
    files.write_text_file(spark, f"{root}/{CURRENT}", json.dumps(state))
    return number


def _write_years(rows: DataFrame, root: str, run: str) -> None:
    # The hint splits a year with many figures over several writers.
    rows.hint("rebalance", "year").write.partitionBy("year").parquet(f"{root}/rows/run={run}")


def merge_figures(lines: DataFrame, root: str) -> int:
    """Merge newly landed files into the table of current figures at ``root``; returns how many it took.

    ``lines`` has ``file_name``, ``line_no``, ``extracted_at`` and ``value``, and may hold files
    taken before; they are skipped. An older version never replaces a newer one, even where the newer one
    lacks a value.
    """
    return _merge(lines, root, latest_versions)


def current_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per figure, its latest version among all files merged into ``root``."""
    return _read_years(spark, root, _pointer(spark, root)["years"])


def merge_history(lines: DataFrame, root: str) -> int:
    """Merge newly landed files into the history at ``root``; returns how many it took."""
    return _merge(lines, root, dated_versions)


def figure_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each figure with the period in which it held.

    A version holds from its extract time, ``valid_from``, to that of the next one that differs,
    ``valid_to`` (NULL for the last).
    """
    rows = _read_years(spark, root, _pointer(spark, root)["years"], ", changed boolean, valid_to timestamp")
    return rows.where("changed").select(
        *FIELDS, "file_name", "line_no", F.col("extracted_at").alias("valid_from"), "valid_to"
    )


# DuckDB statements of both tables' contents, over a ``trade_lines`` view.
_FIGURE_SQL = f"year, commodity_code, {duck_fold('country')}, {duck_fold('flow')}"
_VERSIONS_SQL = (
    f"SELECT {', '.join(FIELDS)}, {', '.join(LINEAGE)} FROM ({duck_load_transactions(keep=LINEAGE)}) "
    "WHERE country <> '' AND commodity_code <> '' AND flow <> '' AND year IS NOT NULL"
)
CURRENT_FIGURES_SQL = (
    f"SELECT * FROM ({_VERSIONS_SQL}) QUALIFY row_number() OVER (PARTITION BY {_FIGURE_SQL} "
    "ORDER BY extracted_at DESC, file_name DESC, line_no DESC) = 1"
)
FIGURE_HISTORY_SQL = f"""
WITH counted AS (
  SELECT *, row({', '.join(FIELDS)}) AS v FROM ({_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY {_FIGURE_SQL}, extracted_at ORDER BY file_name DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM counted
  QUALIFY lag(v) OVER (PARTITION BY {_FIGURE_SQL} ORDER BY extracted_at) IS DISTINCT FROM v
)
SELECT {', '.join(FIELDS)}, file_name, line_no, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY {_FIGURE_SQL} ORDER BY extracted_at) AS valid_to
FROM changes
"""
