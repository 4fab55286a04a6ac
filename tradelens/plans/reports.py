"""The eight trade reports.

Each report is declared once, as a :class:`Report`: which rows it needs, what it
groups on and what it computes. From that declaration the report can run on its own
(:func:`run_report`) or together with the others in a single scan and a single
shuffle (:func:`run_reports_single_pass`), which is how the full batch runs.

Reports take typed transaction rows, whether they came from raw lines
(:func:`tradelens.sources.records.load_transactions`) or from a stored table
(:func:`tradelens.sources.records.normalize_rows`), and return typed, unordered
results. Ordering and text rendering belong to :mod:`tradelens.sinks.text`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tradelens.functions.formatting import format_line_sql
from tradelens.functions.text import equals_ignore_case_sql, sql_string

# Parameter defaults of the per-country reports.
DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = 2016
DEFAULT_FLOW = "Export"


@dataclass(frozen=True)
class ReportParams:
    country: str = DEFAULT_COUNTRY
    year: int = DEFAULT_YEAR
    flow: str = DEFAULT_FLOW

    @property
    def label(self) -> str:
        return f"{self.country}_{self.year}"


@dataclass(frozen=True)
class Report:
    """Declaration of one report.

    ``where`` gives the tests on text fields and ``keys`` the output key columns as
    (name, SQL expression, type), both as Spark SQL text for given parameters;
    ``required`` names the typed columns (an integer key or the measure) that must
    not be NULL. ``kind`` is ``count`` (``transactions``), ``mean``
    (``avg_<measure>``) or ``range`` (``min_<measure>``, ``max_<measure>``).
    """

    name: str
    file_name: str
    kind: str
    key_columns: tuple[str, ...]
    where: Callable[[ReportParams], str]
    keys: Callable[[ReportParams], list[tuple[str, str, type]]]
    measure: str | None = None
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for column in self.required:
            if column not in self.key_columns and column != self.measure:
                raise ValueError(f"report {self.name}: required column {column} is neither a key nor the measure")

    def row_filter(self, params: ReportParams) -> str:
        """Everything a row must satisfy, as one SQL condition."""
        return _all(self.where(params), *[_valid(c) for c in self.required])

    def key_names(self) -> list[str]:
        return list(self.key_columns)

    def value_names(self) -> list[str]:
        if self.kind == "count":
            return ["transactions"]
        if self.kind == "mean":
            return [f"avg_{self.measure}"]
        return [f"min_{self.measure}", f"max_{self.measure}"]

    def columns(self) -> list[str]:
        return self.key_names() + self.value_names()


def _country_matches(p: ReportParams) -> str:
    return equals_ignore_case_sql("country", p.country)


def _flow_matches(p: ReportParams) -> str:
    return equals_ignore_case_sql("flow", p.flow)


def _valid(name: str) -> str:
    return f"{name} IS NOT NULL"


def _non_empty(name: str) -> str:
    return f"({name} IS NOT NULL AND {name} <> '')"


def _all(*tests: str) -> str:
    return " AND ".join(f"({t})" for t in tests)


REPORTS: tuple[Report, ...] = (
    Report(
        name="country_transaction_count",
        key_columns=("country",),
        file_name="q1_brazil_transactions.txt",
        kind="count",
        where=_country_matches,
        keys=lambda p: [("country", sql_string(p.country), StringType)],
    ),
    Report(
        name="transactions_by_year",
        key_columns=("year",),
        file_name="q2_transactions_by_year.txt",
        kind="count",
        where=lambda p: "true",
        keys=lambda p: [("year", "year", IntegerType)],
        required=("year",),
    ),
    Report(
        name="transactions_by_category",
        key_columns=("category",),
        file_name="q3_transactions_by_category.txt",
        kind="count",
        where=lambda p: _non_empty("category"),
        keys=lambda p: [("category", "category", StringType)],
    ),
    Report(
        name="transactions_by_flow",
        key_columns=("flow",),
        file_name="q4_transactions_by_flow.txt",
        kind="count",
        where=lambda p: _non_empty("flow"),
        keys=lambda p: [("flow", "flow", StringType)],
    ),
    Report(
        name="avg_price_by_year",
        key_columns=("year",),
        file_name="q5_avg_brazil_by_year.txt",
        kind="mean",
        measure="price",
        where=_country_matches,
        keys=lambda p: [("year", "year", IntegerType)],
        required=("year", "price"),
    ),
    Report(
        name="price_range",
        key_columns=("label",),
        file_name="q6_min_max_brazil_2016.txt",
        kind="range",
        measure="price",
        where=lambda p: _all(_country_matches(p), f"year = {int(p.year)}"),
        keys=lambda p: [("label", sql_string(p.label), StringType)],
        required=("price",),
    ),
    Report(
        name="avg_flow_price_by_year",
        key_columns=("year",),
        file_name="q7_avg_export_brazil_by_year.txt",
        kind="mean",
        measure="price",
        where=lambda p: _all(_country_matches(p), _flow_matches(p)),
        keys=lambda p: [("year", "year", IntegerType)],
        required=("year", "price"),
    ),
    Report(
        name="amount_range_by_year_country",
        key_columns=("year", "country"),
        file_name="q8_min_max_amount_by_year_country.txt",
        kind="range",
        measure="amount",
        where=lambda p: _non_empty("country"),
        keys=lambda p: [
            ("year", "year", IntegerType),
            ("country", "country", StringType),
        ],
        required=("year", "amount"),
    ),
)

REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def _aggregates(report: Report) -> list[Column]:
    m = report.measure
    if report.kind == "count":
        return [F.count(F.lit(1)).alias("transactions")]
    if report.kind == "mean":
        return [F.avg(m).alias(f"avg_{m}")]
    return [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]


def run_report(rows: DataFrame, report: Report | str, params: ReportParams | None = None) -> DataFrame:
    """One report over typed rows: filter, group, aggregate (partial, shuffle, final).

    Only the text tests run before the aggregation. The checks that a number is
    valid run after it, on the groups: the group of rows without a valid integer key
    is dropped, and a group whose measure is never valid has no row. The result is
    the same as filtering the rows first, but each number is parsed once per row; a
    filter before the aggregation would be pushed below the parsing by the optimizer
    and parse every number a second time.
    """
    report = REPORTS_BY_NAME[report] if isinstance(report, str) else report
    params = params or ReportParams()
    keys = [F.expr(expr).alias(name) for name, expr, _ in report.keys(params)]
    aggregates = _aggregates(report)
    # A group keeps its row when every required column has a valid value in it: zero
    # only for the group of NULL keys, or for a group without a valid measure. Being a
    # test on aggregated values, it stays after the aggregation; a test on the key
    # itself would be pushed back below it.
    for c in report.required:
        aggregates.append(F.count(c).alias(f"_valid_{c}"))
    grouped = rows.where(F.expr(report.where(params))).groupBy(*keys).agg(*aggregates)
    for c in report.required:
        grouped = grouped.where(F.col(f"_valid_{c}") > 0)
    return grouped.select(*report.columns())


def country_transaction_count(rows: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of one country, matched ignoring case; keyed by the parameter text."""
    return run_report(rows, "country_transaction_count", ReportParams(country=country))


def transactions_by_year(rows: DataFrame) -> DataFrame:
    """Rows per valid year."""
    return run_report(rows, "transactions_by_year")


def transactions_by_category(rows: DataFrame) -> DataFrame:
    """Rows per non-empty category, compared exactly."""
    return run_report(rows, "transactions_by_category")


def transactions_by_flow(rows: DataFrame) -> DataFrame:
    """Rows per non-empty flow, compared exactly."""
    return run_report(rows, "transactions_by_flow")


def avg_price_by_year(rows: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean valid price per valid year for one country, over all flows."""
    return run_report(rows, "avg_price_by_year", ReportParams(country=country))


def price_range(rows: DataFrame, country: str = DEFAULT_COUNTRY, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lowest and highest valid price for one country and year, labelled
    ``<country>_<year>``; no row when nothing qualifies."""
    return run_report(rows, "price_range", ReportParams(country=country, year=year))


def avg_flow_price_by_year(
    rows: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean valid price per valid year for one country and one flow."""
    return run_report(rows, "avg_flow_price_by_year", ReportParams(country=country, flow=flow))


def amount_range_by_year_country(rows: DataFrame) -> DataFrame:
    """Lowest and highest valid amount per (year, exact country)."""
    return run_report(rows, "amount_range_by_year_country")


# Slots of the tagged row used by the single pass: every report key is either the
# integer slot or the text slot.
_INT_SLOT = "_k_int"
_TEXT_SLOT = "_k_text"


def _slots(report: Report, params: ReportParams) -> dict[str, tuple[str, str]]:
    out: dict[str, tuple[str, str]] = {}
    for name, expr, typ in report.keys(params):
        slot = _INT_SLOT if typ is IntegerType else _TEXT_SLOT
        if slot in out:
            raise ValueError(f"report {report.name} has two keys of one type")
        out[slot] = (name, expr)
    return out


def report_states(
    rows: DataFrame, reports: Sequence[Report] = REPORTS, params: ReportParams | None = None
) -> DataFrame:
    """Aggregated state of several reports from one scan of ``rows``.

    Every row is turned into one tagged row per report it belongs to, and one
    aggregation groups on (report, key slots). Spark combines the tagged rows on the
    map side before the shuffle, so the shuffle carries one row per report group
    and partition, whatever the input size. The state holds count, mean, min and max;
    each report reads the part it needs.
    """
    params = params or ReportParams()
    tagged = []
    for report in reports:
        slots = _slots(report, params)
        int_key = slots[_INT_SLOT][1] if _INT_SLOT in slots else "NULL"
        text_key = slots[_TEXT_SLOT][1] if _TEXT_SLOT in slots else "NULL"
        measure = report.measure or "NULL"
        tag = (
            f"named_struct('report', {sql_string(report.name)}, '{_INT_SLOT}', CAST({int_key} AS INT), "
            f"'{_TEXT_SLOT}', CAST({text_key} AS STRING), '_m', CAST({measure} AS DOUBLE))"
        )
        tagged.append(f"CASE WHEN {report.row_filter(params)} THEN {tag} END")
    exploded = rows.select(F.expr(f"explode(array({', '.join(tagged)}))").alias("_t")).where(F.col("_t").isNotNull())
    return exploded.groupBy("_t.report", f"_t.{_INT_SLOT}", f"_t.{_TEXT_SLOT}").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("_t._m").alias("_avg"),
        F.min("_t._m").alias("_min"),
        F.max("_t._m").alias("_max"),
    )


def report_from_states(states: DataFrame, report: Report, params: ReportParams | None = None) -> DataFrame:
    """The typed result of one report, read from :func:`report_states`."""
    params = params or ReportParams()
    keys = []
    for name, _, typ in report.keys(params):
        slot = _INT_SLOT if typ is IntegerType else _TEXT_SLOT
        keys.append(F.col(slot).cast(typ()).alias(name))
    m = report.measure
    if report.kind == "count":
        values = [F.col("transactions")]
    elif report.kind == "mean":
        values = [F.col("_avg").alias(f"avg_{m}")]
    else:
        values = [F.col("_min").alias(f"min_{m}"), F.col("_max").alias(f"max_{m}")]
    return states.where(F.col("report") == report.name).select(*keys, *values)


def formatted_line(reports: Sequence[Report] = REPORTS, params: ReportParams | None = None) -> Column:
    """Over report states: the row's tab-separated report line, formatted for its report."""
    params = params or ReportParams()
    branches = []
    for report in reports:
        cells = [(_INT_SLOT if typ is IntegerType else _TEXT_SLOT, typ()) for _, _, typ in report.keys(params)]
        if report.kind == "count":
            cells.append(("transactions", LongType()))
        elif report.kind == "mean":
            cells.append(("_avg", DoubleType()))
        else:
            cells += [("_min", DoubleType()), ("_max", DoubleType())]
        branches.append(f"WHEN report = {sql_string(report.name)} THEN {format_line_sql(cells)}")
    return F.expr(f"CASE {' '.join(branches)} END")


def formatted_from_states(
    states: DataFrame, reports: Sequence[Report] = REPORTS, params: ReportParams | None = None
) -> DataFrame:
    """All reports as ``(report, value)`` rows, value being the tab-separated line."""
    return states.select("report", formatted_line(reports, params).alias("value"))


def run_reports_single_pass(
    rows: DataFrame, reports: Sequence[Report] = REPORTS, params: ReportParams | None = None
) -> dict[str, DataFrame]:
    """Typed results of several reports computed from one scan and one shuffle."""
    params = params or ReportParams()
    states = report_states(rows, reports, params)
    return {r.name: report_from_states(states, r, params) for r in reports}
