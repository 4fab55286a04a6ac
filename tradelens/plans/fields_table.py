"""Jobs over ``trade_fields``: records already split into ten raw text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.text import FIELDS
from tradelens.operators import filters
from tradelens.plans import reports
from tradelens.plans.tables import read_table
from tradelens.sources import records
from tradelens.sources.records import DUCK_HEADER, duck_clean, duck_double, duck_int, duck_typed_columns


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_fields").select(*FIELDS)


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its ten fields normalised."""
    return records.clean_fields(_fields(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that are not header rows."""
    return records.drop_header_rows(records.clean_fields(_fields(spark, data_dir)))


def load_transactions_from_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows from the split records."""
    return records.load_transactions_from_fields(_fields(spark, data_dir))


def where_year(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Rows, as stored, whose year field reads as ``year``."""
    return filters.where_year(_fields(spark, data_dir), year)


def require_int(spark: SparkSession, data_dir: str, column: str = "year") -> DataFrame:
    """Rows with a valid 32-bit year, converted; other fields as stored."""
    return filters.require_int(_fields(spark, data_dir), column)


def require_double(spark: SparkSession, data_dir: str, column: str = "price") -> DataFrame:
    """Rows with a valid price, converted; other fields as stored."""
    return filters.require_double(_fields(spark, data_dir), column)


# DuckDB statements of the split-record jobs, over a ``trade_fields`` view.
CLEAN_FIELDS_SQL = "SELECT " + ", ".join(f"{duck_clean(f'coalesce({n}, \'\')')} AS {n}" for n in FIELDS) + " FROM trade_fields"
DROP_HEADER_ROWS_SQL = f"SELECT * FROM ({CLEAN_FIELDS_SQL}) WHERE NOT {DUCK_HEADER}"
LOAD_TRANSACTIONS_FROM_FIELDS_SQL = f"SELECT {duck_typed_columns()} FROM ({DROP_HEADER_ROWS_SQL})"
WHERE_YEAR_SQL = f"SELECT * FROM trade_fields WHERE {duck_int(duck_clean('year'))} = 2016"
REQUIRE_INT_SQL = (
    "SELECT " + ", ".join(f"{duck_int(duck_clean('year'))} AS year" if n == "year" else n for n in FIELDS)
    + f" FROM trade_fields WHERE {duck_int(duck_clean('year'))} IS NOT NULL"
)
REQUIRE_DOUBLE_SQL = (
    "SELECT " + ", ".join(f"{duck_double(duck_clean('price'))} AS price" if n == "price" else n for n in FIELDS)
    + f" FROM trade_fields WHERE {duck_double(duck_clean('price'))} IS NOT NULL"
)
