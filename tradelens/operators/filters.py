"""Row filters used by the trade reports.

Each filter takes and returns a DataFrame and is a plain ``where`` that Catalyst can
combine with the scan and the aggregation after it. Filters that read text fields
work on typed rows and on raw text rows alike: raw text is cleaned before it is
tested, and only the tested field is converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tradelens.functions.numbers import parse_double_sql, parse_int32_sql
from tradelens.functions.text import clean_field_sql, equals_ignore_case, sql_name


def where_equals_ignore_case(df: DataFrame, **values: str) -> DataFrame:
    """Keep rows whose columns equal the given values as a whole, ignoring case.

    Several tests are ANDed. Dotted and dotless i count as ``i``; nothing is trimmed,
    and NULL never matches. ``where_equals_ignore_case(df, country="Brazil")``.
    """
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & equals_ignore_case(column, value)
    return df.where(cond)


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def where_year(df: DataFrame, year: int, column: str = "year") -> DataFrame:
    """Keep rows whose year, read as a number, equals ``year``.

    A typed column is compared directly, which lets Parquet skip row groups. A raw
    text column is cleaned and read as a 32-bit integer first, so ``+2016`` and
    ``02016`` match 2016 while ``2016.0`` does not; the row itself is left as stored.
    """
    if _is_numeric(df, column):
        return df.where(F.col(column) == F.lit(year))
    year_of_text = F.expr(parse_int32_sql(clean_field_sql(sql_name(column))))
    return df.where(year_of_text == F.lit(year))


def require_non_empty(df: DataFrame, column: str = "category") -> DataFrame:
    """Drop rows whose text in ``column`` is NULL or empty; spaces count as present."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def require_int(df: DataFrame, column: str = "year") -> DataFrame:
    """Convert ``column`` to a 32-bit integer and drop rows where that fails.

    Raw text is cleaned before conversion; the other columns are left as they are.
    """
    if _is_numeric(df, column):
        converted = F.col(column).cast("int")
    else:
        converted = F.expr(parse_int32_sql(clean_field_sql(sql_name(column))))
    out = df.withColumn(column, converted)
    return out.where(F.col(column).isNotNull())


def require_double(df: DataFrame, column: str = "price") -> DataFrame:
    """Convert ``column`` to a double and drop rows where that fails.

    Zero, negatives, NaN and infinities are valid values; ``n/a``, ``1,5`` and ``inf``
    are not.
    """
    if _is_numeric(df, column):
        converted = F.col(column).cast("double")
    else:
        converted = F.expr(parse_double_sql(clean_field_sql(sql_name(column))))
    out = df.withColumn(column, converted)
    return out.where(F.col(column).isNotNull())
