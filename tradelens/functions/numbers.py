"""Strict text-to-number conversion for trade fields.

Spark's own casts are more lenient than the trade-file rules: they trim padding and
read ``inf``, ``nan`` and ``infinity`` in any case. The rules here first test the text
against the exact grammar, then let Spark convert, so an invalid cell becomes NULL
instead of silently turning a mean into NaN. They are SQL expression text over an
input expression, like :mod:`tradelens.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tradelens.functions.text import sql_name, sql_string

# A 32-bit year: optional sign and ASCII digits; range is checked by the cast.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A double as the trade files write it: optional sign, then NaN or Infinity in exactly
# that case, or a decimal with optional exponent and a d/D/f/F suffix, or a
# hexadecimal float with a binary exponent.
DOUBLE_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?)\z"
)


def parse_int32_sql(x: str) -> str:
    """Text to a 32-bit integer; NULL when it is not an optional sign plus ASCII
    digits within range (``+2016`` and ``02016`` are 2016; ``2016.0`` is NULL)."""
    return f"CASE WHEN {x} RLIKE {sql_string(INT_PATTERN)} THEN try_cast({x} AS INT) END"


def parse_double_sql(x: str) -> str:
    """Text to a double; NULL unless the text follows the trade-file number grammar.
    NaN and infinities are kept; zero and negatives are valid."""
    return f"CASE WHEN {x} RLIKE {sql_string(DOUBLE_PATTERN)} THEN try_cast({x} AS DOUBLE) END"


def parse_int32(x: str) -> Column:
    return F.expr(parse_int32_sql(x))


def parse_double(x: str) -> Column:
    return F.expr(parse_double_sql(x))


def as_int32(column: str, data_type) -> Column:
    """A column as a 32-bit integer, whether it holds raw text or a number."""
    if isinstance(data_type, NumericType):
        return F.col(column).cast("int")
    return parse_int32(sql_name(column))


def as_double(column: str, data_type) -> Column:
    """A column as a double, whether it holds raw text or a number."""
    if isinstance(data_type, NumericType):
        return F.col(column).cast("double")
    return parse_double(sql_name(column))
