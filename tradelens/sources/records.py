"""Turning raw trade lines into typed transaction rows.

The extracts are semicolon-separated text with a fixed, positional ten-field layout.
Quotes do not protect a separator, headers may repeat anywhere and are recognised by
their content, and numbers are only valid in the strict grammar of
:mod:`tradelens.functions.numbers`. Rejected lines disappear without failing the job.

The steps are plain DataFrame transformations, so Catalyst prunes the fields a report
does not use and the whole chain runs in generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tradelens.functions.numbers import as_double, as_int32
from tradelens.functions.text import (
    FIELDS,
    HEADER_WORDS,
    SEPARATOR,
    clean_field,
    clean_list_sql,
    drop_leading_bom_sql,
    fold_case_sql,
    is_blank_sql,
    is_header_sql,
    sql_name,
    sql_string,
)

TEXT_FIELDS = ("country", "commodity_code", "commodity", "flow", "unit", "category")
DOUBLE_FIELDS = ("price", "weight", "amount")

# The typed transaction record.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("commodity_code", StringType()),
        StructField("commodity", StringType()),
        StructField("flow", StringType()),
        StructField("price", DoubleType()),
        StructField("weight", DoubleType()),
        StructField("unit", StringType()),
        StructField("amount", DoubleType()),
        StructField("category", StringType()),
    ]
)

# Reasons a raw line is rejected, in the order they are tested.
REJECT_BLANK = "blank"
REJECT_FIELD_COUNT = "field_count"
REJECT_HEADER = "header"


def _split_pattern(sep: str) -> str:
    """The regular expression ``split`` needs to cut at every literal ``sep``."""
    return sql_string(r"\Q" + sep + r"\E")


def _split_once(lines: DataFrame, keep: Sequence[str], value_col: str, sep: str = SEPARATOR) -> DataFrame:
    """Add ``_parts``, the BOM-stripped line split at every separator.

    The split sits behind a one-element ``explode`` so that filters on the parts stay
    above it instead of being pushed below with a second copy of the split.
    """
    body = drop_leading_bom_sql(sql_name(value_col))
    parts = F.expr(f"explode(array(split({body}, {_split_pattern(sep)}, -1)))")
    return lines.select(*keep, parts.alias("_parts"))


def split_records(
    lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value", sep: str = SEPARATOR
) -> DataFrame:
    """Ten raw string fields per line with exactly ten ``;``-separated fields.

    One leading BOM is removed first. Quotes do not protect a separator; empty and
    trailing empty fields count, so blank, truncated and over-long lines vanish while
    nine bare separators give ten empty fields. Fields are left uncleaned. ``sep`` is
    taken literally, never as a regular expression.
    """
    df = _split_once(lines, keep, value_col, sep).where(F.size("_parts") == len(FIELDS))
    return df.select(*keep, *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(FIELDS)])


def clean_fields(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Normalise raw text fields with :func:`clean_field_sql`; never NULL afterwards."""
    return df.withColumns({c: clean_field(sql_name(c)) for c in columns})


def _with_header_fields(df: DataFrame) -> DataFrame:
    """Add ``_h``, a struct of the six cleaned fields that the header test reads.

    The struct sits behind a one-element ``explode``. Without that barrier Catalyst
    would inline every cleaning expression into the test, recomputing each field for
    every word it is compared with; with it each field is cleaned once.
    """
    pairs = ", ".join(f"{sql_string(c)}, {sql_name(c)}" for c in HEADER_WORDS)
    return df.select("*", F.expr(f"explode(array(named_struct({pairs})))").alias("_h"))


_IS_HEADER = is_header_sql({c: f"_h.{sql_name(c)}" for c in HEADER_WORDS})


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose cleaned fields spell a header, at any position."""
    return _with_header_fields(df).where(F.expr("NOT " + _IS_HEADER)).drop("_h")


def type_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert cleaned text fields to the typed record; invalid numbers become NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in FIELDS:
        if name == "year":
            c = as_int32(name, types[name])
        elif name in DOUBLE_FIELDS:
            c = as_double(name, types[name])
        else:
            c = F.col(name)
        cols.append(c.alias(name))
    return df.select(*keep, *cols)


def load_transactions(
    lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value", sep: str = SEPARATOR
) -> DataFrame:
    """Typed transaction rows from raw lines; malformed and header lines are dropped.

    ``keep`` names input columns (for example ``file_name`` and ``line_no``) carried
    through in front of the ten record columns.
    """
    raw = split_records(lines, keep=keep, value_col=value_col, sep=sep)
    return type_fields(drop_header_rows(clean_fields(raw)), keep=keep)


def load_transactions_from_fields(fields: DataFrame) -> DataFrame:
    """Typed transaction rows from already split, still raw, ten-field text rows."""
    return type_fields(drop_header_rows(clean_fields(fields.select(*FIELDS))))


def normalize_rows(rows: DataFrame) -> DataFrame:
    """A typed transaction table with NULL text read as empty, as the reports expect."""
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS})


def line_status(
    lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value", sep: str = SEPARATOR
) -> DataFrame:
    """Each line with ``status``: ``accepted`` or the reason it is rejected.

    Reasons, tested in order after removing one leading BOM: ``blank`` (only
    characters U+0000-U+0020, or nothing), ``field_count`` (not exactly ten fields)
    and ``header``. The cleaned fields are kept for accepted lines.

    Each ``explode`` of one element keeps what it holds from being computed again by
    every expression and filter that reads it.
    """
    body = drop_leading_bom_sql(sql_name(value_col))
    line = (
        f"explode(array(named_struct('blank', {is_blank_sql(body)}, "
        f"'parts', split({body}, {_split_pattern(sep)}, -1))))"
    )
    ten = f"size(_line.parts) = {len(FIELDS)}"
    cleaned = f"explode(array(CASE WHEN {ten} THEN {clean_list_sql('_line.parts')} END))"
    fields = lines.select(*keep, F.expr(line).alias("_line")).select(
        *keep, F.col("_line.blank").alias("_blank"), F.expr(ten).alias("_ten"), F.expr(cleaned).alias("_fields")
    )
    is_header = is_header_sql({c: f"get(_fields, {FIELDS.index(c)})" for c in HEADER_WORDS})
    status = (
        f"CASE WHEN _blank THEN {sql_string(REJECT_BLANK)} WHEN NOT _ten THEN {sql_string(REJECT_FIELD_COUNT)} "
        f"WHEN {is_header} THEN {sql_string(REJECT_HEADER)} ELSE 'accepted' END"
    )
    named = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(FIELDS)]
    return fields.select(*keep, F.expr(status).alias("status"), *named)


# The same loading rules stated as DuckDB SQL over a ``trade_lines`` view, used to
# test the Spark loader against an independent engine. DuckDB cannot read hexadecimal
# floats or type suffixes, so those are decoded explicitly.

_DUCK_TRIM = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"
_DUCK_DECIMAL = "[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?"
_DUCK_HEX = "([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?"

# A header row, over cleaned text columns.
DUCK_HEADER = (
    "(lower(country) IN ('country', 'country_or_area') AND lower(year) = 'year' "
    "AND lower(commodity_code) IN ('commodity code', 'comm_code') AND lower(commodity) = 'commodity' "
    "AND lower(flow) = 'flow' AND lower(category) = 'category')"
)


def duck_clean(x: str) -> str:
    """DuckDB form of :func:`tradelens.functions.text.clean_field` (NULL stays NULL)."""
    trimmed = f"regexp_replace({x}, {_DUCK_TRIM}, '', 'g')"
    no_bom = f"(CASE WHEN starts_with({trimmed}, chr(65279)) THEN substr({trimmed}, 2) ELSE {trimmed} END)"
    inner = f"regexp_replace(substr({no_bom}, 2, length({no_bom}) - 2), {_DUCK_TRIM}, '', 'g')"
    return (
        f"(CASE WHEN length({no_bom}) >= 2 AND starts_with({no_bom}, '\"') AND ends_with({no_bom}, '\"') "
        f"THEN {inner} ELSE {no_bom} END)"
    )


def duck_int(x: str) -> str:
    """DuckDB form of :func:`tradelens.functions.numbers.parse_int32`."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def duck_double(x: str) -> str:
    """DuckDB form of :func:`tradelens.functions.numbers.parse_double`."""
    hex_value = (
        f"((CASE WHEN regexp_extract({x}, '{_DUCK_HEX}', 1) = '-' THEN -1.0 ELSE 1.0 END) * "
        f"TRY_CAST(('0x' || regexp_extract({x}, '{_DUCK_HEX}', 2) || regexp_extract({x}, '{_DUCK_HEX}', 3)) AS HUGEINT)::DOUBLE"
        f" / pow(16, length(regexp_extract({x}, '{_DUCK_HEX}', 3)))"
        f" * pow(2, TRY_CAST(regexp_extract({x}, '{_DUCK_HEX}', 4) AS INTEGER)))"
    )
    plain = f"TRY_CAST(regexp_replace({x}, '[dDfF]$', '') AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_DUCK_DECIMAL}') AND NOT regexp_full_match({x}, '[+-]?(NaN|Infinity)[dDfF]') "
        f"THEN {plain} "
        f"WHEN regexp_full_match({x}, '[+-]?0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?') "
        f"THEN {hex_value} END)"
    )


def duck_typed_columns() -> str:
    return ", ".join(
        duck_int(n) + f" AS {n}" if n == "year" else (duck_double(n) + f" AS {n}" if n in DOUBLE_FIELDS else n)
        for n in FIELDS
    )


def duck_cleaned_lines(source: str = "trade_lines", keep: Sequence[str] = ()) -> str:
    """Cleaned ten-field rows of the lines with exactly ten fields, headers included."""
    kept = "".join(f"{k}, " for k in keep)
    cols = ", ".join(f"{duck_clean(f'p[{i + 1}]')} AS {name}" for i, name in enumerate(FIELDS))
    split = (
        f"SELECT {kept}string_split(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, ';')"
        f" AS p FROM {source}"
    )
    return f"SELECT {kept}{cols} FROM ({split}) WHERE len(p) = 10"


def duck_load_transactions(source: str = "trade_lines", keep: Sequence[str] = ()) -> str:
    kept = "".join(f"{k}, " for k in keep)
    return f"SELECT {kept}{duck_typed_columns()} FROM ({duck_cleaned_lines(source, keep)}) WHERE NOT {DUCK_HEADER}"


# Typed transactions of the raw feed, in DuckDB.
LOAD_TRANSACTIONS_SQL = duck_load_transactions()

# Ten cleaned text fields of the accepted lines, in DuckDB (before number conversion).
CLEANED_RECORDS_SQL = f"SELECT * FROM ({duck_cleaned_lines()}) WHERE NOT {DUCK_HEADER}"


def duck_fold(x: str) -> str:
    """DuckDB form of :func:`tradelens.functions.text.fold_case`."""
    return fold_case_sql(x)


def duck_format(x: str, kind: str) -> str:
    """DuckDB form of a report cell: doubles with two decimals, half up on the
    shortest decimal form; integers and text plain; NULL empty."""
    if kind == "double":
        text = (
            f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' "
            f"WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
            f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,6)), 2) AS DECIMAL(38,2))::VARCHAR END"
        )
    else:
        text = f"CAST({x} AS VARCHAR)"
    return f"coalesce({text}, '')"
