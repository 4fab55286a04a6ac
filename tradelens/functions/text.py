"""Expressions for cleaning and comparing the text fields of trade records.

The rules are written once, as Spark SQL expression text over an input expression
(usually a column name), and turned into a ``Column`` with ``F.expr``. A rule applied
to ten fields is then a handful of calls from Python instead of hundreds, and the
result is the same built-in expression tree, evaluated in whole-stage generated code
on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by field trimming: every code point from U+0000 to U+0020
# (the C0 control characters and the space).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# The byte-order mark that some extracts carry at the start of a line or field.
BOM = "\ufeff"

# A field wholly wrapped in double quotes (at least two characters): the content
# between them, without the trim characters next to the quotes.
UNQUOTE_PATTERN = r'(?s)\A"[\x00-\x20]*(.*?)[\x00-\x20]*"\z'

# What may follow a header word that leaked into a report key: the end of the value
# or one ASCII white-space character.
LEAK_FOLLOWER = r"(\z|[ \t\n\x0B\f\r])"

# Field separator of the trade extracts.
SEPARATOR = ";"

# The ten positional fields of a trade record, in file order.
FIELDS = (
    "country",
    "year",
    "commodity_code",
    "commodity",
    "flow",
    "price",
    "weight",
    "unit",
    "amount",
    "category",
)

# Header recognition: accepted spellings (lower case) of the six fields that identify
# a header line. Price, weight, unit and amount are not examined. The fields are
# tested in this order and the test stops at the first miss; flow comes first because
# no real flow has the four letters of its header word, so a data row is settled
# after cleaning one field.
HEADER_WORDS = {
    "flow": ("flow",),
    "category": ("category",),
    "year": ("year",),
    "country": ("country", "country_or_area"),
    "commodity_code": ("commodity code", "comm_code"),
    "commodity": ("commodity",),
}


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding exactly ``text``.

    Quotes and backslashes are escaped, and control characters and the BOM are
    written as ``\\uXXXX`` so the statement stays printable.
    """
    out = []
    for ch in text:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ch == BOM:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def sql_name(column: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + column.replace("`", "``") + "`"


def drop_leading_bom_sql(x: str) -> str:
    """Remove one leading U+FEFF, if present."""
    return f"CASE WHEN startswith({x}, {sql_string(BOM)}) THEN substr({x}, 2) ELSE {x} END"


def clean_field_sql(x: str) -> str:
    """Normalise one raw field.

    NULL becomes empty; trim U+0000-U+0020 at both ends; drop one leading BOM; then,
    when at least two characters remain and both ends are a double quote, remove
    that pair and trim again. Inner and doubled quotes stay. Never NULL.

    Only a field that starts with a BOM or a quote can change after the trim, so the
    regular expressions run on those alone.
    """
    return _unwrap_sql(f"btrim(coalesce({x}, ''), {sql_string(TRIM_CHARS)})")


def clean_list_sql(x: str) -> str:
    """:func:`clean_field_sql` of every element of an array of text.

    The rule appears once, not once per field, and each field is trimmed once. Ten copies of
    it make a generated method too long for the JVM to compile, which then interprets it.
    """
    trimmed = f"transform({x}, f -> btrim(coalesce(f, ''), {sql_string(TRIM_CHARS)}))"
    return f"transform({trimmed}, f -> {_unwrap_sql('f')})"


def _unwrap_sql(trimmed: str) -> str:
    """A trimmed field without its leading BOM and its pair of quotes."""
    no_bom = f"regexp_replace({trimmed}, {sql_string(r"\A" + BOM)}, '')"
    unquoted = f"regexp_replace({no_bom}, {sql_string(UNQUOTE_PATTERN)}, '$1')"
    starts_odd = f"(startswith({trimmed}, '\"') OR startswith({trimmed}, {sql_string(BOM)}))"
    return f"CASE WHEN {starts_odd} THEN {unquoted} ELSE {trimmed} END"


def clean_field(x: str) -> Column:
    """:func:`clean_field_sql` of the SQL expression ``x`` as a Column."""
    return F.expr(clean_field_sql(x))


def is_header_sql(fields: Mapping[str, str]) -> str:
    """True for a header row, recognised by the content of six cleaned fields given
    as SQL text. The length of a field is compared before it is lower-cased, so a
    long description is rarely lower-cased. NULL fields make it false."""
    tests = []
    for name, words in HEADER_WORDS.items():
        x = fields[name]
        options = " OR ".join(f"(length({x}) = {len(w)} AND lower({x}) = {sql_string(w)})" for w in words)
        tests.append(f"({options})")
    return f"coalesce({' AND '.join(tests)}, false)"


def is_blank_sql(x: str) -> str:
    """True when the text holds only characters U+0000-U+0020, or nothing."""
    return f"(length(btrim({x}, {sql_string(TRIM_CHARS)})) = 0)"


def _irregular_case() -> tuple[str, str]:
    """Characters that lower-casing alone does not fold, and what each folds to.

    Two characters are equal but for case when their upper-case forms are, so each
    character folds to the lower-case form of its upper-case form: the long s to s, the
    micro sign and the Greek symbol letters to their letters. Sigmas are listed because
    lower-casing a whole word picks the final form by position. Dotted capital I and
    dotless small i both count as ``i``.
    """
    folded = {"İ": "i", "ı": "i", "Σ": "σ", "ς": "σ"}
    for c in map(chr, range(0x80, 0x10000)):
        upper = c.upper()
        lower = upper.lower()
        if len(upper) == len(lower) == 1 and lower != c.lower() and not c.isascii():
            folded.setdefault(c, lower)
    return "".join(folded), "".join(folded.values())


_IRREGULAR, _FOLDED = _irregular_case()


def fold_case_sql(x: str) -> str:
    """Case-fold text, character by character, for comparisons that ignore case.

    ``BRAZİL`` and ``brazıl`` compare equal to ``Brazil``, and ``ΟΔΟΣ`` to ``οδος``.
    """
    return f"lower(translate({x}, '{_IRREGULAR}', '{_FOLDED}'))"


def fold_case(c: Column) -> Column:
    """:func:`fold_case_sql` for a Column."""
    return F.lower(F.translate(c, _IRREGULAR, _FOLDED))


def equals_ignore_case_sql(x: str, value: str) -> str:
    """True when the whole value of ``x`` equals ``value`` ignoring case; NULL never
    matches and nothing is trimmed."""
    return f"coalesce({fold_case_sql(x)} = {fold_case_sql(sql_string(value))}, false)"


def equals_ignore_case(column: str, value: str) -> Column:
    return F.expr(equals_ignore_case_sql(sql_name(column), value))


def leaked_header_word_sql(x: str, word: str) -> str:
    """True when a non-empty value is ``word`` (ASCII case ignored) or starts with it
    followed by white space, as a header that slipped into a report key would."""
    pattern = r"(?i)\A" + word + LEAK_FOLLOWER
    return f"coalesce(length({x}) > 0 AND {x} RLIKE {sql_string(pattern)}, false)"


def leaked_header_word(column: str, word: str) -> Column:
    return F.expr(leaked_header_word_sql(sql_name(column), word))
