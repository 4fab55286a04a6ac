"""Column helpers shared by the text operators; all of them are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda variable keeps its value, while the optimizer may repeat a plain column's
    expression for every element that a higher-order function visits.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def white_space_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    # Splitting at a single character is several times faster than at a pattern.
    for other in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, each lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name in taken:
            name += "_"
        free.append(name)
    return free
