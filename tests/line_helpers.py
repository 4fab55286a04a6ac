"""Writing line files and reading results in a fixed order."""

from __future__ import annotations


def write_lines(folder, name: str, lines: list[str], newline: str = "\n") -> str:
    """Write ``lines`` as one text file and return its path."""
    path = folder / name
    path.write_bytes(newline.join(lines).encode("utf-8") + newline.encode("utf-8"))
    return str(path)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows_of(df, *columns) -> list[tuple]:
    """Rows as tuples in a fixed order (NULLs first), for comparing results."""
    cols = columns or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_sort_key)
