"""String comparison and formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(column: str | Column) -> Column:
    """Normalize a code for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(column))


def concat_null_safe(*columns: str | Column) -> Column:
    """Concatenate columns, treating nulls as empty strings."""
    return F.concat_ws("", *columns)


def has_text(column: str) -> Column:
    """Return whether a string is non-null and non-empty. Whitespace counts as text."""
    return F.coalesce(F.length(column) > 0, F.lit(False))


def is_blank(column: str) -> Column:
    """Return whether a string is null, empty or whitespace-only."""
    return ~F.coalesce(F.col(column).rlike(r"(?U)\S"), F.lit(False))


def strip_extension(filename: str | Column) -> Column:
    """Remove the last dot and everything after it."""
    return F.regexp_replace(filename, r"\.[^.]*\z", "")


def file_stem(path: str | Column) -> Column:
    """Return the filename without its directory or extension. Handles both POSIX and Windows separators."""
    return strip_extension(F.regexp_replace(path, r"(?s)\A.*[/\\]", ""))


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Join the names of all true conditions with commas, preserving their order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
