"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if its runtime size allows. Otherwise adaptive query execution splits
    the skewed partitions of ``rows``, but only if both sides come directly from a shuffle whose
    partitioning no other operator depends on. Aggregating the table by the join keys just before
    the join, or aggregating by them afterwards, would prevent that. A null-safe join partitions by
    its own derived expressions, so it always gets dedicated shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        table = drop_nulls(table, *keys)
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``other``. Either side may be skewed; null keys never match."""
    return lookup(
        drop_nulls(rows, *keys), other.select(*keys).distinct(), keys, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no match in ``other``, the complement of :func:`semi_join`."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Like ``dropna``, but supports predicate pushdown."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
