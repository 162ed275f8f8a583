"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank in ``rank_col``. Null keys form one group.

    Spark also applies a limit on a ranking function before the shuffle (``WindowGroupLimit``), so
    the task for a hot key receives ``n`` rows from each input partition, not the whole group.
    """
    rank_expr = F.rank() if ties else F.row_number()
    return df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).where(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``order_by`` must break ties for a deterministic result."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
