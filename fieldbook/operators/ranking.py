"""Exact ranks and medians without sorting a whole group in one task.

Both are computed from a histogram: equal values are aggregated before the shuffle, so ties add no
cost, and cumulative counts are computed segment by segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.joins import lookup
from fieldbook.operators.sequences import Series, bucket_by_magnitude


def _with_cumulative_count(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the number of rows in the group with a smaller value."""
    cumulative_df = Series(
        keys, [value_col], bucket_by_magnitude(value_col)
    ).with_running_total(histogram, "count", "below")
    return cumulative_df.withColumn("below", F.col("below") - F.col("count"))


def with_ranks(
    df: DataFrame, id_col: str, rank_cols: dict[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add rank columns. ``rank_cols`` maps each output column to the numeric column to rank by.

    Ranks are ascending with nulls first; ties share a rank and leave a gap after it. ``within`` and
    ``id_col`` must be non-null and together form a unique key. All ranks share the same shuffles.
    ``df`` is read three times, so materialize it first if it is expensive to compute.
    """
    row_keys = [*within, id_col]
    measures = F.array(*[F.col(column).cast("double") for column in rank_cols.values()])
    values_df = df.select(*row_keys, F.posexplode(measures).alias("measure", "value"))
    group_keys = [*within, "measure"]
    cumulative_df = _with_cumulative_count(
        values_df.groupBy(*group_keys, "value").count(), group_keys, "value"
    )
    ranks_df = (
        lookup(values_df, cumulative_df, [*group_keys, "value"], nulls_match=True)
        .groupBy(*row_keys)
        .agg(
            *[
                F.expr(f"max(below + 1) FILTER (WHERE measure = {i})").alias(name)
                for i, name in enumerate(rank_cols)
            ]
        )
    )
    return df.join(ranks_df, row_keys)


def mean_and_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``median`` per group from the ``count`` of each integer value.

    Keys and values must be non-null. For an even row count, the median is the mean of the middle two.
    """
    totals_df = histogram.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        (F.sum(F.col(value_col) * F.col("count")) / F.sum("count")).alias("mean"),
    )
    return (
        lookup(
            _with_cumulative_count(histogram, keys, value_col), totals_df, keys, "inner"
        )
        .where("n BETWEEN 2 * below AND 2 * (below + count)")
        .groupBy(*keys, "n", "mean")
        .agg(F.avg(value_col).alias("median"))
    )
