"""Range partitioning of rows by id into roughly equal-sized ranges."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_range_bounds(df: DataFrame, column: str, n_ranges: int) -> list[int]:
    """Compute range boundaries for an integer column from approximate quantiles."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return (
        (df.agg(F.percentile_approx(column, quantiles)).first()[0] or [])
        if quantiles
        else []
    )


def range_conditions(column: str, split_points: Sequence[int]) -> list[str]:
    """Build standard SQL range predicates in ascending order. Every row matches exactly one."""
    bounds = sorted(set(split_points))
    if not bounds:
        return ["1 = 1"]
    return [
        f"{column} IS NULL OR {column} <= {bounds[0]}",
        *[
            f"{column} > {low} AND {column} <= {high}"
            for low, high in itertools.pairwise(bounds)
        ],
        f"{column} > {bounds[-1]}",
    ]


def split_into_ranges(
    df: DataFrame, column: str, rows_per_range: int
) -> list[DataFrame]:
    """Split ``df`` into ascending ranges of about ``rows_per_range`` rows. Empty input returns no ranges."""
    n_ranges = math.ceil(df.count() / rows_per_range)
    conditions = (
        range_conditions(column, compute_range_bounds(df, column, n_ranges))
        if n_ranges
        else []
    )
    return [df.where(condition) for condition in conditions]


def split_by_weight(
    df: DataFrame, column: str, weight_col: str, weight_per_range: int
) -> list[DataFrame]:
    """Split a DataFrame of bounded size into ascending ranges whose weights sum to about ``weight_per_range``.

    A value heavy enough to span two consecutive boundaries is isolated in its own range.
    """
    weights = F.coalesce(weight_col, F.lit(0))
    n_ranges = math.ceil((df.agg(F.sum(weights)).first()[0] or 0) / weight_per_range)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = (
        list(
            map(math.floor, df.agg(F.percentile(column, quantiles, weights)).first()[0])
        )
        if quantiles
        else []
    )
    skew_bounds = [
        bound - 1
        for bound, next_bound in itertools.pairwise(bounds)
        if bound == next_bound
    ]
    return [
        df.where(condition)
        for condition in range_conditions(column, bounds + skew_bounds)
    ]
