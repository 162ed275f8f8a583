"""Ordered window computations over groups that are too large for one task.

A regular window sends a whole group to one task. These operators split each group into *segments*
by an expression that is non-decreasing in the sort order, such as the hour of a timestamp. Segments
are processed in parallel, and only their boundary rows are colocated to carry state between them.
The input is read once and never sampled, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SEGMENTS_PER_E_FOLD = 4096


def bucket_by_magnitude(column: str) -> Column:
    """Assign numbers of unknown range to narrow log-scale buckets, for use as segments."""
    return F.floor(
        F.signum(column)
        * F.log1p(F.abs(F.col(column).cast("double")))
        * _SEGMENTS_PER_E_FOLD
    )


@dataclass(frozen=True)
class Series:
    """A segmented window grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group."""

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column

    def with_running_total(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running total of ``value_col``, including the current row. Values must be non-null."""
        segment_window = self._segments().orderBy(*self.order)
        subtotals_df = df.withColumn("_segment", self.segment).withColumns(
            {
                output_col: F.sum(value_col).over(
                    segment_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_edge": F.lead(F.lit(False), 1, True).over(segment_window),
            }
        )
        cumulative_total = F.sum(output_col).over(
            self._edges().rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            subtotals_df.withColumn(
                "_carried", F.when(F.col("_edge"), cumulative_total - F.col(output_col))
            )
            .withColumn(
                output_col, F.col(output_col) + F.max("_carried").over(self._segments())
            )
            .drop("_segment", "_edge", "_carried")
        )

    def with_preceding(
        self, df: DataFrame, value: Column, n: int, output_col: str
    ) -> DataFrame:
        """Add an array of ``value`` from the previous ``n`` rows, nearest first and padded with nulls.

        The lags for a segment's first ``n`` rows all come from the first or last ``n`` rows of some
        segment, so only those boundary rows need to be colocated.
        """

        def build_lag_array(window: WindowSpec) -> Column:
            return F.array(
                *[F.lag(value, offset).over(window) for offset in range(1, n + 1)]
            )

        segment_window = self._segments().orderBy(*self.order)
        at_start = F.row_number().over(segment_window) <= n
        at_end = F.lead(F.lit(False), n, True).over(segment_window)
        return (
            df.withColumn("_segment", self.segment)
            .withColumns(
                {
                    output_col: F.when(~at_start, build_lag_array(segment_window)),
                    "_edge": at_start | at_end,
                }
            )
            .withColumn(
                output_col, F.coalesce(output_col, build_lag_array(self._edges()))
            )
            .drop("_segment", "_edge")
        )

    def _segments(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_segment")

    def _edges(self) -> WindowSpec:
        """Return a window with a group's boundary rows in one partition and other rows partitioned by segment."""
        return Window.partitionBy(
            *self.keys, "_edge", F.when(~F.col("_edge"), F.col("_segment"))
        ).orderBy(*self.order)
