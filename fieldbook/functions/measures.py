"""Shared business metrics that must be computed consistently across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions.clock import minutes_between
from fieldbook.functions.text import normalize_code
from fieldbook.settings import FINISHED_STATUSES, RELEASABLE_STATUS

# Distinct-count sketches retain the 2**14 smallest hashes. They are exact up to that cardinality,
# have a 0.8% standard error above it, and are unaffected by row order and duplicates.
SKETCH_BITS = 14


def worked_minutes() -> Column:
    """Return a timecard's duration in minutes: negative if its timestamps are reversed, null if either is missing."""
    return minutes_between("in_stamp", "out_stamp")


def has_finished_status() -> Column:
    return normalize_code("job_status").isin(*FINISHED_STATUSES)


def is_on_releasable_hold() -> Column:
    return normalize_code("job_status") == RELEASABLE_STATUS


def is_finished() -> Column:
    """Return whether a job counts as finished under its joined rate card. Never null."""
    is_released = is_on_releasable_hold() & (F.col("release_flag") == 1)
    return F.coalesce(has_finished_status() | is_released, F.lit(False))


def time_variance(actual: str, estimate: str) -> Column:
    """Return actual minus estimated minutes."""
    return F.expr(f"double({actual} - {estimate})")


def time_ratio(actual: str, estimate: str) -> Column:
    """Return the ratio of actual to estimated time, or 0 whenever the estimate is 0."""
    return F.expr(f"if({estimate} = 0, 0D, double({actual}) / double({estimate}))")


def whole_time_ratio(actual: str, estimate: str) -> Column:
    """Compute :func:`time_ratio` with integer division, matching a database that stores integer estimates."""
    return F.expr(f"if({estimate} = 0, 0D, double({actual} div {estimate}))")


def any_differs(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Return whether any pair of columns differs, using null-safe comparison."""
    return F.expr(
        " OR ".join(f"{left} IS DISTINCT FROM {right}" for left, right in column_pairs)
    )


def or_zero(value: str | Column) -> Column:
    return F.coalesce(value, F.lit(0))
