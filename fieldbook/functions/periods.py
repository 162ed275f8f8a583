"""Scorecard reporting periods and per-period aggregates.

Published figures depend on these non-standard business definitions:

* the year has no upper bound, so future-dated rows are included;
* a month or quarter ends at 00:00 on its last day, which excludes most of that day;
* week bounds retain the ``as_of`` time of day, so weeks span six days with a one-day gap between them.

Periods overlap, so they are implemented as conditional aggregates rather than grouping keys.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day, stamp, timestamp_literal_sql

WEEK = timedelta(days=7)
WEEK_SPAN = timedelta(days=6)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. Open-ended if ``end`` is None."""

    start: datetime
    end: datetime | None = None

    def contains(self, column: str) -> Column:
        return F.expr(self._condition(column))

    def share(self, value_expr: str, timestamp_col: str) -> Column:
        """Return ``value_expr`` for rows within the period and 0 otherwise, including for null timestamps."""
        return F.expr(f"if({self._condition(timestamp_col)}, {value_expr}, 0)")

    def total(self, value_expr: str, timestamp_col: str) -> Column:
        return F.sum(self.share(value_expr, timestamp_col))

    def count(self, timestamp_col: str) -> Column:
        return F.count_if(self.contains(timestamp_col))

    def _condition(self, column: str) -> str:
        lower_bound = f"{column} >= {timestamp_literal_sql(self.start)}"
        return (
            lower_bound
            if self.end is None
            else f"{lower_bound} AND {column} <= {timestamp_literal_sql(self.end)}"
        )


def _get_month_range(year: int, start_month: int, end_month: int) -> Period:
    return Period(
        datetime(year, start_month, 1),
        datetime(year, end_month, calendar.monthrange(year, end_month)[1]),
    )


def year_to_date(as_of: datetime) -> Period:
    return Period(datetime(as_of.year, 1, 1))


def get_week_period(as_of: datetime, first_weekday: int = calendar.SUNDAY) -> Period:
    start = as_of - timedelta(days=(as_of.weekday() - first_weekday) % 7)
    return Period(start, start + WEEK_SPAN)


def get_work_periods(
    as_of: datetime, first_weekday: int = calendar.SUNDAY
) -> dict[str, Period]:
    """Return the current year, month and week and the previous week, keyed by column suffix."""
    return {
        "ytd": year_to_date(as_of),
        "mtd": _get_month_range(as_of.year, as_of.month, as_of.month),
        "wtd": get_week_period(as_of, first_weekday),
        "lw": get_week_period(as_of - WEEK, first_weekday),
    }


def get_error_periods(as_of: datetime) -> dict[str, Period]:
    """Return the current year and its four quarters, keyed by column suffix."""
    quarters = {
        f"q{quarter}": _get_month_range(as_of.year, 3 * quarter - 2, 3 * quarter)
        for quarter in (1, 2, 3, 4)
    }
    return {"ytd": year_to_date(as_of)} | quarters


def to_calendar_periods(periods: dict[str, Period]) -> dict[str, Period]:
    """Expand each period to full calendar days. Open-ended periods are capped at year end."""
    return {
        name: Period(
            datetime.combine(period.start, time.min),
            datetime.combine(period.end or date(period.start.year, 12, 31), time.max),
        )
        for name, period in periods.items()
    }


def weeks_after(column: str, week: Period) -> Column:
    """Return a timestamp's week offset from ``week``, or null if it falls in the one-day gap between weeks."""
    midnight = datetime.combine(week.start.date(), datetime.min.time())
    shifted_ts = F.col(column) - (stamp(week.start) - stamp(midnight))
    days = F.datediff(shifted_ts.cast("date"), F.lit(midnight.date()))
    is_boundary = shifted_ts == shifted_ts.cast("date").cast("timestamp_ntz")
    return F.when(
        (F.pmod(days, F.lit(WEEK.days)) < WEEK_SPAN.days) | is_boundary,
        F.floor(days / WEEK.days),
    )


def is_after_month_end(column: str) -> Column:
    """Return whether a timestamp is after 00:00 on the month's last day, and so outside the monthly period."""
    return F.col(column) > F.last_day(truncate_to_day(column)).cast("timestamp_ntz")
