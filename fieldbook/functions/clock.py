"""Date and time arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, where some
local times do not exist. These functions measure from a fixed origin instead, so results are
independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Precedes every timestamp, so integer division is never applied to a negative interval.
_ORIGIN = datetime.min


def timestamp_literal_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def stamp(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(timestamp_literal_sql(moment))


def time_bucket_sql(column: str, interval: str) -> str:
    return f"({column} - {timestamp_literal_sql(_ORIGIN)}) div INTERVAL {interval}"


def tick(column: str, interval: str) -> Column:
    """Return a timestamp's bucket index for buckets of size ``interval``, e.g. ``"30 MINUTE"``."""
    return F.expr(time_bucket_sql(column, interval))


def day_bucket_to_date(day_bucket: Column) -> Column:
    """Convert a one-day bucket index back to a date."""
    return F.date_add(stamp(_ORIGIN).cast("date"), day_bucket.cast("int"))


def minutes_between(start: str, end: str) -> Column:
    """Count minute boundaries crossed: 10:00:59 to 10:01:00 is one. Negative if ``end`` precedes ``start``."""
    return tick(end, "1 MINUTE") - tick(start, "1 MINUTE")


def days_since(moment: Column, as_of: datetime) -> Column:
    """Count calendar days from ``moment`` to ``as_of``. Negative for future dates."""
    return F.datediff(F.lit(as_of.date()), moment.cast("date")).cast("bigint")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(truncate_to_day(column), "month")


def truncate_to_quarter(column: str) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(truncate_to_day(column), "quarter")
