"""The scorecard's three groups of measures: errors, finished work and time worked.

Each is aggregated per manager before the join to the managers table, so a skewed key such as a
shared login is reduced to a single row first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import days_since
from fieldbook.functions.measures import worked_minutes
from fieldbook.functions.periods import Period, get_error_periods, get_work_periods
from fieldbook.operators.ranking import with_ranks
from fieldbook.plans.scorecard.credits import (
    SCORECARD_TABLES,
    get_credited_jobs,
    filter_reviewers,
)
from fieldbook.runtime import materialize
from fieldbook.settings import AS_OF, QUALITY_SURVEY_ID
from fieldbook.sources.tables import read_tables


def quality_errors(
    job_export: DataFrame, quality_survey_id: int = QUALITY_SURVEY_ID
) -> DataFrame:
    """Return one row per quality error, with the responsible ``mgr_id`` and the ``job_date``."""
    quality_checks = job_export.where(F.col("survey_id") == quality_survey_id)
    return quality_checks.select(F.col("user_loc_id").alias("mgr_id"), "job_date")


def compute_error_totals(
    job_export: DataFrame,
    as_of: datetime,
    quality_survey_id: int = QUALITY_SURVEY_ID,
    periods: dict[str, Period] | None = None,
) -> DataFrame:
    """Compute each manager's year-to-date and quarterly error counts, and days since their latest error in any year."""
    periods = periods or get_error_periods(as_of)
    counts = [
        period.count("job_date").alias(f"errors_{name}")
        for name, period in periods.items()
    ]
    recency = days_since(F.max("job_date"), as_of).alias("days_since_error")
    return (
        quality_errors(job_export, quality_survey_id)
        .groupBy("mgr_id")
        .agg(*counts, recency)
    )


def compute_minute_totals(
    timecards: DataFrame, periods: dict[str, Period]
) -> DataFrame:
    """Sum worked minutes per manager and period. Each timecard counts in full toward the period it ends in.

    By convention, an open-ended period such as the published year to date includes all timecards from any year.
    """
    totals = {
        name: p.total("minutes", "out_stamp") if p.end else F.sum("minutes")
        for name, p in periods.items()
    }
    return (
        timecards.withColumn("minutes", worked_minutes())
        .groupBy("mgr_id")
        .agg(*[total.alias(f"minutes_{name}") for name, total in totals.items()])
    )


def credit_totals(credited_jobs: DataFrame, periods: dict[str, Period]) -> DataFrame:
    """Sum finished credits and the estimated minutes of all credits, per manager and period."""
    return credited_jobs.groupBy("mgr_id").agg(
        *[
            period.total(value_col, "out_stamp").alias(f"{prefix}_{name}")
            for prefix, value_col in (
                ("finished", "n_finished"),
                ("est_minutes", "est_minutes"),
            )
            for name, period in periods.items()
        ]
    )


def cast_estimates_to_double(df: DataFrame) -> DataFrame:
    """Cast the ``est_*`` columns to double for output. They are summed as decimals first to keep totals exact."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in df.columns
            if name.startswith("est_")
        }
    )


def reviewer_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reviewer's worked minutes in the four reporting periods, or nulls if they have no timecards."""
    managers, timecards = read_tables(spark, data_dir, "managers", "timecards")
    totals = compute_minute_totals(timecards, get_work_periods(as_of))
    return filter_reviewers(managers).select("mgr_id").join(totals, "mgr_id", "left")


def reviewer_productivity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return finished jobs and estimated minutes in the four reporting periods for each reviewer with a credit."""
    managers, timecards, job_export, rate_cards = read_tables(
        spark, data_dir, *SCORECARD_TABLES
    )
    totals = credit_totals(
        get_credited_jobs(timecards, job_export, rate_cards), get_work_periods(as_of)
    )
    return cast_estimates_to_double(
        filter_reviewers(managers).select("mgr_id").join(totals, "mgr_id")
    )


def reviewer_errors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality_survey_id: int = QUALITY_SURVEY_ID,
) -> DataFrame:
    """Return each reviewer's error counts and rank. Reviewers with no errors on record have nulls and rank first."""
    managers, job_export = read_tables(spark, data_dir, "managers", "job_export")
    totals = compute_error_totals(job_export, as_of, quality_survey_id)
    errors = filter_reviewers(managers).select("mgr_id").join(totals, "mgr_id", "left")
    return with_ranks(
        materialize(errors, "errors"), "mgr_id", {"error_rank": "errors_ytd"}
    )
