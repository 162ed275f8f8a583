"""Intermediate scorecard results, for tracing a disputed figure back to the rule that produced it.

Each report applies one of the scorecard's own transformations to the full input tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day, days_since, stamp
from fieldbook.functions.measures import (
    has_finished_status,
    is_finished,
    worked_minutes,
)
from fieldbook.functions.periods import (
    WEEK,
    is_after_month_end,
    get_error_periods,
    get_week_period,
    weeks_after,
    get_work_periods,
)
from fieldbook.functions.text import normalize_code
from fieldbook.operators.ranking import with_ranks
from fieldbook.plans.scorecard import credits, measures
from fieldbook.plans.scorecard.scorecard import (
    compute_reviewer_measures,
    with_null_costs,
)
from fieldbook.runtime import materialize
from fieldbook.settings import AS_OF
from fieldbook.sources.tables import read_table, read_tables


def _select_manager_measures(totals: DataFrame, prefix: str) -> DataFrame:
    return totals.select(
        "mgr_id", *[name for name in totals.columns if name.startswith(prefix)]
    )


# Input data.


def all_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timecards table as read by the scorecard."""
    return read_table(spark, data_dir, "timecards")


def reviewer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers who appear on the scorecard as reviewers."""
    return credits.filter_reviewers(read_table(spark, data_dir, "managers"))


def blank_cost_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer roster with the cost columns, which stay null until rates are agreed."""
    return with_null_costs(reviewer_roster(spark, data_dir))


def quality_error_view(
    spark: SparkSession, data_dir: str, view_name: str = "quality_errors"
) -> DataFrame:
    """Register the individual quality errors as a temporary view for ad hoc SQL queries."""
    measures.quality_errors(
        read_table(spark, data_dir, "job_export")
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


# Worked time and reporting periods.


def timecard_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timecard with its worked minutes."""
    return all_timecards(spark, data_dir).withColumn("minutes", worked_minutes())


def _aggregate_minutes_by(
    spark: SparkSession, data_dir: str, **group_keys: Column
) -> DataFrame:
    grouped = timecard_minutes(spark, data_dir).groupBy(
        *[key.alias(name) for name, key in group_keys.items()]
    )
    return grouped.agg(
        F.count("*").alias("n_timecards"), F.sum("minutes").alias("minutes")
    )


def future_timecards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return timecards that end after ``as_of``. The scorecard still counts them."""
    return (
        all_timecards(spark, data_dir)
        .withColumn("as_of", stamp(as_of))
        .where("out_stamp > as_of")
    )


def last_weeks_timecards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the timecards that contribute to the last-week columns."""
    return all_timecards(spark, data_dir).where(
        get_work_periods(as_of)["lw"].contains("out_stamp")
    )


def timecard_period_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the minutes each timecard contributes to this month, this week and last week."""
    periods = get_work_periods(as_of)
    period_minutes = {
        f"minutes_{name}": periods[name].share("minutes", "out_stamp")
        for name in ("mtd", "wtd", "lw")
    }
    return timecard_minutes(spark, data_dir).withColumns(period_minutes)


def period_boundaries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each period's bounds and the number of timecards that end within them."""
    period_structs = [
        F.struct(
            F.lit(name).alias("period"),
            stamp(period.start).alias("starts"),
            (stamp(period.end) if period.end else F.lit(None)).alias("ends"),
            period.count("out_stamp").alias("n_timecards"),
        )
        for name, period in (get_work_periods(as_of) | get_error_periods(as_of)).items()
    ]
    return (
        all_timecards(spark, data_dir)
        .agg(F.array(*period_structs).alias("extents"))
        .select(F.inline("extents"))
    )


def minutes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company-wide timecard counts and minutes by calendar month."""
    return _aggregate_minutes_by(
        spark, data_dir, year=F.year("out_stamp"), month=F.month("out_stamp")
    )


def minutes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes by manager and year to show how much of ``minutes_ytd`` is from other years."""
    year_start = F.make_date(F.year("out_stamp"), F.lit(1), F.lit(1))
    return _aggregate_minutes_by(
        spark, data_dir, mgr_id=F.col("mgr_id"), year_start=year_start
    )


def minutes_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each month's minutes up to and after its period cutoff, 00:00 on its last day."""
    return _aggregate_minutes_by(
        spark,
        data_dir,
        last_day=F.last_day(truncate_to_day("out_stamp")),
        is_lost=is_after_month_end("out_stamp"),
    )


def minutes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company-wide minutes by day of the week (1 = Sunday)."""
    return _aggregate_minutes_by(spark, data_dir, weekday=F.dayofweek("out_stamp"))


def minutes_by_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate company-wide minutes by scorecard week. ``week_start`` is null in the gaps between weeks."""
    week = get_week_period(as_of)
    week_offset = F.make_dt_interval(
        (weeks_after("out_stamp", week) * WEEK.days).cast("int")
    )
    return _aggregate_minutes_by(
        spark, data_dir, week_start=stamp(week.start) + week_offset
    )


def error_ages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each quality error with its age in calendar days."""
    errors = measures.quality_errors(read_table(spark, data_dir, "job_export"))
    return errors.withColumn("days_ago", days_since(F.col("job_date"), as_of))


# Job credits.


def job_closers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest timecard, which determines who is credited with the job."""
    return credits.get_latest_timecards(all_timecards(spark, data_dir))


def closed_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows for jobs closed by a reviewer."""
    return credits.get_reviewed_rows(
        *read_tables(spark, data_dir, "managers", "timecards", "job_export")
    )


def covering_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each export row to every rate card that provides an estimate for it."""
    job_export, rate_cards = read_tables(spark, data_dir, "job_export", "rate_cards")
    return credits.with_covering_cards(
        job_export.select(*credits.CREDIT_COLUMNS), rate_cards
    )


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows by raw status and flag whether the status alone counts as finished."""
    status_counts = (
        read_table(spark, data_dir, "job_export")
        .groupBy("job_status")
        .agg(F.count("*").alias("n_rows"))
    )
    return status_counts.withColumn("finished", has_finished_status())


def finished_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (export row, rate card) pairs by status and release flag, marking which count as finished."""
    job_export, rate_cards = read_tables(spark, data_dir, "job_export", "rate_cards")
    pairs = credits.with_covering_cards(
        job_export.groupBy("survey_id", "wave_id", "job_status").count(), rate_cards
    )
    group_keys = [
        normalize_code("job_status").alias("status"),
        "release_flag",
        is_finished().alias("finished"),
    ]
    return pairs.groupBy(*group_keys).agg(F.sum("count").alias("n_pairs"))


# Totals for all managers, including non-reviewers.


def _get_minute_totals(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return measures.compute_minute_totals(
        all_timecards(spark, data_dir), get_work_periods(as_of)
    )


def _get_credit_totals(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    credited_jobs = credits.get_credited_jobs(
        *read_tables(spark, data_dir, "timecards", "job_export", "rate_cards")
    )
    return measures.cast_estimates_to_double(
        measures.credit_totals(credited_jobs, get_work_periods(as_of))
    )


def manager_total_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total minutes booked under each manager ID."""
    return _get_minute_totals(spark, data_dir, AS_OF).selectExpr(
        "mgr_id", "minutes_ytd AS minutes"
    )


def manager_period_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each manager's minutes from timecards ending this month, this week and last week."""
    return _get_minute_totals(spark, data_dir, as_of).drop("minutes_ytd")


def manager_finished_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count finished job credits per manager and period, including non-reviewers."""
    return _select_manager_measures(
        _get_credit_totals(spark, data_dir, as_of), "finished_"
    )


def manager_estimates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum estimated minutes per manager and period, including non-reviewers."""
    return _select_manager_measures(
        _get_credit_totals(spark, data_dir, as_of), "est_minutes_"
    )


def manager_error_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the errors attributed to each manager ID for the current year and each of its quarters."""
    return _select_manager_measures(
        measures.compute_error_totals(read_table(spark, data_dir, "job_export"), as_of),
        "errors_",
    )


def manager_error_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the number of days since the latest error for each manager ID."""
    return _select_manager_measures(
        measures.compute_error_totals(read_table(spark, data_dir, "job_export"), as_of),
        "days_",
    )


# Scorecard assembly.


def unranked_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reviewer's measures, with nulls where there is no underlying data."""
    tables = read_tables(spark, data_dir, *credits.SCORECARD_TABLES)
    return measures.cast_estimates_to_double(compute_reviewer_measures(*tables, as_of))


def reviewer_variances(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return actual minus estimated minutes per reviewer and period."""
    return _select_manager_measures(
        unranked_scorecard(spark, data_dir, as_of), "variance_"
    )


def reviewer_ratios(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ratio of actual to estimated minutes per reviewer and period."""
    return _select_manager_measures(
        unranked_scorecard(spark, data_dir, as_of), "ratio_"
    )


def reviewer_ratio_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reviewer's ratio and rank for the four work periods."""
    ratios = materialize(reviewer_ratios(spark, data_dir, as_of), "ratios")
    return with_ranks(
        ratios,
        "mgr_id",
        {f"rank_{name}": f"ratio_{name}" for name in get_work_periods(as_of)},
    )


def reviewer_error_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reviewer's year-to-date error count and rank."""
    return measures.reviewer_errors(spark, data_dir, as_of).select(
        "mgr_id", "errors_ytd", "error_rank"
    )
