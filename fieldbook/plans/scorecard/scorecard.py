"""The scorecard: one row per reviewer with errors, finished jobs, worked versus estimated time, and ranks."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import (
    or_zero,
    time_ratio,
    time_variance,
    whole_time_ratio,
)
from fieldbook.functions.periods import (
    Period,
    get_error_periods,
    to_calendar_periods,
    get_work_periods,
)
from fieldbook.operators.ranking import with_ranks
from fieldbook.plans.scorecard.credits import (
    SCORECARD_TABLES,
    get_credited_jobs,
    filter_reviewers,
)
from fieldbook.plans.scorecard.measures import (
    credit_totals,
    compute_error_totals,
    cast_estimates_to_double,
    compute_minute_totals,
)
from fieldbook.runtime import materialize
from fieldbook.settings import AS_OF, QUALITY_SURVEY_ID
from fieldbook.sources.tables import read_tables

SCORECARD_VIEW = "reviewer_scorecard"

PERIOD_MEASURES = ("finished", "minutes", "est_minutes", "variance", "ratio", "rank")
COST_COLUMNS = ("error_cost", "productivity_cost", "total_cost", "total_rank")


@dataclass(frozen=True)
class CostRates:
    """Unit costs per corrected error and per hour of review."""

    per_error: Decimal = Decimal("25.00")
    per_hour: Decimal = Decimal("18.00")


@dataclass(frozen=True)
class ScorecardRules:
    """Per-office scorecard configuration. Cost columns are null unless ``cost_rates`` is set."""

    quality_survey_id: int = QUALITY_SURVEY_ID
    first_weekday: int = calendar.SUNDAY
    whole_ratios: bool = False
    calendar_periods: bool = False
    cost_rates: CostRates | None = None


def compute_reviewer_measures(
    managers: DataFrame,
    timecards: DataFrame,
    job_export: DataFrame,
    rate_cards: DataFrame,
    as_of: datetime,
    rules: ScorecardRules = ScorecardRules(),
) -> DataFrame:
    """Compute each reviewer's errors, credits and minutes, plus the variance and ratio of worked to estimated time."""
    periods, error_periods = get_work_periods(
        as_of, rules.first_weekday
    ), get_error_periods(as_of)
    if rules.calendar_periods:
        periods, error_periods = to_calendar_periods(periods), to_calendar_periods(
            error_periods
        )
    ytd = periods["ytd"]
    cost_periods = (
        {"charged": Period(ytd.start, ytd.end or datetime.max)}
        if rules.cost_rates
        else {}
    )
    ratio_fn = whole_time_ratio if rules.whole_ratios else time_ratio
    comparisons = {
        f"{measure}_{name}": compare_fn(f"minutes_{name}", f"est_minutes_{name}")
        for measure, compare_fn in (("variance", time_variance), ("ratio", ratio_fn))
        for name in periods
    }
    return (
        filter_reviewers(managers)
        .join(
            compute_error_totals(
                job_export, as_of, rules.quality_survey_id, error_periods
            ),
            "mgr_id",
            "left",
        )
        .join(
            credit_totals(
                get_credited_jobs(timecards, job_export, rate_cards), periods
            ),
            "mgr_id",
            "left",
        )
        .join(
            compute_minute_totals(timecards, periods | cost_periods), "mgr_id", "left"
        )
        .withColumns(comparisons)
    )


def with_null_costs(measures: DataFrame) -> DataFrame:
    """Add the cost columns as typed nulls, so that the scorecard has the same schema with and without rates."""
    return measures.selectExpr(
        "*", *[f"CAST(NULL AS bigint) AS {name}" for name in COST_COLUMNS]
    )


def build_scorecard(
    managers: DataFrame,
    timecards: DataFrame,
    job_export: DataFrame,
    rate_cards: DataFrame,
    as_of: datetime,
    rules: ScorecardRules = ScorecardRules(),
) -> DataFrame:
    """Build the 38-column scorecard. ``as_of`` sets the reporting periods but does not filter the input rows.

    A reviewer without errors, credits or timecards has nulls in those measures, and nulls rank first.
    """
    periods = get_work_periods(as_of, rules.first_weekday)
    measures = compute_reviewer_measures(
        managers, timecards, job_export, rate_cards, as_of, rules
    )
    ranks = {"error_rank": "errors_ytd"} | {
        f"rank_{name}": f"ratio_{name}" for name in periods
    }
    if rules.cost_rates:
        measures = _with_costs(measures, rules.cost_rates)
        ranks["total_rank"] = "total_cost"
    else:
        measures = with_null_costs(measures)
    return with_ranks(
        materialize(cast_estimates_to_double(measures), "measures"), "mgr_id", ranks
    ).select(
        "mgr_id",
        "first_name",
        "last_name",
        *[f"errors_{name}" for name in get_error_periods(as_of)],
        "days_since_error",
        "error_rank",
        *[f"{measure}_{name}" for measure in PERIOD_MEASURES for name in periods],
        *COST_COLUMNS,
    )


def _with_costs(measures: DataFrame, rates: CostRates) -> DataFrame:
    extra_minutes = or_zero("minutes_charged") - or_zero("est_minutes_ytd")
    return measures.withColumns(
        {
            "error_cost": F.round(or_zero("errors_ytd") * rates.per_error).cast(
                "bigint"
            ),
            "productivity_cost": F.round(extra_minutes * rates.per_hour / 60).cast(
                "bigint"
            ),
        }
    ).withColumn("total_cost", F.col("error_cost") + F.col("productivity_cost"))


def reviewer_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality_survey_id: int = QUALITY_SURVEY_ID,
    view_name: str = SCORECARD_VIEW,
) -> DataFrame:
    """Build the scorecard from the current table contents, register it as a temporary view and return it."""
    tables = read_tables(spark, data_dir, *SCORECARD_TABLES)
    build_scorecard(
        *tables, as_of, ScorecardRules(quality_survey_id)
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def calendar_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality_survey_id: int = QUALITY_SURVEY_ID,
) -> DataFrame:
    """Build the scorecard over full calendar weeks, months and quarters, for comparison with the published one.

    There are no gaps between periods, and year-to-date minutes are limited to the year like the other measures.
    """
    rules = ScorecardRules(quality_survey_id, calendar_periods=True)
    return build_scorecard(
        *read_tables(spark, data_dir, *SCORECARD_TABLES), as_of, rules
    )


def reviewer_cost_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rates: CostRates = CostRates(),
) -> DataFrame:
    """Build the scorecard with costs rounded to whole currency units, ranking the lowest total cost first.

    Each error costs a flat rate. Productivity cost is the labor cost of this year's minutes in excess
    of the estimate, and is negative for a reviewer who is under the estimate. Null measures count as 0.
    """
    return build_scorecard(
        *read_tables(spark, data_dir, *SCORECARD_TABLES),
        as_of,
        ScorecardRules(cost_rates=rates),
    )
