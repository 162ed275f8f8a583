"""Weekly and monthly history of the scorecard's time measures, each computed in one pass over the tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_month, stamp
from fieldbook.functions.measures import time_ratio, worked_minutes
from fieldbook.functions.periods import (
    WEEK,
    is_after_month_end,
    get_week_period,
    weeks_after,
    year_to_date,
)
from fieldbook.operators.dedup import top_per_key
from fieldbook.operators.joins import drop_nulls
from fieldbook.operators.ranking import with_ranks
from fieldbook.plans.scorecard.credits import (
    SCORECARD_TABLES,
    get_credited_jobs,
    filter_reviewers,
)
from fieldbook.plans.scorecard.measures import cast_estimates_to_double
from fieldbook.runtime import materialize
from fieldbook.settings import AS_OF
from fieldbook.sources.tables import read_tables
from fieldbook.sources.warehouse import Warehouse

HISTORY_TABLE = "scorecard_history"

# Sentinel week index for rows outside the requested weeks.
_OUT_OF_RANGE_WEEK = -1


def _aggregate_by_week(
    df: DataFrame, week: Column, measures: dict[str, Column], output_col: str
) -> DataFrame:
    """Return one row per manager with a map from week to summed ``measures``, at most one entry per week."""
    weekly = df.groupBy("mgr_id", week.alias("week")).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    entries = F.collect_list(F.struct("week", F.struct(*measures)))
    return weekly.groupBy("mgr_id").agg(F.map_from_entries(entries).alias(output_col))


def _get_week_total(map_col: str, field: str) -> Column:
    """Look up a weekly total. As in the scorecard, it defaults to 0 if the manager has rows outside that week."""
    week_totals = F.try_element_at(map_col, "week")
    has_other_weeks = F.size(map_col) > week_totals.isNotNull().cast("int")
    return F.coalesce(week_totals[field], F.when(has_other_weeks, 0)).alias(field)


def compute_weekly_measures(
    managers: DataFrame,
    timecards: DataFrame,
    job_export: DataFrame,
    rate_cards: DataFrame,
    first_as_of: datetime,
    n_weeks: int,
) -> DataFrame:
    """Compute the week-to-date measures for ``n_weeks`` weekly scorecard snapshots, starting at ``first_as_of``."""
    week_offset = weeks_after("out_stamp", get_week_period(first_as_of))
    week = (
        F.when(week_offset.between(0, n_weeks - 1), week_offset)
        .otherwise(_OUT_OF_RANGE_WEEK)
        .cast("int")
    )
    weekly_minutes = _aggregate_by_week(
        timecards, week, {"minutes": worked_minutes()}, "worked"
    )
    credit_measures = {
        "est_minutes": F.col("est_minutes"),
        "finished": F.col("n_finished"),
    }
    weekly_credits = _aggregate_by_week(
        get_credited_jobs(timecards, job_export, rate_cards),
        week,
        credit_measures,
        "credited",
    )
    measures = (
        filter_reviewers(managers)
        .join(weekly_minutes, "mgr_id", "left")
        .join(weekly_credits, "mgr_id", "left")
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1))))
        .select(
            (stamp(first_as_of) + F.make_dt_interval(F.col("week") * WEEK.days)).alias(
                "as_of"
            ),
            "mgr_id",
            _get_week_total("worked", "minutes"),
            _get_week_total("credited", "est_minutes"),
            _get_week_total("credited", "finished"),
        )
        .withColumn("ratio", time_ratio("minutes", "est_minutes"))
    )
    materialized = materialize(cast_estimates_to_double(measures), "weeks")
    return with_ranks(materialized, "mgr_id", {"ratio_rank": "ratio"}, within=["as_of"])


def scorecard_weekly_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    n_weeks: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the weekly measures for the ``n_weeks`` up to ``as_of`` and return the full history table.

    Defaults to every week of the year to date. Existing snapshots for those weeks are overwritten.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    n_weeks = n_weeks or (as_of - year_to_date(as_of).start) // WEEK + 1
    snapshot_times = [as_of - weeks_ago * WEEK for weeks_ago in range(n_weeks)]
    history = compute_weekly_measures(
        *read_tables(spark, data_dir, *SCORECARD_TABLES), snapshot_times[-1], n_weeks
    )
    with warehouse.change() as txn:
        txn.create(HISTORY_TABLE, history.schema)
        unchanged_history = txn.table(HISTORY_TABLE).where(
            ~F.col("as_of").isin(*map(stamp, snapshot_times))
        )
        return txn.replace(HISTORY_TABLE, unchanged_history.unionByName(history))


def monthly_leaderboard(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` reviewers per calendar month by lowest worked-to-estimated time ratio, including ties."""
    managers, timecards, job_export, rate_cards = read_tables(
        spark, data_dir, *SCORECARD_TABLES
    )

    def get_positive_monthly_totals(
        df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        grouped = drop_nulls(df, "out_stamp").groupBy(
            truncate_to_month("out_stamp").alias("month"), "mgr_id"
        )
        return grouped.agg(F.sum(value).alias(output_col)).where(F.col(output_col) > 0)

    credited_jobs = get_credited_jobs(timecards, job_export, rate_cards)
    monthly_ratios = (
        get_positive_monthly_totals(timecards, worked_minutes(), "minutes")
        .join(
            get_positive_monthly_totals(
                credited_jobs, F.col("est_minutes"), "est_minutes"
            ),
            ["month", "mgr_id"],
        )
        .join(filter_reviewers(managers), "mgr_id")
        .withColumn("ratio", time_ratio("minutes", "est_minutes"))
    )
    top_reviewers = top_per_key(
        cast_estimates_to_double(monthly_ratios),
        ["month"],
        ["ratio"],
        top_n,
        "place",
        ties=True,
    )
    return top_reviewers.select(
        "month",
        "mgr_id",
        "minutes",
        "est_minutes",
        "ratio",
        F.col("place").cast("bigint"),
    )


def period_gap_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reviewer's minutes per calendar month, and how many fall between reporting months or weeks.

    Gaps between weeks are based on scorecards evaluated at the same time of day as ``as_of``.
    """
    managers, timecards = read_tables(spark, data_dir, "managers", "timecards")
    gap_conditions = {
        "month_gap_minutes": is_after_month_end("out_stamp"),
        "week_gap_minutes": weeks_after("out_stamp", get_week_period(as_of)).isNull(),
    }
    monthly = (
        drop_nulls(timecards, "in_stamp", "out_stamp")
        .withColumn("minutes", worked_minutes())
        .groupBy("mgr_id", truncate_to_month("out_stamp").alias("month"))
        .agg(
            F.sum("minutes").alias("minutes"),
            *[
                F.sum(F.when(in_gap, F.col("minutes")).otherwise(0)).alias(name)
                for name, in_gap in gap_conditions.items()
            ],
        )
    )
    return monthly.join(filter_reviewers(managers).select("mgr_id"), "mgr_id")
