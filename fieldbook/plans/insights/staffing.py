"""Estimate each manager's review speed and forecast their workload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day
from fieldbook.functions.measures import or_zero, worked_minutes
from fieldbook.operators.joins import lookup, drop_nulls
from fieldbook.operators.tasks import spread
from fieldbook.plans.scorecard.credits import filter_reviewers
from fieldbook.runtime import checkpoint, materialize
from fieldbook.sources.tables import read_tables

# Longer timecards were left open by mistake and do not reflect time worked.
MAX_PLAUSIBLE_MINUTES = 480

FORECAST_FROM = date(2000, 11, 1)

# Exponential decay scales for a reviewer's workload share. A period's weight falls by a factor of e
# over this many periods, and again over this many of the reviewer's later timecards, because recent
# history is a large enough sample for a busy reviewer.
_MEMORY_PERIODS = 8
_MEMORY_TIMECARDS = 400

# Number of recent periods used to fit the linear trend in total workload.
_TREND_PERIODS = 6

# Maximum number of factor rows to broadcast: about 30 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000

_PAIRS_PER_TASK = 5_000_000
_PASSES_PER_CHECKPOINT = 4


def fit_speed_factors(pair_totals: DataFrame, n_passes: int) -> DataFrame:
    """Fit minutes per timecard as a manager ``factor`` times a survey baseline, using alternating updates.

    ``pair_totals`` holds ``n_timecards`` and ``minutes`` per manager and survey. If one dimension is
    small enough to broadcast, its cardinality also bounds the rows per key of the other dimension.
    The pairs are then cached partitioned by that other dimension, which is refitted without a shuffle.
    """
    other_keys = {"mgr_id": "survey_id", "survey_id": "mgr_id"}
    counts = pair_totals.agg(
        F.count("*").alias("n_pairs"),
        *[F.count_distinct(key).alias(key) for key in other_keys],
    ).first()
    partitioned_pairs = {
        key: spread(
            pair_totals, key, at_least=counts.n_pairs // _PAIRS_PER_TASK
        ).persist()
        for key, other_key in other_keys.items()
        if counts[other_key] <= MAX_BROADCAST_ROWS
    }

    def refit(key: str, fixed_factors: DataFrame) -> DataFrame:
        join_keys = [other_keys[key]]
        joined = (
            partitioned_pairs[key].join(F.broadcast(fixed_factors), join_keys, "left")
            if key in partitioned_pairs
            else lookup(pair_totals, fixed_factors, join_keys)
        )
        return joined.groupBy(key).agg(
            F.expr("sum(minutes) / sum(n_timecards * factor) AS factor")
        )

    manager_totals = pair_totals.groupBy("mgr_id").agg(
        F.sum("n_timecards").alias("n_timecards"), F.sum("minutes").alias("minutes")
    )
    factors = manager_totals.select("mgr_id", F.lit(1.0).alias("factor"))
    for remaining_passes in reversed(range(n_passes)):
        factors = refit("mgr_id", refit("survey_id", factors))
        if remaining_passes % _PASSES_PER_CHECKPOINT == 0:
            factors = checkpoint(factors)
    for cached in partitioned_pairs.values():
        cached.unpersist()
    return manager_totals.join(factors, "mgr_id")


def reviewer_speed_factors(
    spark: SparkSession, data_dir: str, n_passes: int = 20
) -> DataFrame:
    """Estimate each manager's speed factor, adjusted for survey difficulty. Values above 1 are slower."""
    timecards, job_export = read_tables(spark, data_dir, "timecards", "job_export")
    job_surveys = (
        drop_nulls(job_export, "survey_id")
        .groupBy("job_id")
        .agg(F.min("survey_id").alias("survey_id"))
    )
    durations = drop_nulls(timecards, "job_id", "mgr_id").select(
        "job_id", "mgr_id", worked_minutes().alias("minutes")
    )
    pair_totals = (
        lookup(
            durations.where(F.col("minutes").between(1, MAX_PLAUSIBLE_MINUTES)),
            job_surveys,
            ["job_id"],
            "inner",
        )
        .groupBy("mgr_id", "survey_id")
        .agg(F.count("*").alias("n_timecards"), F.sum("minutes").alias("minutes"))
    )
    return fit_speed_factors(materialize(pair_totals, "pairs"), n_passes)


def reviewer_workload_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_from: date = FORECAST_FROM,
    n_days: int = 14,
) -> DataFrame:
    """Return each reviewer's forecast and actual minutes for the ``n_days`` starting at ``forecast_from``.

    History is bucketed into periods of ``n_days``. Total workload follows a steady trend while
    per-reviewer minutes are noisy, so the forecast is the extrapolated total multiplied by the
    reviewer's exponentially weighted share since their first timecard.
    """
    managers, timecards = read_tables(spark, data_dir, "managers", "timecards")
    period = F.floor(
        F.datediff(truncate_to_day("out_stamp"), F.lit(forecast_from)) / n_days
    )
    workload = (
        timecards.where("out_stamp >= in_stamp")
        .select("mgr_id", period.alias("period"), worked_minutes().alias("minutes"))
        .where((F.col("minutes") <= MAX_PLAUSIBLE_MINUTES) & (F.col("period") <= 0))
        .groupBy("mgr_id", "period")
        .agg(F.sum("minutes").alias("minutes"), F.count("*").alias("n_timecards"))
    )
    workload = materialize(
        workload.join(filter_reviewers(managers).select("mgr_id"), "mgr_id"), "workload"
    )
    history = workload.where("period < 0")
    period_totals = history.groupBy("period").agg(F.sum("minutes").alias("total"))
    trend = F.coalesce(F.regr_intercept("total", "period"), F.avg("total"), F.lit(0))
    forecast_total = max(
        0.0,
        period_totals.where(F.col("period") >= -_TREND_PERIODS)
        .agg(F.round(trend, 3))
        .first()[0],
    )
    later_periods_window = (
        Window.partitionBy("mgr_id")
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    decay_exponent = (
        -F.col("period") / _MEMORY_PERIODS
        + or_zero(F.sum("n_timecards").over(later_periods_window)) / _MEMORY_TIMECARDS
    )
    shares = (
        history.groupBy("mgr_id")
        .agg(F.min("period").alias("first"))
        .selectExpr("mgr_id", "explode(sequence(first, -1)) AS period")
        .join(history, ["mgr_id", "period"], "left")
        .transform(lookup, period_totals, ["period"], "inner")
        .withColumn("weight", F.exp(-decay_exponent).cast("decimal(10,9)"))
        .groupBy("mgr_id")
        .agg(
            F.expr(
                "try_divide(double(sum(weight * minutes)), double(sum(weight * total)))"
            ).alias("share")
        )
    )
    return shares.join(workload.where("period = 0"), "mgr_id", "left").select(
        "mgr_id",
        or_zero("minutes").alias("actual_minutes"),
        (or_zero("share") * forecast_total).alias("forecast_minutes"),
    )
