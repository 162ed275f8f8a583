"""Review workflow reports: backlog, handoffs between managers and quality check sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import (
    truncate_to_day,
    minutes_between,
    truncate_to_month,
    tick,
)
from fieldbook.functions.measures import worked_minutes
from fieldbook.operators.dedup import top_per_key
from fieldbook.operators.joins import drop_nulls
from fieldbook.operators.sequences import Series
from fieldbook.plans.scorecard.credits import get_latest_timecards, filter_reviewers
from fieldbook.runtime import checkpoint
from fieldbook.settings import AS_OF, QUALITY_SURVEY_ID
from fieldbook.sources.tables import read_table, read_tables


def compute_review_minutes(timecards: DataFrame) -> DataFrame:
    """Compute each job's review ``minutes`` and ``ended_at`` from closed timecards of non-negative duration."""
    return (
        timecards.where("job_id IS NOT NULL AND out_stamp >= in_stamp")
        .groupBy("job_id")
        .agg(
            F.sum(worked_minutes()).alias("minutes"),
            F.max("out_stamp").alias("ended_at"),
        )
    )


def last_timecard_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest timecard along with its total and open timecard counts."""
    timecards = read_table(spark, data_dir, "timecards")
    counts = timecards.groupBy(F.col("job_id").alias("counted_id")).agg(
        F.count("*").alias("n_timecards"),
        F.count_if(F.isnull("out_stamp")).alias("n_open"),
    )
    return (
        get_latest_timecards(timecards)
        .join(counts, F.expr("job_id <=> counted_id"))
        .drop("counted_id")
    )


def review_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job handoff counts and mean wait time for each (from, to) pair of managers.

    The scorecard charges time to every manager who worked on a job, but credits only the last one.
    """
    timecards = read_table(spark, data_dir, "timecards")
    complete_timecards = drop_nulls(timecards, *timecards.columns).distinct()
    job_series = Series(
        ["job_id"], ["in_stamp", "out_stamp", "mgr_id"], tick("in_stamp", "1 HOUR")
    )
    return (
        job_series.with_preceding(
            complete_timecards, F.struct("mgr_id", "out_stamp"), 1, "earlier"
        )
        .withColumn("previous", F.col("earlier")[0])
        .where("previous.mgr_id <> mgr_id")
        .groupBy(
            F.col("previous.mgr_id").alias("from_mgr_id"),
            F.col("mgr_id").alias("to_mgr_id"),
        )
        .agg(
            F.count("*").alias("n_handoffs"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.avg(minutes_between("previous.out_stamp", "in_stamp")).alias(
                "mean_wait_minutes"
            ),
        )
    )


def review_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality_survey_id: int = QUALITY_SURVEY_ID,
) -> DataFrame:
    """Count the jobs that arrived, were picked up and were still waiting on each day through ``as_of``.

    A job enters the queue on its first report date and leaves when its first timecard starts, but
    never before it entered. Quality checks are excluded because they are not reviewed.
    """
    job_export, timecards = read_tables(spark, data_dir, "job_export", "timecards")
    as_of_date = F.lit(as_of.date())
    arrivals = (
        drop_nulls(job_export, "job_id", "report_date")
        .where(~F.col("survey_id").eqNullSafe(quality_survey_id))
        .groupBy("job_id")
        .agg(F.min(truncate_to_day("report_date")).alias("arrived"))
    )
    review_starts = timecards.groupBy("job_id").agg(
        F.min(truncate_to_day("in_stamp")).alias("started")
    )
    events = arrivals.join(review_starts, "job_id", "left").selectExpr(
        "stack(2, arrived, 1, 0, if(started < arrived, arrived, started), 0, 1) AS (day, n_arrived, n_picked_up)"
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_arrived", "n_picked_up")]
    event_counts = checkpoint(
        events.where(F.col("day") <= as_of_date).groupBy("day").agg(*count_aggs)
    )
    date_spine = event_counts.agg(F.min("day").alias("first")).select(
        F.explode(F.sequence("first", as_of_date)).alias("day")
    )
    daily_counts = (
        date_spine.join(event_counts, "day", "left")
        .fillna(0)
        .withColumn("growth", F.expr("n_arrived - n_picked_up"))
    )
    return (
        Series([], ["day"], F.year("day"))
        .with_running_total(daily_counts, "growth", "n_waiting")
        .drop("growth")
    )


def quality_check_sample(
    spark: SparkSession, data_dir: str, seed: int = 42, sample_size: int = 3
) -> DataFrame:
    """Sample up to ``sample_size`` closed jobs per reviewer and month for quality checks.

    Jobs are selected by a seeded hash of their ID, so sampling is uniform and deterministic for a given seed.
    """
    managers, timecards = read_tables(spark, data_dir, "managers", "timecards")
    group_keys = ["mgr_id", "month"]
    jobs = get_latest_timecards(
        drop_nulls(timecards, "job_id", "out_stamp")
    ).withColumn("month", truncate_to_month("out_stamp"))
    sampled_jobs = top_per_key(
        jobs,
        group_keys,
        [F.xxhash64(F.lit(seed), "job_id"), "job_id"],
        sample_size,
        "pick_no",
    )
    group_sizes = jobs.groupBy(*group_keys).agg(F.count("*").alias("n_jobs"))
    sample = sampled_jobs.join(group_sizes, group_keys).join(
        filter_reviewers(managers), "mgr_id"
    )
    return sample.select(*group_keys, "pick_no", "job_id", "n_jobs")
