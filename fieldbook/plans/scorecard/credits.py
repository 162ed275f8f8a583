"""Attribute reviewed jobs to reviewers and calculate their credits.

A job is attributed to the manager on its latest timecard. If that manager is a reviewer, they get
one credit per matching (export row, rate card) pair for the job. Unlike the job load, matching
ignores the rate card's client and any overrides, and keeps every matching card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import (
    has_finished_status,
    is_finished,
    is_on_releasable_hold,
    or_zero,
)
from fieldbook.functions.text import normalize_code
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import lookup, union_all, drop_nulls
from fieldbook.settings import ALL_WAVES_ROLLUP
from fieldbook.sources.tables import read_tables

SCORECARD_TABLES = ("managers", "timecards", "job_export", "rate_cards")

# Export columns required to calculate credits.
CREDIT_COLUMNS = ("job_id", "survey_id", "wave_id", "job_status")


def filter_reviewers(managers: DataFrame) -> DataFrame:
    return managers.where(F.col("is_reviewer") == 1).drop("is_reviewer")


def filter_reviewer_rows(df: DataFrame, managers: DataFrame) -> DataFrame:
    """Return the rows whose ``mgr_id`` belongs to a reviewer."""
    return lookup(df, filter_reviewers(managers).select("mgr_id"), ["mgr_id"], "inner")


def get_latest_timecards(timecards: DataFrame) -> DataFrame:
    """Return the ``mgr_id`` and ``out_stamp`` of each job's latest timecard by end time.

    An open timecard is selected only if all of the job's timecards are open. Ties are broken by
    the lowest manager id, with nulls first.
    """
    return first_per_key(
        timecards.select("job_id", "mgr_id", "out_stamp"),
        ["job_id"],
        [F.desc_nulls_last("out_stamp"), "mgr_id"],
    )


def split_cards_by_coverage(rate_cards: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Split rate cards into single-wave and all-wave DataFrames, indexed by their join keys.

    Using two equi-joins on these keys avoids comparing a job with cards for other waves of its survey.
    """
    covers_all_waves = normalize_code("rollup_type").eqNullSafe(ALL_WAVES_ROLLUP)
    return {
        ("survey_id", "wave_id"): rate_cards.where(~covers_all_waves),
        ("survey_id",): rate_cards.where(covers_all_waves),
    }


def with_covering_cards(df: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Join each row to every rate card that covers its survey and wave, returning one row per match."""
    return union_all(
        lookup(
            df,
            cards.select(*join_keys, "card_id", "est_minutes", "release_flag"),
            join_keys,
            "inner",
        )
        for join_keys, cards in split_cards_by_coverage(rate_cards).items()
    )


def job_worth(job_export: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Compute the credit totals for each job: ``n_credits``, ``n_finished`` and ``est_minutes``.

    Rate cards are aggregated before the join to avoid fan-out. ``n_rows`` counts the export rows
    that earn a credit; jobs with no credits are excluded.
    """
    export_df = drop_nulls(job_export, "job_id", "survey_id").select(*CREDIT_COLUMNS)
    card_totals = F.expr(
        "struct(count(*) AS n, count_if(release_flag = 1) AS released, sum(est_minutes) AS minutes)"
    )
    for level, (join_keys, cards) in zip(
        ("wave", "survey"), split_cards_by_coverage(rate_cards).items()
    ):
        export_df = lookup(
            export_df,
            cards.groupBy(*join_keys).agg(card_totals.alias(level)),
            join_keys,
        )
    n_cards = or_zero("wave.n") + or_zero("survey.n")
    n_released = or_zero("wave.released") + or_zero("survey.released")
    n_finished = (
        F.when(has_finished_status(), n_cards)
        .when(is_on_releasable_hold(), n_released)
        .otherwise(0)
    )
    return (
        export_df.where(n_cards > 0)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(n_cards).alias("n_credits"),
            F.sum(n_finished).alias("n_finished"),
            F.expr(
                "sum(coalesce(wave.minutes + survey.minutes, wave.minutes, survey.minutes))"
            ).alias("est_minutes"),
        )
    )


def get_credited_jobs(
    timecards: DataFrame, job_export: DataFrame, rate_cards: DataFrame
) -> DataFrame:
    """Join :func:`job_worth` to each job's latest timecard, whether or not its manager is a reviewer."""
    return get_latest_timecards(timecards).join(
        job_worth(job_export, rate_cards), "job_id"
    )


def get_reviewed_rows(
    managers: DataFrame, timecards: DataFrame, job_export: DataFrame
) -> DataFrame:
    """Return the export rows of jobs attributed to a reviewer, joined to each job's latest timecard."""
    reviewer_timecards = filter_reviewer_rows(get_latest_timecards(timecards), managers)
    return lookup(
        job_export.select(*CREDIT_COLUMNS), reviewer_timecards, ["job_id"], "inner"
    )


def reviewer_job_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credit, for tracing scorecard totals back to their jobs and rate cards."""
    managers, timecards, job_export, rate_cards = read_tables(
        spark, data_dir, *SCORECARD_TABLES
    )
    return with_covering_cards(
        get_reviewed_rows(managers, timecards, job_export), rate_cards
    ).select(
        "job_id",
        "mgr_id",
        "out_stamp",
        "card_id",
        "est_minutes",
        is_finished().alias("finished"),
    )


def credit_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that have timecards but are not credited exactly once, with the reason for each."""
    managers, timecards, job_export, rate_cards = read_tables(
        spark, data_dir, *SCORECARD_TABLES
    )
    jobs = get_latest_timecards(drop_nulls(timecards, "job_id")).join(
        job_worth(job_export, rate_cards), "job_id", "left"
    )
    jobs = jobs.join(
        job_export.groupBy("job_id").agg(F.lit(True).alias("exported")),
        "job_id",
        "left",
    )
    jobs = lookup(
        jobs,
        filter_reviewers(managers).select("mgr_id", F.lit(True).alias("reviews")),
        ["mgr_id"],
    )
    reason = (
        F.when(F.isnull("reviews"), "not_reviewer")
        .when(F.isnull("exported"), "not_exported")
        .when(F.isnull("n_credits"), "no_card")
        .when(F.col("n_rows") > 1, "repeated_export")
        .otherwise("several_cards")
    )
    n_credits = or_zero(F.when(F.col("reviews"), F.col("n_credits")))
    return jobs.select(
        "job_id", "mgr_id", n_credits.alias("n_credits"), reason.alias("reason")
    ).where("n_credits <> 1")
