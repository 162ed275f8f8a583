"""Measure and predict review times, and compare actuals with rate card estimates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import stamp
from fieldbook.functions.measures import or_zero, time_ratio
from fieldbook.operators.joins import lookup, union_all, drop_nulls
from fieldbook.operators.ranking import mean_and_median
from fieldbook.plans.scorecard.credits import split_cards_by_coverage
from fieldbook.plans.timecards.review_flow import compute_review_minutes
from fieldbook.runtime import materialize
from fieldbook.sources.tables import read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

TRAINING_CUTOFF = datetime(2000, 10, 15)

# Grouping keys from coarsest to finest, each with the number of jobs at which a group's own mean
# has the same weight as the prediction from the coarser groups.
SMOOTHING_WEIGHTS = {
    ("pay_band",): 20,
    ("estimate_band",): 20,
    ("survey_id",): 4,
    ("survey_id", "pay_band"): 20,
}

_COVERAGE_KEY = ["survey_id", "has_wave", "wave_id"]


def _build_coverage_key(keys: tuple[str, ...]) -> list[Column]:
    """Build join key columns with the same schema for single-wave and survey-wide coverage."""
    has_wave = "wave_id" in keys
    wave_id = F.col("wave_id") if has_wave else F.lit(0).cast("bigint")
    return [
        column.alias(name)
        for name, column in zip(
            _COVERAGE_KEY, (F.col("survey_id"), F.lit(has_wave), wave_id)
        )
    ]


def card_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rate card's estimate with the mean and median review minutes of the jobs it covers.

    Cards with the same coverage key match the same jobs, so statistics are computed once per key.
    """
    timecards, job_export, rate_cards = read_tables(
        spark, data_dir, "timecards", "job_export", "rate_cards"
    )
    cards_by_coverage = split_cards_by_coverage(rate_cards)
    cards = union_all(
        df.select("card_id", "est_minutes", *_build_coverage_key(keys))
        for keys, df in cards_by_coverage.items()
    )
    coverage_keys = F.inline(
        F.array(*[F.struct(*_build_coverage_key(keys)) for keys in cards_by_coverage])
    )
    job_coverage = drop_nulls(
        job_export.select("job_id", coverage_keys), *_COVERAGE_KEY
    ).distinct()
    histogram = (
        lookup(job_coverage, compute_review_minutes(timecards), ["job_id"], "inner")
        .groupBy(*_COVERAGE_KEY, "minutes")
        .count()
    )
    stats = mean_and_median(materialize(histogram, "minutes"), _COVERAGE_KEY, "minutes")
    return lookup(cards, stats, _COVERAGE_KEY, "inner").select(
        "card_id",
        F.col("n").alias("n_jobs"),
        "est_minutes",
        F.col("mean").alias("mean_minutes"),
        F.col("median").alias("median_minutes"),
        time_ratio("mean", "est_minutes").alias("ratio"),
    )


def review_time_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of review minutes per survey, with relative rank error ``1 / accuracy``."""
    timecards, job_export = read_tables(spark, data_dir, "timecards", "job_export")
    jobs = (
        drop_nulls(job_export, "job_id", "survey_id")
        .select("job_id", "survey_id")
        .distinct()
    )
    return (
        lookup(jobs, compute_review_minutes(timecards), ["job_id"], "inner")
        .groupBy("survey_id")
        .agg(
            F.count("*").alias("n_jobs"),
            F.percentile_approx("minutes", list(QUANTILES.values()), accuracy).alias(
                "q"
            ),
        )
        .select(
            "survey_id",
            "n_jobs",
            *[F.col("q")[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _log_bucket(value: Column) -> Column:
    """Bucket positive values on a log scale in steps of about 20%; return null for other values."""
    return F.floor(4 * F.log2(value))


def _build_job_features(job_export: DataFrame, rate_cards: DataFrame) -> DataFrame:
    jobs = job_export.groupBy("job_id").agg(
        F.min("survey_id").alias("survey_id"),
        _log_bucket(F.max("job_pay")).alias("pay_band"),
    )
    cards_with_estimates = rate_cards.where("est_minutes > 0")
    estimate_bands = cards_with_estimates.groupBy("survey_id").agg(
        _log_bucket(F.avg("est_minutes")).alias("estimate_band")
    )
    return lookup(jobs, estimate_bands, ["survey_id"])


def learned_review_minutes(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict review minutes for later jobs, training on reviews that ended before ``learn_before``.

    The prediction is a geometric mean, which is robust to a few timecards left open by mistake. It
    starts at the global mean and is blended with each group mean in ``SMOOTHING_WEIGHTS``, weighted
    by group size, so an unseen survey or a job without a rate card falls back to the coarser group.
    """
    timecards, job_export, rate_cards = read_tables(
        spark, data_dir, "timecards", "job_export", "rate_cards"
    )
    jobs = materialize(
        compute_review_minutes(timecards).join(
            _build_job_features(job_export, rate_cards), "job_id"
        ),
        "reviews",
    )
    is_training = F.col("ended_at") < stamp(learn_before)
    training_jobs = jobs.where(is_training).withColumn(
        "log_minutes", F.log1p("minutes").cast("decimal(8,6)")
    )
    scored_jobs = jobs.where(~is_training).withColumn(
        "level", F.lit(float(training_jobs.agg(F.avg("log_minutes")).first()[0] or 0))
    )
    for keys, smoothing_weight in SMOOTHING_WEIGHTS.items():
        group_stats = training_jobs.groupBy(*keys).agg(
            F.sum("log_minutes").cast("double").alias("total"), F.count("*").alias("n")
        )
        smoothed_mean = (or_zero("total") + smoothing_weight * F.col("level")) / (
            or_zero("n") + smoothing_weight
        )
        scored_jobs = (
            lookup(scored_jobs, group_stats, keys)
            .withColumn("level", smoothed_mean)
            .drop("total", "n")
        )
    return scored_jobs.select(
        "job_id",
        F.col("minutes").alias("actual_minutes"),
        F.expm1("level").alias("predicted_minutes"),
    )
