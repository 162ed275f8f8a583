"""Predict which reports are likely to miss their deadline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import stamp
from fieldbook.functions.measures import or_zero
from fieldbook.operators.joins import lookup, union_all, drop_nulls
from fieldbook.runtime import materialize
from fieldbook.sources.tables import read_tables

TRAINING_CUTOFF = datetime(2000, 10, 1)

# Feature columns, each with the number of jobs needed before a group's late rate outweighs the prior.
# A shopper's own history is the most predictive feature, so it gets the least smoothing.
SMOOTHING_WEIGHTS = {"shopper_id": 6, "survey_id": 60, "scheduler_mgr_id": 200}


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def late_report_risk(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score late-report risk for jobs due on or after ``learn_before``, training on jobs due earlier.

    The model is naive Bayes over smoothed historical late rates. Each feature adds the difference
    between its log-odds and the prior log-odds; an unseen shopper or survey adds zero. The returned
    ``was_late`` column is the actual label and is not used in scoring.
    """
    labeled_jobs = (
        drop_nulls(
            union_all(read_tables(spark, data_dir, "job_export", "loaded_jobs")),
            "job_id",
        )
        .groupBy("job_id")
        .agg(
            F.max("due_date").alias("deadline"),
            (F.max("report_date") > F.max("due_date")).alias("was_late"),
            *[F.min(feature).alias(feature) for feature in SMOOTHING_WEIGHTS],
        )
    )
    jobs = materialize(drop_nulls(labeled_jobs, "was_late"), "deadlines")
    is_training = F.col("deadline") < stamp(learn_before)
    training_jobs = jobs.where(is_training)
    scored_jobs = jobs.where(~is_training)
    n_late = F.count_if("was_late")
    n_jobs = F.count("*")
    prior = F.lit(training_jobs.agg((n_late + 1) / (n_jobs + 2)).first()[0])
    score = _log_odds(prior)
    for feature, smoothing_weight in SMOOTHING_WEIGHTS.items():
        log_odds_ratio = _log_odds(
            (n_late + smoothing_weight * prior) / (n_jobs + smoothing_weight)
        ) - _log_odds(prior)
        scored_jobs = lookup(
            scored_jobs,
            training_jobs.groupBy(feature).agg(log_odds_ratio.alias(f"by_{feature}")),
            [feature],
        )
        score += or_zero(f"by_{feature}")
    return scored_jobs.select(
        "job_id", "was_late", (1 / (1 + F.exp(-score))).alias("risk")
    )
