"""Health and volume monitoring for each feed across nightly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import tick
from fieldbook.functions.measures import or_zero
from fieldbook.operators.joins import anti_join, lookup, drop_nulls
from fieldbook.operators.sequences import Series
from fieldbook.plans.monitoring.runs import LOAD_KEY, LOG_TABLES, get_stage_events
from fieldbook.sources.tables import read_table, read_tables


def _build_feed_series() -> Series:
    return Series(
        ["name"], ["logged_at", "run_id", "seq"], tick("logged_at", "10 MINUTE")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's attempt and failure counts, last success time, and current and longest failure streaks.

    An attempt succeeded if its file was imported in that run without errors. Attempts are grouped into
    streaks by the running count of successes, so a streak is one success and the failures that follow it.
    """
    audit, errors = read_tables(spark, data_dir, *LOG_TABLES)
    successful_loads = anti_join(
        audit.where("stage = 'imported'").select(*LOAD_KEY), errors, LOAD_KEY
    ).distinct()
    begin_events = get_stage_events(
        drop_nulls(audit, "name"), "begin", "name", "file_name", "logged_at"
    )
    attempts = lookup(
        begin_events, successful_loads.withColumn("succeeded", F.lit(1)), LOAD_KEY
    )
    streaks = (
        _build_feed_series()
        .with_running_total(
            attempts.withColumn("succeeded", or_zero("succeeded")),
            "succeeded",
            "streak_no",
        )
        .groupBy("name", "streak_no")
        .agg(
            F.count("*").alias("n_attempts"),
            F.expr("count_if(succeeded = 0)").alias("n_failed"),
            F.expr("max(logged_at) FILTER (WHERE succeeded = 1)").alias("succeeded_at"),
        )
    )
    return streaks.groupBy("name").agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failed").alias("n_failed"),
        F.max("succeeded_at").alias("last_success"),
        F.max_by("n_failed", "streak_no").alias("current_streak"),
        F.max("n_failed").alias("longest_streak"),
    )


def feed_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    window_size: int = 7,
    min_prior_loads: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Return loads whose row count is more than ``factor`` times higher or lower than the feed's rolling median.

    This detects truncated or duplicated files. The median covers the previous ``window_size`` loads
    and requires at least ``min_prior_loads`` of them.
    """
    audit = drop_nulls(read_table(spark, data_dir, "load_audit"), "name", "n_rows")
    loads = get_stage_events(audit, "imported", "name", "logged_at", "n_rows")
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    median = F.expr(
        "get(recent, (size(recent) - 1) div 2) / 2 + get(recent, size(recent) div 2) / 2"
    )
    evaluated_loads = (
        _build_feed_series()
        .with_preceding(loads, n_rows, window_size, "recent")
        .where(F.col("recent")[min_prior_loads - 1].isNotNull())
        .withColumn("recent", F.sort_array(F.array_compact("recent")))
        .withColumn("usual_rows", median)
        .withColumn(
            "direction",
            F.when(n_rows < baseline / factor, "low").when(
                n_rows > baseline * factor, "high"
            ),
        )
    )
    return drop_nulls(evaluated_loads, "direction").select(
        "run_id", "seq", "name", "n_rows", "usual_rows", "direction"
    )
