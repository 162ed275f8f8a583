"""Scorecard metrics, updated incrementally from streams of timecards and quality checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day, truncate_to_quarter
from fieldbook.functions.measures import worked_minutes
from fieldbook.operators.joins import drop_nulls
from fieldbook.plans.scorecard.credits import (
    job_worth,
    get_latest_timecards,
    filter_reviewer_rows,
)
from fieldbook.plans.scorecard.measures import quality_errors
from fieldbook.plans.timecards.coverage import timecards_to_sessions, merge_sessions
from fieldbook.runtime import checkpoint, materialize
from fieldbook.settings import QUALITY_SURVEY_ID
from fieldbook.sources.partitions import PartitionedTable
from fieldbook.sources.tables import current_tables
from fieldbook.sources.warehouse import Transaction, Warehouse
from fieldbook.streaming import live_tables
from fieldbook.streaming.inputs import replay
from fieldbook.streaming.live_tables import LiveTable, StreamJob


def _make_aggregate_merge(
    agg_func: Callable, *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and applies ``agg_func`` to every other column."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name in df.columns if name not in keys]
        )

    return merge


DAILY_MINUTES = LiveTable(
    "daily_minutes", _make_aggregate_merge(F.sum, "mgr_id", "day")
)
CREDIT_TOTALS = LiveTable("credit_totals", _make_aggregate_merge(F.sum, "mgr_id"))
# The stream emits running totals that never decrease, so the maximum is the current value.
QUARTERLY_ERRORS = LiveTable(
    "quarterly_errors", _make_aggregate_merge(F.max, "mgr_id", "quarter_start")
)
WORK_SESSIONS = LiveTable("work_sessions", merge_sessions)

WORTH_TABLE = "job_worth"
HOLDER_TABLE = "credit_holders"
JOBS_PER_RANGE = 2_000_000


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation combines them
    before the shuffle. A row is new if all its occurrences so far have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _build_reviewer_stream_job(
    stream: DataFrame, table: LiveTable, managers: DataFrame
) -> StreamJob:
    """Build a streaming job that reduces each batch to one row per key before filtering to reviewers."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Checkpoint first: Spark would short-circuit a join with an empty managers table and never commit the state.
        merged_df = checkpoint(table.merge(batch_df))
        table.add(txn, filter_reviewer_rows(merged_df, managers))

    return StreamJob(stream, table, apply_batch)


def total_daily_minutes(timecard_stream: DataFrame, managers: DataFrame) -> StreamJob:
    """Maintain each reviewer's daily timecard count and minutes worked. Duplicate timecards count once."""
    increments_df = deduplicate_stream(
        drop_nulls(timecard_stream, "mgr_id", "in_stamp", "out_stamp")
    ).select(
        "mgr_id",
        truncate_to_day("out_stamp").alias("day"),
        F.lit(1).alias("n_timecards"),
        worked_minutes().alias("minutes"),
    )
    return _build_reviewer_stream_job(increments_df, DAILY_MINUTES, managers)


def _build_job_partition_expr(jobs_df: DataFrame, jobs_per_range: int) -> str:
    """Build a SQL expression that assigns job IDs to equal-width buckets. Outliers go to the first and last buckets."""
    n_jobs, bounds = jobs_df.agg(
        F.count("*"), F.percentile_approx("job_id", [0.01, 0.99])
    ).first()
    low, high = bounds or (0, 0)
    return (
        f"nvl(width_bucket(job_id, {low}, {high}, {1 + n_jobs // jobs_per_range}), 0)"
    )


def total_credits(
    timecard_stream: DataFrame,
    managers: DataFrame,
    job_export: DataFrame,
    rate_cards: DataFrame,
    jobs_per_range: int = JOBS_PER_RANGE,
) -> StreamJob:
    """Maintain each reviewer's credit totals. A job's credits are reassigned if someone else closes it later.

    One state table stores each job's credit value as of the stream's first run, and another its latest
    timecard. Each batch finds the reassigned jobs, then adds their value to the new holder's totals and
    subtracts it from the previous holder's in one transaction. Both tables are range-partitioned by job
    ID, so a batch reads only the partitions that contain its jobs.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if WORTH_TABLE not in txn.marks:
            job_values_df = materialize(
                job_worth(job_export, rate_cards).drop("n_rows"), "worth"
            )
            txn.marks[WORTH_TABLE] = _build_job_partition_expr(
                job_values_df, jobs_per_range
            )
            PartitionedTable(WORTH_TABLE, txn.marks[WORTH_TABLE]).append(
                txn, job_values_df
            )
        value_table, holder_table = (
            PartitionedTable(name, txn.marks[WORTH_TABLE])
            for name in (WORTH_TABLE, HOLDER_TABLE)
        )
        candidates_df = checkpoint(get_latest_timecards(batch_df))
        txn.create(HOLDER_TABLE, candidates_df.schema)
        if to_compact := {
            p
            for p, count in holder_table.folder_counts(txn).items()
            if count > live_tables.COMPACT_AFTER
        }:
            holder_table.replace(
                txn,
                get_latest_timecards(holder_table.read(txn, to_compact)),
                to_compact,
            )
        batch_partitions = value_table.partitions_of(candidates_df)
        holders_df = get_latest_timecards(
            holder_table.read(txn, batch_partitions).join(
                candidates_df, "job_id", "left_semi"
            )
        )
        reassignments_df = (
            candidates_df.join(value_table.read(txn, batch_partitions), "job_id")
            .join(
                holders_df.selectExpr("job_id", "struct(mgr_id, out_stamp) AS old"),
                "job_id",
                "left",
            )
            .where(F.isnull("old") | _supersedes_old())
        )
        adjustments_df = holder_table.append(txn, reassignments_df).selectExpr(
            "stack(2, mgr_id, 1, old.mgr_id, -1) AS (mgr_id, sign)",
            "n_credits",
            "n_finished",
            "est_minutes",
        )
        deltas_df = adjustments_df.selectExpr(
            "mgr_id",
            "sign * n_credits AS n_credits",
            "sign * n_finished AS n_finished",
            "sign * est_minutes AS est_minutes",
            "nvl2(est_minutes, sign, 0) AS n_estimated",
        )
        CREDIT_TOTALS.upsert(txn, filter_reviewer_rows(deltas_df, managers))

    return StreamJob(
        drop_nulls(timecard_stream, "job_id").drop("in_stamp"),
        CREDIT_TOTALS,
        apply_batch,
    )


def _supersedes_old() -> Column:
    """Return whether a timecard ends later than ``old``, breaking ties by lowest manager ID (nulls first)."""
    return F.expr(
        "struct(out_stamp AS ends, old.mgr_id AS rival) > struct(old.out_stamp AS ends, mgr_id AS rival)"
    )


def build_credits_report(totals_df: DataFrame) -> DataFrame:
    """Return the totals for managers with credits. Estimated minutes are null if no rate card has an estimate."""
    return totals_df.where("n_credits > 0").selectExpr(
        "mgr_id",
        "n_credits",
        "n_finished",
        "if(n_estimated > 0, double(est_minutes), NULL) AS est_minutes",
    )


def count_quality_errors(
    export_stream: DataFrame,
    managers: DataFrame,
    quality_survey_id: int = QUALITY_SURVEY_ID,
) -> StreamJob:
    """Maintain each reviewer's error count and latest error date per full calendar quarter."""
    running_totals_df = (
        drop_nulls(
            quality_errors(export_stream, quality_survey_id), "mgr_id", "job_date"
        )
        .groupBy("mgr_id", truncate_to_quarter("job_date").alias("quarter_start"))
        .agg(F.count("*").alias("n_errors"), F.max("job_date").alias("last_error"))
    )
    return _build_reviewer_stream_job(running_totals_df, QUARTERLY_ERRORS, managers)


def track_work_sessions(timecard_stream: DataFrame) -> StreamJob:
    """Sessionize each manager's timecards. A late timecard can extend or merge existing sessions."""
    return StreamJob(timecards_to_sessions(timecard_stream), WORK_SESSIONS)


def stream_reviewer_minutes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the timecards through :func:`total_daily_minutes` and return the totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    [managers] = current_tables(warehouse, data_dir, "managers")
    return total_daily_minutes(
        replay(warehouse, data_dir, "timecards"), managers
    ).catch_up(warehouse)


def stream_reviewer_credits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the timecards through :func:`total_credits` and return the totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    static_dfs = current_tables(
        warehouse, data_dir, "managers", "job_export", "rate_cards"
    )
    return build_credits_report(
        total_credits(replay(warehouse, data_dir, "timecards"), *static_dfs).catch_up(
            warehouse
        )
    )


def stream_quality_errors(
    spark: SparkSession,
    data_dir: str,
    quality_survey_id: int = QUALITY_SURVEY_ID,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay the export through :func:`count_quality_errors` and return the counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export_stream, [managers] = replay(
        warehouse, data_dir, "job_export"
    ), current_tables(warehouse, data_dir, "managers")
    return count_quality_errors(export_stream, managers, quality_survey_id).catch_up(
        warehouse
    )


def stream_work_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the timecards through :func:`track_work_sessions` and return the sessions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return track_work_sessions(replay(warehouse, data_dir, "timecards")).catch_up(
        warehouse
    )
