"""Schemas and row builders for import run logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import stamp, timestamp_literal_sql
from fieldbook.operators.joins import drop_nulls
from fieldbook.plans.monitoring.runs import format_notification
from fieldbook.sources.schemas import get_schema_ddl

LEDGER_TABLE = "import_ledger"
AUDIT_TABLE = "load_audit"
ERROR_TABLE = "load_errors"
SUMMARY_TABLE = "run_summaries"
QUARANTINE_TABLE = "import_quarantine"

# Outcome columns stored in the ledger for each entry, in addition to the run ID and warehouse version.
OUTCOME_COLUMNS = {
    "import_id": "bigint",
    "name": "string",
    "file_name": "string",
    "target_table": "string",
    "has_pre_sql": "boolean",
    "has_post_sql": "boolean",
    "runs_hooks": "boolean",
    "n_records": "bigint",
    "failed_stage": "string",
    "row_index": "bigint",
    "source": "string",
    "message": "string",
    "raw_record": "string",
}
_OUTCOME_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in OUTCOME_COLUMNS.items()
)

SCHEMAS = {
    LEDGER_TABLE: f"run_id string, version bigint, {_OUTCOME_SCHEMA}",
    AUDIT_TABLE: f"{get_schema_ddl('load_audit')}, import_id bigint, step_no int",
    ERROR_TABLE: f"{get_schema_ddl('load_errors')}, import_id bigint",
}

# Audit log columns that only some events populate.
_ENTRY_COLUMNS = ("import_id", "name", "file_name", "n_rows", "step_no")

# An entry's events in order, each mapped to the SQL condition under which it is logged.
_EVENT_CONDITIONS = {
    "begin": "true",
    "pre_sql": "has_pre_sql AND (failed_stage IS NULL OR failed_stage NOT IN ('fetch', 'convert'))",
    "load": "failed_stage IS NULL OR failed_stage IN ('load', 'post_sql')",
    "imported": "failed_stage IS NULL OR failed_stage = 'post_sql'",
    "post_sql": "has_post_sql AND (failed_stage IS NULL OR failed_stage = 'post_sql')",
    "committed": "failed_stage IS NULL",
    "failed": "failed_stage IS NOT NULL",
}


def build_run_id(job: str, as_of: datetime) -> str:
    """Build a run ID from the job name and date, so restarting the job on the same day resumes the run."""
    return f"{job}-{as_of:%Y-%m-%d}"


def status() -> Column:
    return (
        F.when(F.isnull("failed_stage"), "loaded").otherwise("failed").alias("status")
    )


def build_error_rows(outcomes: DataFrame, run_id: str) -> DataFrame:
    """Build one error log row per failed entry."""
    return drop_nulls(outcomes, "failed_stage").select(
        F.lit(run_id).alias("run_id"),
        "file_name",
        F.col("failed_stage").alias("stage"),
        "row_index",
        "source",
        "message",
        "raw_record",
        "import_id",
    )


def build_entry_events(
    entries: DataFrame, stage: str, logged_at: datetime, *columns: str | Column
) -> DataFrame:
    """Build one event per entry with the given stage and timestamp."""
    event_columns = F.lit(stage).alias("stage"), stamp(logged_at).alias("logged_at")
    return entries.select("import_id", "name", "file_name", *event_columns, *columns)


def build_stage_events(
    outcomes: DataFrame, stage_times: dict[str, datetime], ended_at: datetime
) -> DataFrame:
    """Build each entry's events after ``begin``, numbered by ``step_no`` and timestamped from ``stage_times``."""
    reached_stages_sql = ", ".join(
        f"if({condition}, '{stage}', NULL)"
        for stage, condition in _EVENT_CONDITIONS.items()
    )
    timestamp_cases_sql = " ".join(
        f"WHEN '{stage}' THEN {timestamp_literal_sql(stage_times.get(stage, ended_at))}"
        for stage in _EVENT_CONDITIONS
    )
    stages = outcomes.selectExpr(
        "*",
        f"posexplode(array_compact(array({reached_stages_sql}))) AS (n_before, stage)",
    )
    return stages.where("n_before > 0").selectExpr(
        *["import_id", "name", "file_name", "stage"],
        f"CASE stage {timestamp_cases_sql} END AS logged_at",
        "if(stage = 'imported', n_records, NULL) AS n_rows",
        "n_before + 1 AS step_no",
    )


def build_run_event(spark: SparkSession, stage: str, logged_at: datetime) -> DataFrame:
    """Build a single run-level event."""
    return spark.range(1, numPartitions=1).select(
        F.lit(stage).alias("stage"), stamp(logged_at).alias("logged_at")
    )


def build_run_summary(ledger: DataFrame, run_id: str, ended_at: datetime) -> DataFrame:
    """Build the run notification, with counts that match the audit and error logs."""
    return format_notification(
        ledger.agg(
            F.lit(run_id).alias("run_id"),
            stamp(ended_at).alias("ended_at"),
            F.expr(
                f"sum(n_records) FILTER (WHERE {_EVENT_CONDITIONS['imported']})"
            ).alias("n_rows"),
            F.count("failed_stage").alias("n_errors"),
        )
    )


def build_audit_rows(events: DataFrame, run_id: str, version: int) -> DataFrame:
    """Convert one transaction's events, which cover at most one batch, to audit log rows.

    ``seq`` is offset by the transaction version, so it increases monotonically through the run, with gaps.
    """
    missing_columns = [
        f"NULL AS {name}" for name in _ENTRY_COLUMNS if name not in events.columns
    ]
    sorted_events = (
        events.selectExpr("*", *missing_columns)
        .coalesce(1)
        .sortWithinPartitions("logged_at", "import_id", "step_no")
    )
    return sorted_events.withColumns(
        {
            "run_id": F.lit(run_id),
            "seq": F.monotonically_increasing_id() + (version << 32),
        }
    )


def reconstruct_entry_outcomes(audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Reconstruct each entry's progress and failed stage using only a single run's logs."""
    is_terminal = F.col("stage").isin("committed", "failed")
    events_by_entry = drop_nulls(audit, "step_no").groupBy("import_id", "file_name")
    progress = events_by_entry.agg(
        F.count("*").alias("n_events"),
        F.coalesce(
            F.max(F.when(is_terminal, F.col("stage"))), F.lit("unfinished")
        ).alias("state"),
        F.max_by("stage", F.when(~is_terminal, F.col("step_no"))).alias("last_stage"),
        F.max("n_rows").alias("n_rows"),
    )
    return progress.join(
        errors.groupBy("import_id").agg(F.min("stage").alias("error_stage")),
        "import_id",
        "left",
    )
