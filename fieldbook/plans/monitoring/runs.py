"""Status summaries, notifications and error reports for import runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day
from fieldbook.functions.measures import or_zero
from fieldbook.functions.text import concat_null_safe
from fieldbook.operators.joins import anti_join, lookup, drop_nulls
from fieldbook.sources.tables import read_tables

LOG_TABLES = ("load_audit", "load_errors")

# Identifies the load of one file within a run.
LOAD_KEY = ["run_id", "file_name"]

# Text used in run notifications.
SUBJECT_PREFIX = "Import "
SUBJECT_DATE_FORMAT = "yyyy MM dd"
SUCCESS_HEADLINE = "Import finished"
ERROR_HEADLINE_PREFIX = "Import finished with errors: "


def get_stage_events(audit: DataFrame, stage: str, *columns: str) -> DataFrame:
    """Return the deduplicated events for a stage, with ``run_id``, ``seq`` and the given columns."""
    return (
        audit.where(F.col("stage") == stage)
        .select("run_id", "seq", *columns)
        .distinct()
    )


def format_error_line() -> Column:
    """Format an error row as a line of notification text."""
    return concat_null_safe(
        "file_name",
        F.lit(": line: "),
        or_zero("row_index").cast("string"),
        F.lit(" Source: "),
        "source",
        F.lit(": "),
        "message",
    )


def format_notification(runs: DataFrame) -> DataFrame:
    """Build notification fields from each run's ``ended_at``, ``n_rows`` and ``n_errors``. Null counts become zero."""
    return runs.select(
        "run_id",
        F.concat(
            F.lit(SUBJECT_PREFIX),
            F.date_format(truncate_to_day("ended_at"), SUBJECT_DATE_FORMAT),
        ).alias("subject"),
        or_zero("n_rows").alias("rows_imported"),
        or_zero("n_errors").alias("n_errors"),
        F.when(F.col("n_errors") > 0, ERROR_HEADLINE_PREFIX)
        .otherwise(SUCCESS_HEADLINE)
        .alias("headline"),
    )


def compute_run_totals(audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the dated ``subject``, ``rows_imported``, ``n_errors`` and ``headline`` for each completed run."""
    runs = (
        audit.where("stage IN ('imported', 'run_end')")
        .select("run_id", "seq", "stage", "logged_at", "n_rows")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.expr("max(logged_at) FILTER (WHERE stage = 'run_end')").alias("ended_at"),
            F.expr("sum(n_rows) FILTER (WHERE stage = 'imported')").alias("n_rows"),
        )
    )
    error_counts = errors.groupBy("run_id").agg(F.count("*").alias("n_errors"))
    return format_notification(
        drop_nulls(runs, "ended_at").join(error_counts, "run_id", "left")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a notification for each completed run, with all its errors listed in the body in sorted order.

    The body is a single value, so a run's error lines must be collected into one row; duplicate lines
    are pre-aggregated into counts to reduce shuffle size.
    :func:`compute_run_totals` returns the same notification without the list and scales to runs of any size.
    """
    audit, errors = read_tables(spark, data_dir, *LOG_TABLES)
    error_lines = (
        errors.groupBy("run_id", format_error_line().alias("line"))
        .agg(F.count("*").cast("int").alias("n"))
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("line", "n"))).alias("lines"))
    )
    error_text = F.array_join(
        F.transform(
            "lines", lambda item: F.repeat(F.concat(item.line, F.lit("\n")), item.n)
        ),
        "",
    )
    notifications = compute_run_totals(audit, errors).join(
        error_lines, "run_id", "left"
    )
    return notifications.withColumn(
        "body", F.concat_ws("\n\n", "headline", error_text)
    ).drop("headline", "lines")


def restart_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of each file in incomplete runs, so that operators know what to reload.

    ``copied`` means that the file's rows were written but the log does not confirm they were committed.
    """
    audit, errors = read_tables(spark, data_dir, *LOG_TABLES)
    incomplete_run_events = anti_join(
        drop_nulls(audit, "file_name"), audit.where("stage = 'run_end'"), ["run_id"]
    )
    loads = incomplete_run_events.groupBy(*LOAD_KEY).agg(
        F.max_by("stage", "seq").alias("last_stage"),
        F.max_by("logged_at", "seq").alias("last_logged_at"),
        F.bool_or(F.col("stage") == "imported").alias("copied"),
    )
    state = (
        F.when(F.col("count") > 0, "failed")
        .when(F.col("copied"), "copied")
        .otherwise("unfinished")
    )
    loads_with_error_counts = loads.join(
        errors.groupBy(*LOAD_KEY).count(), LOAD_KEY, "left"
    )
    return loads_with_error_counts.select(
        *LOAD_KEY, "last_stage", "last_logged_at", state.alias("state")
    )


def import_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors across all runs by run start date, stage, source and message."""
    audit, errors = read_tables(spark, data_dir, *LOG_TABLES)
    error_keys = ["stage", "source", "message"]
    errors_per_run = errors.groupBy("run_id", *error_keys).agg(
        F.count("*").alias("n_errors"), F.count_distinct("file_name").alias("n_loads")
    )
    run_dates = audit.groupBy("run_id").agg(
        F.min(truncate_to_day("logged_at")).alias("run_date")
    )
    return (
        lookup(errors_per_run, run_dates, ["run_id"])
        .groupBy("run_date", *error_keys)
        .agg(
            F.sum("n_errors").alias("n_errors"),
            F.count("*").alias("n_runs"),
            F.sum("n_loads").alias("n_loads"),
        )
    )
