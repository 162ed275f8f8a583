"""Components of an import run's summary notification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.plans.monitoring.runs import (
    LOG_TABLES,
    format_error_line,
    compute_run_totals,
)
from fieldbook.sources.tables import read_table, read_tables


def run_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated notification subject line for each finished run."""
    return compute_run_totals(*read_tables(spark, data_dir, *LOG_TABLES)).select(
        "run_id", "subject"
    )


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification line per logged error, for runs with too many errors to read in one message."""
    return read_table(spark, data_dir, "load_errors").select(
        "run_id", format_error_line().alias("line")
    )
