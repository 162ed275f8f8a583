"""Data quality checks to run on an export before it is loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import SKETCH_BITS
from fieldbook.functions.text import (
    normalize_code,
    concat_flag_names,
    quote_identifier,
    sql_string,
)
from fieldbook.operators.joins import lookup, union_all, drop_nulls
from fieldbook.plans.jobs.load import is_recently_due
from fieldbook.settings import AS_OF, CONTACT_WIDTHS, LOOKBACK_DAYS
from fieldbook.sources.tables import read_table, read_tables


def load_guard_preview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count the exported jobs per client that are new, would be skipped or would be reloaded."""
    job_export, loaded_jobs = read_tables(spark, data_dir, "job_export", "loaded_jobs")
    should_skip = F.bool_or(is_recently_due(as_of, lookback_days)).eqNullSafe(True)
    export_counts = job_export.groupBy("client_id", "job_id").count()
    return (
        lookup(
            export_counts,
            loaded_jobs.groupBy("job_id").agg(should_skip.alias("is_held")),
            ["job_id"],
        )
        .groupBy("client_id")
        .agg(
            F.expr("count_if(job_id IS NOT NULL AND is_held IS NULL)").alias("n_new"),
            F.expr("count_if(is_held)").alias("n_held"),
            F.expr("count_if(NOT is_held)").alias("n_reloaded"),
            F.expr("sum(if(job_id IS NULL, count, 0))").alias("n_without_id"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a column varies within a group, treating null as a value. Avoids a distinct count."""
    return F.expr(
        f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def export_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate jobs in the export and their conflicting columns. The load keeps one row per job."""
    job_export = drop_nulls(read_table(spark, data_dir, "job_export"), "job_id")
    duplicate_ids = (
        job_export.groupBy("job_id").count().where("count > 1").select("job_id")
    )
    versions = (
        lookup(job_export, duplicate_ids, ["job_id"], "left_semi")
        .groupBy(*job_export.columns)
        .count()
    )
    return versions.groupBy("job_id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        concat_flag_names(
            {
                name: _has_multiple_values(name)
                for name in job_export.columns
                if name != "job_id"
            }
        ).alias("differing"),
    )


def truncated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone and state values too long for the job table, split into retained and truncated parts."""
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.substring(name, 1, width).alias("kept"),
            F.substr(name, F.lit(width + 1)).alias("lost"),
        )
        for name, width in CONTACT_WIDTHS.items()
    ]
    return (
        read_table(spark, data_dir, "job_export")
        .select("job_id", F.inline(F.array(*fields)))
        .where("lost <> ''")
    )


def export_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Reconcile the export against the job table.

    Returns jobs that are not loaded, recently due but missing from the export, or stale. The tables
    are unioned and grouped by job and compared values, which avoids join fan-out on duplicates.
    """
    job_export, loaded_jobs = read_tables(spark, data_dir, "job_export", "loaded_jobs")
    combined = union_all(
        [
            job_export.withColumn("exported", F.lit(1)),
            loaded_jobs.withColumn("stored", F.lit(1)),
        ]
    )
    versions = (
        drop_nulls(combined, "job_id")
        .groupBy("job_id", normalize_code("job_status"), "due_date", "job_pay")
        .agg(F.count("exported").alias("exported"), F.count("stored").alias("stored"))
    )
    jobs = versions.groupBy("job_id").agg(
        F.sum("exported").alias("n_exported"),
        F.sum("stored").alias("n_stored"),
        F.expr("bool_or(exported > 0 AND stored > 0)").alias("agrees"),
        F.bool_or(is_recently_due(as_of, lookback_days)).alias("is_recent"),
    )
    state = (
        F.when(F.col("n_stored") == 0, "not_loaded")
        .when(F.col("n_exported") == 0, F.when(F.col("is_recent"), "vanished"))
        .when(~F.col("agrees"), "stale")
    )
    return drop_nulls(
        jobs.select("job_id", state.alias("state"), "n_exported", "n_stored"), "state"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, empty count, max length and approximate distinct count.

    All columns are profiled in one pass, and only counters and sketches are shuffled.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        column = quote_identifier(name)
        is_string = data_type == "string"
        return F.expr(f"""struct(
            {sql_string(name)} AS column_name,
            count(*) AS n_rows,
            count(*) - count({column}) AS n_null,
            bigint({f"count_if({column} = '')" if is_string else "NULL"}) AS n_empty,
            bigint({f"max(length({column}))" if is_string else "NULL"}) AS max_length,
            theta_sketch_estimate(theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}))
                AS n_distinct
        )""")

    stats = df.agg(
        F.array(*[build_column_stats(*column) for column in df.dtypes]).alias("columns")
    )
    return stats.select(F.inline("columns"))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: null count, empty count, max length and approximate distinct count."""
    return profile_columns(read_table(spark, data_dir, "job_export"))
