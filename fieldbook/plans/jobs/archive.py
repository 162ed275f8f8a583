"""Backfill, change feed and status history built from archived exports.

Each export is a snapshot identified by ``exported_at``. Every pipeline here first reduces a job's
rows to one per export, so window and array sizes are bounded by the number of exports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.functions.clock import truncate_to_day, stamp
from fieldbook.functions.text import normalize_code
from fieldbook.operators.joins import lookup, drop_nulls
from fieldbook.operators.sequences import Series
from fieldbook.plans.jobs.load import get_lookback_cutoff, deduplicate_priced_jobs
from fieldbook.plans.jobs.matching import read_current_price_list, with_prices
from fieldbook.runtime import materialize
from fieldbook.settings import LOOKBACK_DAYS
from fieldbook.sources.schemas import EXPORT_COLUMNS, get_schema_ddl
from fieldbook.sources.tables import current_tables, read_table
from fieldbook.sources.warehouse import Warehouse

REBUILT_JOB_TABLE = "rebuilt_jobs"

_BACKFILL_WATERMARK = "backfilled through"


def get_export_times(archive: DataFrame) -> DataFrame:
    """Return the distinct export timestamps, numbered chronologically from 1 in ``export_no``."""
    export_times = archive.select("exported_at").distinct().withColumn("one", F.lit(1))
    numbered = Series(
        [], ["exported_at"], truncate_to_day("exported_at")
    ).with_running_total(export_times, "one", "export_no")
    return materialize(numbered.drop("one"), "exports")


def replay_loads(
    candidates: DataFrame, loaded_jobs: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the rows that loading each export in order would append to ``loaded_jobs``.

    ``candidates`` has one row per export and job. Whether a row is appended depends only on the
    latest due date loaded for that job so far, so a fold over the job's earlier rows replays any
    number of loads in one pass.
    """
    loaded_due_dates = loaded_jobs.groupBy("job_id").agg(
        F.max("due_date").alias("stored_due")
    )
    prior_exports_window = (
        Window.partitionBy("job_id")
        .orderBy("exported_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_due = F.aggregate(
        "earlier_offers",
        "stored_due",
        lambda acc, candidate: F.when(acc > candidate.cutoff, acc).otherwise(
            F.greatest(acc, candidate.due_date)
        ),
    )
    should_skip = F.col("job_id").isNotNull() & (
        latest_due > F.col("cutoff")
    ).eqNullSafe(True)
    return (
        candidates.join(loaded_due_dates, "job_id", "left")
        .withColumn(
            "cutoff", get_lookback_cutoff(truncate_to_day("exported_at"), lookback_days)
        )
        .withColumn(
            "earlier_offers",
            F.collect_list(F.struct("cutoff", "due_date")).over(prior_exports_window),
        )
        .where(~should_skip)
        .select(*candidates.columns)
    )


def job_load_backfill(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    exports_per_step: int = 13,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the job table as if the job load had run on the day of every archived export.

    Each batch commits its rows together with a watermark, so an interrupted run resumes from
    there and a later run loads only newer exports.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    [archive], prices = current_tables(
        warehouse, data_dir, "export_archive"
    ), read_current_price_list(warehouse, data_dir)
    with warehouse.change() as txn:
        txn.create(
            REBUILT_JOB_TABLE,
            StructType.fromDDL(
                f"exported_at timestamp_ntz, {get_schema_ddl('loaded_jobs')}"
            ),
        )
    export_times = get_export_times(archive)

    def get_next_batch() -> list[datetime]:
        watermark = warehouse.mark(_BACKFILL_WATERMARK)
        pending = (
            export_times.where(
                F.col("exported_at") > stamp(datetime.fromisoformat(watermark))
            )
            if watermark
            else export_times
        )
        return [
            row.exported_at
            for row in pending.orderBy("export_no").take(exports_per_step)
        ]

    while batch := get_next_batch():
        exports = archive.where(
            F.col("exported_at").between(stamp(batch[0]), stamp(batch[-1]))
        )
        candidates = deduplicate_priced_jobs(
            with_prices(exports, prices), within=["exported_at"]
        )
        with warehouse.change() as txn:
            txn.append(
                REBUILT_JOB_TABLE,
                replay_loads(candidates, txn.table(REBUILT_JOB_TABLE), lookback_days),
            )
            txn.marks[_BACKFILL_WATERMARK] = batch[-1].isoformat()
    return warehouse.table(REBUILT_JOB_TABLE)


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added, changed or removed in each export relative to the previous one.

    The wide rows are shuffled once, to find the exports in which each version of a job appears.
    A job differs between two consecutive exports if any of its versions appears in only one of them.
    """
    archive = read_table(spark, data_dir, "export_archive")
    export_times = get_export_times(archive)
    version_occurrences = (
        lookup(drop_nulls(archive, "job_id"), export_times, ["exported_at"])
        .groupBy(*EXPORT_COLUMNS)
        .agg(F.sort_array(F.collect_set("export_no")).alias("exports"))
        .selectExpr(
            "job_id",
            """inline(transform(exports, (own, i) ->
                struct(own, get(exports, i - 1) <=> own - 1, get(exports, i + 1) <=> own + 1)
            )) AS (own, in_previous, in_next)""",
        )
    )
    comparisons = version_occurrences.selectExpr(
        "job_id",
        "stack(2, own, true, in_previous, own + 1, false, in_next) AS (export_no, is_current, in_both)",
    )
    change_type = (
        F.when(F.bool_and("is_current"), "added")
        .when(~F.bool_or("is_current"), "removed")
        .when(~F.bool_and("in_both"), "changed")
    )
    changes = comparisons.groupBy("export_no", "job_id").agg(
        change_type.alias("change")
    )
    timestamped_changes = lookup(
        drop_nulls(changes, "change"), export_times, ["export_no"], "inner"
    )
    return timestamped_changes.select("exported_at", "job_id", "change")


def job_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of job statuses, each valid from its first export until the next status."""
    archive = read_table(spark, data_dir, "export_archive")
    job_window = Window.partitionBy("job_id").orderBy("exported_at")
    return (
        drop_nulls(archive, "job_id", "job_status")
        .groupBy("job_id", "exported_at")
        .agg(F.min(normalize_code("job_status")).alias("status"))
        .withColumn("is_new", F.col("status") != F.lag("status").over(job_window))
        .withColumn("stretch", F.count_if("is_new").over(job_window))
        .groupBy("job_id", "stretch", "status")
        .agg(F.min("exported_at").alias("exported_at"), F.count("*").alias("n_exports"))
        .select(
            "job_id",
            "status",
            F.col("exported_at").alias("valid_from"),
            F.lead("exported_at").over(job_window).alias("valid_to"),
            "n_exports",
        )
    )
