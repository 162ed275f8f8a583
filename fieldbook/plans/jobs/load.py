"""Incremental job load: price the exported jobs and append those not yet in the job table.

The duplicate check only considers stored jobs whose due date is within the lookback window, because
the export covers roughly the same period. A job that stays in the export with an old or null due date,
or a null id, is therefore appended again on every run. ``lookback_days=None`` removes the due date limit.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import anti_join, union_all, drop_nulls
from fieldbook.plans.jobs.matching import (
    read_current_price_list,
    build_price_list,
    read_price_list,
    with_prices,
)
from fieldbook.runtime import materialize, run_concurrently
from fieldbook.settings import AS_OF, CONTACT_WIDTHS, LOOKBACK_DAYS
from fieldbook.sources.partitions import PartitionedTable
from fieldbook.sources.schemas import EXPORT_COLUMNS, JOB_COLUMNS
from fieldbook.sources.tables import current_tables, read_table
from fieldbook.sources.warehouse import Transaction, Warehouse

JOB_TABLE = "loaded_jobs"
# The job table is partitioned by due month, such as 200011. Jobs with a null due date are in partition 0.
JOBS = PartitionedTable(
    JOB_TABLE, "nvl(100 * year(date(due_date)) + month(date(due_date)), 0)"
)
UNIDENTIFIED_EXPORT_TABLE = "export_rows_without_id"

LOAD_TABLES = ("job_export", "rate_cards", "match_overrides")


def get_lookback_cutoff(as_of_date: Column, lookback_days: int) -> Column:
    """Return the midnight timestamp ``lookback_days`` before ``as_of_date``."""
    return F.date_sub(as_of_date, lookback_days).cast("timestamp_ntz")


def is_recently_due(
    as_of: datetime, lookback_days: int | None = LOOKBACK_DAYS
) -> Column:
    """Return a predicate for rows due after the lookback cutoff, or for all rows if ``lookback_days`` is None."""
    if lookback_days is None:
        return F.lit(True)
    return F.col("due_date") > get_lookback_cutoff(F.lit(as_of.date()), lookback_days)


def get_lookback_partitions(as_of: datetime, lookback_days: int | None) -> range:
    """Return the job table partitions that can contain rows matching :func:`is_recently_due`."""
    if lookback_days is None:
        return range(-sys.maxsize, sys.maxsize)
    cutoff = date.fromordinal(max(1, as_of.toordinal() - lookback_days))
    return range(100 * cutoff.year + cutoff.month, sys.maxsize)


def exclude_recently_due_jobs(
    job_export: DataFrame,
    stored_jobs: DataFrame,
    as_of: datetime,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> DataFrame:
    """Drop export rows whose ``job_id`` is already stored within the lookback window."""
    return anti_join(
        job_export, stored_jobs.where(is_recently_due(as_of, lookback_days)), ["job_id"]
    )


def truncate_contact_columns(df: DataFrame) -> DataFrame:
    """Truncate the phone and state columns to their widths in the job table."""
    return df.withColumns(
        {name: F.substring(name, 1, width) for name, width in CONTACT_WIDTHS.items()}
    )


def deduplicate_priced_jobs(
    priced_jobs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one priced export row per job in each ``within`` group. Null ids are treated as one job.

    The row with the lowest ``card_id`` is kept, with nulls first. Ties are broken by the
    export columns, so the result does not depend on input order.
    """
    order_by = [column for column in ("card_id", *EXPORT_COLUMNS) if column != "job_id"]
    return truncate_contact_columns(
        first_per_key(priced_jobs, [*within, "job_id"], order_by)
    ).select(*within, *JOB_COLUMNS)


def append_new_jobs(
    change: Transaction,
    job_export: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the job load in the given transaction and return the appended rows.

    The anti join is written after pricing, but Spark pushes it down, so only the few new rows
    take part in the later shuffles.
    """
    recent_jobs = JOBS.read(change, get_lookback_partitions(as_of, lookback_days))
    new_jobs = exclude_recently_due_jobs(
        with_prices(job_export, prices), recent_jobs, as_of, lookback_days
    )
    return JOBS.append(change, deduplicate_priced_jobs(new_jobs))


def load_stored_export(
    change: Transaction, as_of: datetime, lookback_days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Run :func:`append_new_jobs` on the export, rate cards and overrides visible to the transaction."""
    job_export, rate_cards, overrides = map(change.table, LOAD_TABLES)
    return append_new_jobs(
        change,
        job_export,
        build_price_list(rate_cards, overrides),
        as_of,
        lookback_days,
    )


def ensure_job_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse or a scratch one, copying the job table from ``data_dir`` if it is missing."""
    return (warehouse or Warehouse.scratch(spark)).with_copies(data_dir, JOB_TABLE)


def load_new_jobs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int | None = LOOKBACK_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Atomically append the export's new jobs to the job table and return them.

    Export, rate card and override tables in the warehouse take precedence over those in ``data_dir``.
    """
    warehouse = ensure_job_table(spark, data_dir, warehouse)
    [job_export], prices = current_tables(
        warehouse, data_dir, "job_export"
    ), read_current_price_list(warehouse, data_dir)
    with warehouse.change() as txn:
        return append_new_jobs(txn, job_export, prices, as_of, lookback_days)


def job_load_exactly_once(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run an idempotent job load that skips every job already stored, regardless of due date.

    Export rows with a null job id cannot be matched on later runs, so they go to a quarantine table.
    """
    warehouse = ensure_job_table(spark, data_dir, warehouse)
    [job_export], prices = current_tables(
        warehouse, data_dir, "job_export"
    ), read_current_price_list(warehouse, data_dir)
    jobs_with_id = drop_nulls(job_export, "job_id")
    with warehouse.change() as txn:
        appended_jobs, _ = run_concurrently(
            spark,
            lambda: append_new_jobs(
                txn, jobs_with_id, prices, AS_OF, lookback_days=None
            ),
            lambda: txn.replace(
                UNIDENTIFIED_EXPORT_TABLE, job_export.where("job_id IS NULL")
            ),
        )
        return appended_jobs


def job_load_rerun(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> DataFrame:
    """Simulate a retry on a copy, counting each exported job's stored rows before and after each of two loads."""
    warehouse = ensure_job_table(spark, data_dir, None)
    job_export = read_table(spark, data_dir, "job_export")
    prices = materialize(read_price_list(spark, data_dir), "prices")
    snapshots = {"exported": job_export, "stored_before": warehouse.table(JOB_TABLE)}
    for label in ("stored_after_first", "stored_after_second"):
        with warehouse.change() as txn:
            append_new_jobs(txn, job_export, prices, as_of, lookback_days)
        snapshots[label] = warehouse.table(JOB_TABLE)
    occurrences = union_all(
        df.select("job_id", F.lit(1).alias(label)) for label, df in snapshots.items()
    )
    counts = occurrences.groupBy("job_id").agg(
        *[F.count(label).alias(label) for label in snapshots]
    )
    return counts.where("exported > 0").drop("exported")
