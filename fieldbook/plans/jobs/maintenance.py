"""Maintenance operations that rewrite the job table. Each is atomic and idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import any_differs
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import anti_join, lookup, union_all, drop_nulls
from fieldbook.plans.jobs.load import (
    JOB_TABLE,
    JOBS,
    truncate_contact_columns,
    ensure_job_table,
)
from fieldbook.plans.jobs.matching import WAVE_KEY, read_current_price_list, with_prices
from fieldbook.runtime import run_concurrently
from fieldbook.sources.schemas import FEE_SOURCES
from fieldbook.sources.tables import current_tables
from fieldbook.sources.warehouse import Warehouse

UNIDENTIFIED_JOB_TABLE = "jobs_without_id"

# Columns updated from the export after a job is stored. All others keep their originally agreed values.
PROGRESS_COLUMNS = ("job_status", "report_date", "job_date", "due_date")


def get_latest_reports(jobs: DataFrame) -> DataFrame:
    """Return the latest row by ``report_date`` per non-null ``job_id``. Other columns break ties, with nulls last."""
    tiebreakers = [
        F.asc_nulls_last(column)
        for column in jobs.columns
        if column not in ("job_id", "report_date")
    ]
    return first_per_key(
        drop_nulls(jobs, "job_id"),
        ["job_id"],
        [F.desc_nulls_last("report_date"), *tiebreakers],
    )


def apply_progress_updates(stored_jobs: DataFrame, job_export: DataFrame) -> DataFrame:
    """Apply the export's status and dates to stored rows, marking each as updated or unchanged in ``change``."""
    # Columns to the right of the last progress column break only ties that cannot affect an update.
    required_columns = job_export.columns[
        : 1 + max(map(job_export.columns.index, PROGRESS_COLUMNS))
    ]
    updates = get_latest_reports(job_export.select(*required_columns)).select(
        "job_id", F.struct(*PROGRESS_COLUMNS).alias("news")
    )
    is_updated = F.col("news").isNotNull() & any_differs(
        (name, f"news.{name}") for name in PROGRESS_COLUMNS
    )
    merged_jobs = lookup(stored_jobs, updates, ["job_id"]).withColumns(
        {
            name: F.expr(f"if(news IS NULL, {name}, news.{name})")
            for name in PROGRESS_COLUMNS
        }
        | {"change": F.when(is_updated, "updated").otherwise("unchanged")}
    )
    return merged_jobs.drop("news")


def _get_stale_due_dates(stored_jobs: DataFrame, job_export: DataFrame) -> DataFrame:
    """Return the original due dates of the rows that :func:`apply_progress_updates` would update."""
    merged_jobs = apply_progress_updates(
        stored_jobs.withColumn("stored_due", F.col("due_date")), job_export
    )
    return merged_jobs.where("change = 'updated'").selectExpr("stored_due AS due_date")


def _reprice_unmatched_rows(stored_jobs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the rows stored without a card, setting the card, fees and ``repriced`` flag on those that now match."""
    unmatched_jobs = (
        stored_jobs.where("card_id IS NULL")
        .withColumn("old", F.struct(*FEE_SOURCES))
        .drop("card_id", *FEE_SOURCES)
    )
    fee_exprs = {
        fee: F.expr(f"if(card_id IS NULL, old.{fee}, {fee})") for fee in FEE_SOURCES
    }
    return (
        with_prices(unmatched_jobs, prices)
        .withColumns(fee_exprs | {"repriced": F.col("card_id").isNotNull()})
        .drop("old")
    )


def jobs_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the export: update stored jobs' status and dates, and insert new jobs to be priced later.

    Returns the whole table's progress columns, with each row's change type. Only due month partitions
    containing an updated row are rewritten.
    """
    warehouse = ensure_job_table(spark, data_dir, warehouse)
    [job_export] = current_tables(warehouse, data_dir, "job_export")
    with warehouse.change() as txn:
        stored_jobs = txn.table(JOB_TABLE)
        partitions = JOBS.holding(txn, _get_stale_due_dates(stored_jobs, job_export))
        unaffected_jobs = JOBS.read_others(txn, partitions).withColumn(
            "change", F.lit("unchanged")
        )
        new_jobs = truncate_contact_columns(
            get_latest_reports(anti_join(job_export, stored_jobs, ["job_id"]))
        )
        upsert_dfs = [
            apply_progress_updates(JOBS.read(txn, partitions), job_export),
            new_jobs.withColumn("change", F.lit("inserted")),
        ]
        written_jobs = JOBS.replace(txn, union_all(upsert_dfs), partitions)
    return written_jobs.unionByName(unaffected_jobs).select(
        "job_id", "card_id", *PROGRESS_COLUMNS, "client_fee", "change"
    )


def reprice_unmatched_jobs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match stored jobs without a rate card against the current price list and return the repriced rows.

    Only due month partitions containing a repriced row are rewritten.
    """
    warehouse = ensure_job_table(spark, data_dir, warehouse)
    prices = read_current_price_list(warehouse, data_dir)
    with warehouse.change() as txn:
        partitions = JOBS.holding(
            txn, _reprice_unmatched_rows(txn.table(JOB_TABLE), prices).where("repriced")
        )
        stored_jobs = JOBS.read(txn, partitions)
        merged_jobs = union_all(
            [
                drop_nulls(stored_jobs, "card_id"),
                _reprice_unmatched_rows(stored_jobs, prices),
            ]
        )
        written_jobs = JOBS.replace(txn, merged_jobs, partitions)
    return written_jobs.where("repriced").select(
        "job_id", *WAVE_KEY, "card_id", *FEE_SOURCES
    )


def jobs_deduplicate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep only the latest report of each stored job, and return it with the original row count in ``n_copies``.

    Rows with a null job id move to a quarantine table in the same transaction.
    """
    with ensure_job_table(spark, data_dir, warehouse).change() as txn:
        stored_jobs = txn.table(JOB_TABLE)
        row_counts = stored_jobs.groupBy("job_id").agg(F.count("*").alias("n_copies"))
        deduplicated_jobs, _ = run_concurrently(
            spark,
            lambda: JOBS.replace(
                txn,
                get_latest_reports(stored_jobs).join(row_counts, "job_id"),
                JOBS.folder_counts(txn),
            ),
            lambda: txn.append(
                UNIDENTIFIED_JOB_TABLE, stored_jobs.where("job_id IS NULL")
            ),
        )
        return deduplicated_jobs
