"""Load jobs that process all files for one table as a single batch.

A file with any error is rejected in full and written to the error log in the same transaction that
updates the table. Hooks on the import entries are not run; each job defines its own write logic.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.dedup import first_per_key
from fieldbook.plans.imports import run_log
from fieldbook.plans.imports.delivery import (
    IMPORT_ID_COLUMN,
    FILE_POSITION_COLUMN,
    Delivery,
    Inbox,
    select_report_columns,
    staged,
)
from fieldbook.plans.imports.hooks import HookRunner
from fieldbook.plans.jobs.load import append_new_jobs, ensure_job_table
from fieldbook.plans.jobs.matching import read_current_price_list
from fieldbook.runtime import run_concurrently
from fieldbook.settings import AS_OF, LOOKBACK_DAYS
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Transaction, Warehouse


def load_table(
    inbox: Inbox,
    table: str,
    warehouse: Warehouse,
    as_of: datetime,
    write_fn: Callable[[Transaction, Delivery], DataFrame],
) -> DataFrame:
    """Validate a table's files, then commit the writes from ``write_fn`` and the error rows in one transaction."""
    with staged(inbox.for_targets(table)) as delivery, warehouse.change() as txn:
        error_rows = run_log.build_error_rows(
            delivery.entries, run_log.build_run_id(table, as_of)
        )
        txn.create(table, inbox.targets[table].schema)
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: write_fn(txn, delivery),
            lambda: txn.append(run_log.ERROR_TABLE, error_rows),
        )
        return result


def reload_table(
    inbox: Inbox,
    table: str,
    warehouse: Warehouse,
    as_of: datetime,
    sql_before: str,
    sql_after: str | None = None,
) -> None:
    """Append a table's valid files between a pre-load and a post-load SQL hook.

    The pre-load hook usually deletes the rows being reloaded. If either hook fails,
    :class:`HookError` is raised and nothing is committed.
    """
    hook_runner = HookRunner(warehouse)

    def reload(txn: Transaction, delivery: Delivery) -> DataFrame:
        hook_runner.run(sql_before, txn)
        appended = txn.append(
            table, delivery.accepted(table).drop(FILE_POSITION_COLUMN)
        )
        hook_runner.run(sql_after, txn)
        return appended

    load_table(inbox, table, warehouse, as_of, reload)


def _append_files(
    table: str,
    data_dir: str,
    as_of: datetime,
    folders: SourceFolders | None,
    warehouse: Warehouse,
) -> DataFrame:
    def append(txn: Transaction, delivery: Delivery) -> DataFrame:
        return select_report_columns(
            txn.append(table, delivery.accepted(table).drop(FILE_POSITION_COLUMN))
        )

    inbox = Inbox.open(warehouse.spark, data_dir, folders)
    return load_table(
        inbox, table, warehouse.with_copies(data_dir, table), as_of, append
    )


def timecard_file_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append incoming timecards without deduplication and return them with their import entry."""
    return _append_files(
        "timecards", data_dir, as_of, folders, warehouse or Warehouse.scratch(spark)
    )


def export_file_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append incoming export rows without deduplication and return them with their import entry."""
    return _append_files(
        "job_export", data_dir, as_of, folders, warehouse or Warehouse.scratch(spark)
    )


def rate_card_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the rate card table from incoming files and return it. It is unchanged if no file is valid."""

    def refresh(txn: Transaction, delivery: Delivery) -> DataFrame:
        if not delivery.entries.where("failed_stage IS NULL").isEmpty():
            txn.replace(
                "rate_cards", delivery.accepted("rate_cards").drop(FILE_POSITION_COLUMN)
            )
        return txn.table("rate_cards")

    warehouse = (warehouse or Warehouse.scratch(spark)).with_copies(
        data_dir, "rate_cards"
    )
    return load_table(
        Inbox.open(spark, data_dir, folders), "rate_cards", warehouse, as_of, refresh
    )


def upsert_managers(managers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest incoming record per ``mgr_id`` and return all managers with a ``change`` column."""
    attributes = F.struct(
        *[column for column in managers.columns if column != "mgr_id"]
    )
    latest_updates = first_per_key(
        updates, ["mgr_id"], [F.desc(IMPORT_ID_COLUMN), F.desc(FILE_POSITION_COLUMN)]
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        managers.select("mgr_id", attributes.alias("old"))
        .join(
            latest_updates.select("mgr_id", attributes.alias("new")), "mgr_id", "full"
        )
        .withColumn("kept", F.coalesce("new", "old"))
        .select("mgr_id", "kept.*", change_type.alias("change"))
    )


def staff_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert incoming staff lists into the managers table and return it. No rows are deleted."""

    def merge(txn: Transaction, delivery: Delivery) -> DataFrame:
        return txn.replace(
            "managers",
            upsert_managers(txn.table("managers"), delivery.accepted("managers")),
        )

    warehouse = (warehouse or Warehouse.scratch(spark)).with_copies(
        data_dir, "managers"
    )
    return load_table(
        Inbox.open(spark, data_dir, folders), "managers", warehouse, as_of, merge
    )


def export_files_to_jobs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int | None = LOOKBACK_DAYS,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reload the export staging table from its files and run the job load in the same transaction.

    Returns the jobs that were appended.
    """
    warehouse = ensure_job_table(spark, data_dir, warehouse)
    prices = read_current_price_list(warehouse, data_dir)

    def reload(txn: Transaction, delivery: Delivery) -> DataFrame:
        txn.replace(
            "job_export", delivery.accepted("job_export").drop(FILE_POSITION_COLUMN)
        )
        return append_new_jobs(
            txn, txn.table("job_export"), prices, as_of, lookback_days
        )

    return load_table(
        Inbox.open(spark, data_dir, folders), "job_export", warehouse, as_of, reload
    )
