"""Rollback of committed loads.

Every imported row stores its run id and import id as lineage, so identical rows from other loads are kept.
Rows that a hook has since rewritten are attributed to that hook and are also kept.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import or_zero
from fieldbook.operators.joins import lookup, union_all
from fieldbook.plans.imports import run_log
from fieldbook.plans.imports.delivery import IMPORT_ID_COLUMN, Inbox
from fieldbook.plans.imports.importer import (
    RUN_ID_COLUMN,
    ImportRun,
    create_import_run,
    target_rows,
)
from fieldbook.runtime import materialize, run_concurrently
from fieldbook.settings import AS_OF
from fieldbook.sources.copies import compute_file_digests
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Transaction, Warehouse

BACKED_OUT = "backed_out"

_LINEAGE_COLUMNS = [RUN_ID_COLUMN, IMPORT_ID_COLUMN]


def _get_loads_without_hooks(run: ImportRun) -> DataFrame:
    return run.logged(run_log.LEDGER_TABLE).where(
        "failed_stage IS NULL AND NOT runs_hooks"
    )


def _delete_loaded_rows(
    change: Transaction, table: str, origins: DataFrame
) -> DataFrame:
    """Delete the rows of the loads in ``origins``, rewriting only affected folders, and return their row counts."""
    schema = (
        change.schema(table).add(RUN_ID_COLUMN, "string").add(IMPORT_ID_COLUMN, "long")
    )
    lineage_df = change.table(table, schema).select(
        *_LINEAGE_COLUMNS, F.input_file_name().alias("file")
    )
    counts_df = lineage_df.groupBy(
        *_LINEAGE_COLUMNS, F.split_part("file", F.lit("/"), F.lit(-2)).alias("folder")
    ).count()
    affected_df = materialize(
        counts_df.join(origins, _LINEAGE_COLUMNS, "left_semi"), "backed-out"
    )
    folder_names = {
        row.folder for row in affected_df.select("folder").distinct().collect()
    }
    if folders := [
        folder
        for folder in change.folders(table)
        if folder.rpartition("/")[2] in folder_names
    ]:
        retained_df = lookup(
            change.table(table, schema, folders), origins, _LINEAGE_COLUMNS, "left_anti"
        )
        change.detach(table, folders)
        change.append(table, retained_df)
    return affected_df.select(F.col(IMPORT_ID_COLUMN).alias("import_id"), "count")


def back_out(run: ImportRun, import_ids: DataFrame) -> None:
    """Atomically delete the remaining rows of the given loads of a run, and log the deleted row counts.

    Only loads without hooks can be backed out. Other ids, and loads already backed out, are skipped.
    """
    backed_out_df = run.logged(run_log.AUDIT_TABLE).where(F.col("stage") == BACKED_OUT)
    loads_df = (
        _get_loads_without_hooks(run)
        .join(import_ids, "import_id", "left_semi")
        .join(backed_out_df, "import_id", "left_anti")
    )
    loads_df = materialize(loads_df, "loads")
    tables = [
        row.target_table for row in loads_df.select("target_table").distinct().collect()
    ]
    if not tables:
        return
    lineage_df = loads_df.select(
        F.col("run_id").alias(RUN_ID_COLUMN), F.col("import_id").alias(IMPORT_ID_COLUMN)
    )
    with run.warehouse.change() as txn:
        deleted_counts = run_concurrently(
            txn.spark,
            *[partial(_delete_loaded_rows, txn, table, lineage_df) for table in tables],
        )
        totals_df = (
            union_all(deleted_counts)
            .groupBy("import_id")
            .agg(F.sum("count").alias("n_rows"))
        )
        load_counts_df = loads_df.join(totals_df, "import_id", "left")
        run.log(
            txn,
            run_log.build_entry_events(
                load_counts_df, BACKED_OUT, run.now(), or_zero("n_rows").alias("n_rows")
            ),
        )


def find_duplicate_loads(run: ImportRun, inbox: Inbox) -> DataFrame:
    """Find loads without hooks whose file checksum matches an earlier load (``duplicate_of``) into the same table."""
    loads_df = inbox.entries.join(
        _get_loads_without_hooks(run), "import_id", "left_semi"
    )
    digests_df = materialize(
        loads_df.join(compute_file_digests(loads_df, inbox.folders), "import_id"),
        "digests",
    )
    originals_df = digests_df.groupBy("target_table", "sha256").agg(
        F.min("import_id").alias("duplicate_of")
    )
    duplicates_df = lookup(digests_df, originals_df, ["target_table", "sha256"]).where(
        "import_id <> duplicate_of"
    )
    return duplicates_df.select("import_id", "duplicate_of")


def import_backout(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Import the whole manifest, back out the files that were listed or sent twice, and report on every load."""
    inbox = Inbox.open(spark, data_dir, folders)
    run = create_import_run(spark, as_of, warehouse).run(inbox)
    snapshot_before = run.warehouse.snapshot()
    duplicates_df = find_duplicate_loads(run, inbox)
    back_out(create_import_run(spark, as_of, run.warehouse), duplicates_df)
    backouts_df = (
        run.logged(run_log.AUDIT_TABLE)
        .where(F.col("stage") == BACKED_OUT)
        .select("import_id", "n_rows")
    )
    loads_df = (
        run.outcomes()
        .where("status = 'loaded'")
        .join(duplicates_df, "import_id", "left")
    )
    loads_df = loads_df.join(backouts_df, "import_id", "left")
    snapshots = {
        "target_rows_before": snapshot_before,
        "target_rows_after": run.warehouse.snapshot(),
    }
    for count_col, snapshot in snapshots.items():
        loads_df = lookup(
            loads_df, target_rows(snapshot, inbox.targets, count_col), ["target_table"]
        )
    rows_removed = or_zero("n_rows").alias("rows_removed")
    return loads_df.select(
        "import_id",
        "target_table",
        "rows_loaded",
        "duplicate_of",
        rows_removed,
        *snapshots,
    )
