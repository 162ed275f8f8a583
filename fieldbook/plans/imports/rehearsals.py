"""Dry runs on scratch tables that exercise hooks and failure recovery."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day, timestamp_literal_sql
from fieldbook.functions.measures import or_zero, worked_minutes
from fieldbook.operators.joins import lookup, union_all
from fieldbook.plans.imports import run_log
from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.hooks import HookError
from fieldbook.plans.imports.importer import create_import_run, target_rows
from fieldbook.plans.imports.table_loads import reload_table
from fieldbook.settings import AS_OF
from fieldbook.sources.copies import write_landing_files
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.tables import read_table
from fieldbook.sources.warehouse import Warehouse

# Table where hooks record each feed's row count.
TOTALS_TABLE = "load_totals"


def import_hooks(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Import only the entries with hooks and report each one's effect on its target and the totals table.

    Metrics come from the warehouse snapshots before and after the entry's transaction.
    """
    inbox = Inbox.open(spark, data_dir, folders).where("runs_hooks")
    run = create_import_run(spark)
    run.load(inbox)
    ledger = run.logged(run_log.LEDGER_TABLE)
    metrics = ("rows_before", "rows_after", "totals_after")
    metric_dfs = [
        ledger.select("import_id", *[F.lit(0).alias(metric) for metric in metrics])
    ]
    for entry in ledger.select("import_id", "target_table", "version").toLocalIterator(
        prefetchPartitions=True
    ):
        import_id = F.lit(entry.import_id).alias("import_id")
        before = run.warehouse.snapshot(entry.version - 1)
        after = run.warehouse.snapshot(entry.version)
        metric_dfs.append(
            after.table(TOTALS_TABLE).select(
                import_id, F.col("n_rows").alias("totals_after")
            )
        )
        if entry.target_table in inbox.targets:
            metric_dfs.append(
                before.table(entry.target_table).select(
                    import_id, F.lit(1).alias("rows_before")
                )
            )
            metric_dfs.append(
                after.table(entry.target_table).select(
                    import_id, F.lit(1).alias("rows_after")
                )
            )
    metric_totals = (
        union_all(metric_dfs)
        .groupBy("import_id")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
    )
    return ledger.join(metric_totals, "import_id").select(
        "import_id",
        "target_table",
        run_log.status(),
        *[
            F.when(inbox.has_known_target(), F.col(metric)).alias(metric)
            for metric in ("rows_before", "rows_after")
        ],
        "totals_after",
    )


def import_restart(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Interrupt an import halfway through its manifest, restart it twice, and count each target's rows.

    The warehouse is the only state shared across restarts. The counts match an uninterrupted import.
    """
    inbox = Inbox.open(spark, data_dir, folders)
    warehouse = Warehouse.scratch(spark)
    median_id = inbox.entries.agg(F.percentile_approx("import_id", 0.5)).first()[0]
    create_import_run(spark, warehouse=warehouse).load(
        inbox.where(F.col("import_id") <= median_id)
    )
    for _ in range(2):
        create_import_run(spark, warehouse=warehouse).run(inbox)
    return count_target_rows(warehouse, inbox)


def import_postmortem(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Interrupt an import just after its last entry begins, and reconstruct each file's progress from the logs."""
    inbox = Inbox.open(spark, data_dir, folders)
    interrupted_run = create_import_run(spark)
    is_last = F.col("import_id") == inbox.entries.agg(F.max("import_id")).first()[0]
    interrupted_run.load(inbox.where(~is_last))
    interrupted_run.begin(inbox.entries.where(is_last))
    restored_run = create_import_run(
        spark, warehouse=Warehouse(spark, interrupted_run.warehouse.root)
    )
    return run_log.reconstruct_entry_outcomes(
        restored_run.logged(run_log.AUDIT_TABLE),
        restored_run.logged(run_log.ERROR_TABLE),
    )


def import_retry(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import the manifest, write the corrected files to the landing folder, and retry the failed entries.

    Returns each entry's first failure, the outcome of its last attempt, and its target's final row count.
    """
    inbox = Inbox.open(spark, data_dir)
    first_run = create_import_run(spark, warehouse=warehouse).run(inbox)
    write_landing_files(
        read_table(spark, data_dir, "corrected_files"), inbox.folders.local.location
    )
    retry_run = create_import_run(spark, warehouse=first_run.warehouse, attempt=2).run(
        first_run.without_loaded(inbox)
    )
    failures = first_run.outcomes().selectExpr(
        "import_id", "failed_stage AS first_failed_stage"
    )
    attempts = [
        first_run.outcomes().where("status = 'loaded'"),
        retry_run.outcomes().join(failures, "import_id"),
    ]
    final_outcomes = union_all(
        df.withColumn("attempt", F.lit(attempt))
        for attempt, df in enumerate(attempts, 1)
    )
    row_counts = target_rows(
        first_run.warehouse.snapshot(), inbox.targets, "target_rows"
    )
    return lookup(final_outcomes, row_counts, ["target_table"]).select(
        *["import_id", "target_table", "first_failed_stage", "attempt"],
        *["status", "failed_stage", "rows_loaded", "target_rows"],
    )


def timecard_window_reload(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2000, 11, 3),
    folders: SourceFolders | None = None,
) -> DataFrame:
    """Reload timecards from ``since`` onward, first with a failing post-load hook and then without it.

    Returns daily row counts at the start and after each reload, plus the final minutes worked per day.
    """
    inbox = Inbox.open(spark, data_dir, folders)
    warehouse = Warehouse.scratch(spark).with_copies(data_dir, "timecards")
    clear_window_sql = f"INSERT OVERWRITE timecards SELECT * FROM timecards WHERE (in_stamp >= {timestamp_literal_sql(since)}) IS NOT TRUE"
    snapshots = {"n_before": warehouse.table("timecards")}
    with suppress(HookError):
        reload_table(
            inbox,
            "timecards",
            warehouse,
            AS_OF,
            clear_window_sql,
            "TRUNCATE TABLE no_such_table",
        )
    snapshots["n_after_failure"] = warehouse.table("timecards")
    reload_table(inbox, "timecards", warehouse, AS_OF, clear_window_sql)
    snapshots["n_after"] = warehouse.table("timecards").withColumn(
        "minutes", worked_minutes()
    )
    labeled_rows = union_all(
        df.withColumn(label, F.lit(1)) for label, df in snapshots.items()
    )
    counts = [F.count(label).alias(label) for label in snapshots]
    return labeled_rows.groupBy(truncate_to_day("in_stamp").alias("day")).agg(
        *counts, F.sum("minutes").alias("minutes_after")
    )


def count_target_rows(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Return each target table's name, row count and distinct row count."""
    snapshot = warehouse.snapshot()
    return union_all(_count_rows(snapshot.table(name), name) for name in inbox.targets)


def _count_rows(df: DataFrame, table_name: str) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_n_copies"))
        .select(
            F.lit(table_name).alias("table_name"),
            or_zero(F.sum("_n_copies")).alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
        )
    )
