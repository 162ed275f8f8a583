"""Nightly pipeline: import delivered files, load new jobs and publish the scorecard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.importer import ImportRun
from fieldbook.plans.imports.run_log import build_run_id
from fieldbook.plans.jobs.load import JOB_TABLE, LOAD_TABLES, load_stored_export
from fieldbook.plans.scorecard.credits import SCORECARD_TABLES
from fieldbook.plans.scorecard.scorecard import SCORECARD_VIEW, build_scorecard
from fieldbook.settings import AS_OF, LOOKBACK_DAYS
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Transaction, Warehouse

DELIVERED_TABLES = ("job_export", "timecards")


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_days: int | None = LOOKBACK_DAYS,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the nightly pipeline for ``as_of`` and return the scorecard, which is stored and published as a view.

    Delivered exports and timecards are appended to their tables; rejected files are logged without
    failing the run. Missing warehouse tables are seeded from ``data_dir``. Each stage's completion
    marker is committed with its data, so a rerun for the same ``as_of`` skips completed stages.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.with_copies(data_dir, JOB_TABLE, *LOAD_TABLES, *SCORECARD_TABLES)
    run = ImportRun(warehouse, build_run_id("night", as_of), as_of)

    def publish_scorecard(txn: Transaction) -> None:
        txn.replace(
            SCORECARD_VIEW, build_scorecard(*map(txn.table, SCORECARD_TABLES), as_of)
        )

    if not warehouse.mark(f"{run.run_id} import"):
        run.load(Inbox.open(spark, data_dir, folders).for_targets(*DELIVERED_TABLES))
        warehouse.once(f"{run.run_id} import")
    warehouse.once(
        f"{run.run_id} job load",
        lambda txn: load_stored_export(txn, as_of, lookback_days),
    )
    warehouse.once(f"{run.run_id} scorecard", publish_scorecard)
    if not run.is_finished():
        run.finish()
    warehouse.table(SCORECARD_VIEW).createOrReplaceTempView(SCORECARD_VIEW)
    return spark.table(SCORECARD_VIEW)
