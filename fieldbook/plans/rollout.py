"""Apply a new price list to the job table, using pipeline steps that share state only through the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import union_all
from fieldbook.plans.imports.delivery import resolve_source_folders
from fieldbook.plans.imports.table_loads import export_file_load, rate_card_refresh
from fieldbook.plans.jobs.load import JOB_TABLE, load_new_jobs
from fieldbook.plans.jobs.maintenance import reprice_unmatched_jobs
from fieldbook.settings import AS_OF
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Warehouse


def price_list_rollout(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace the rate cards, append delivered exports, load new jobs and reprice jobs without a rate card.

    Returns the rate card and fees for every row of the job table, with its change type in ``change``.
    """
    folders = resolve_source_folders(spark, data_dir, folders)
    warehouse = warehouse or Warehouse.scratch(spark)
    rate_card_refresh(spark, data_dir, as_of, folders, warehouse)
    export_file_load(spark, data_dir, as_of, folders, warehouse)
    appended = load_new_jobs(spark, data_dir, as_of, warehouse=warehouse)
    repriced = reprice_unmatched_jobs(spark, data_dir, warehouse)
    changes = {"appended": appended.select(repriced.columns), "repriced": repriced}
    changes["unchanged"] = (
        warehouse.table(JOB_TABLE)
        .select(repriced.columns)
        .exceptAll(union_all(changes.values()))
    )
    return union_all(
        df.withColumn("change", F.lit(change_type))
        for change_type, df in changes.items()
    )
