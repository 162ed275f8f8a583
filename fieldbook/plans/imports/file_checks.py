"""Data quality checks that inspect source files without loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import lookup
from fieldbook.plans.imports.delivery import (
    Delivery,
    Inbox,
    bad_records,
    select_report_columns,
    verdicts,
)
from fieldbook.plans.imports.run_log import QUARANTINE_TABLE
from fieldbook.sources.files import ReadOptions, read_rows
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.targets import Target, dispatch_by_target
from fieldbook.sources.warehouse import Warehouse


def import_dry_run(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Report each entry's total and bad record counts, and whether its file is ready to load."""
    return verdicts(Inbox.open(spark, data_dir, folders, options)).select(
        "import_id", "n_records", "n_bad", "verdict"
    )


def write_quarantine(
    bad_records_df: DataFrame, inbox: Inbox, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the quarantine table with an inbox's bad records, including their source path and all cells."""
    paths_df = inbox.entries.select("import_id", "source_path")
    with warehouse.change() as txn:
        return txn.replace(
            QUARANTINE_TABLE, lookup(bad_records_df, paths_df, ["import_id"])
        )


def import_quarantine(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Quarantine bad records and list every validation error for the file's sender to correct."""
    inbox = Inbox.open(spark, data_dir, folders, options)
    filtered_inbox = inbox.where(inbox.has_known_target())
    quarantine_df = write_quarantine(
        bad_records(filtered_inbox),
        filtered_inbox,
        warehouse or Warehouse.scratch(spark),
    )
    errors_df = quarantine_df.select(
        "import_id", "record_no", F.inline("faults"), "cells"
    )
    return errors_df.withColumn(
        "value", F.expr("nullif(get(cells, ordinal - 1), '')")
    ).drop("cells")


def export_csv_read(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the valid, typed ``job_export`` CSV records. Bad records are quarantined without rejecting their file."""
    delivery = Delivery(
        Inbox.open(spark, data_dir, folders)
        .for_targets("job_export")
        .where("reader = 'csv'")
    )
    write_quarantine(
        delivery.bad_records(), delivery.inbox, warehouse or Warehouse.scratch(spark)
    )
    return select_report_columns(delivery.fitting("job_export"))


def _normalize_column_name(name: Column) -> Column:
    """Normalize a name for comparison by keeping only ASCII letters and digits and lowercasing it."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))


def header_drift(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Report the positions where a file's header differs from its target schema.

    Loads map columns by position and ignore the header, so such a file may silently load incorrect data.
    """
    inbox = Inbox.open(spark, data_dir, folders)
    rows_df = read_rows(
        inbox.entries.where(inbox.has_known_target()),
        inbox.folders,
        ReadOptions(headers_only=True),
    )
    headers_df = (
        rows_df.groupBy("import_id", "target_table")
        .agg(F.max("cells").alias("header"), F.count("problem").alias("n_problems"))
        .where("n_problems = 0")
        .withColumn(
            "columns",
            dispatch_by_target(inbox.targets, Target.names_sql, "array<string>"),
        )
    )
    actual = F.col("pair.header")
    expected = F.col("pair.columns")
    drift_kind = (
        F.when(expected.isNull(), "extra")
        .when(actual.isNull(), "missing")
        .when(
            F.array_contains(
                F.transform("columns", _normalize_column_name),
                _normalize_column_name(actual),
            ),
            "moved",
        )
        .otherwise("renamed")
    )
    return (
        headers_df.select(
            "import_id",
            "columns",
            F.posexplode(F.arrays_zip("header", "columns")).alias("index", "pair"),
        )
        .where(
            ~_normalize_column_name(actual).eqNullSafe(_normalize_column_name(expected))
        )
        .select(
            "import_id",
            (F.col("index") + 1).alias("ordinal"),
            actual.alias("header_name"),
            expected.alias("column_name"),
            drift_kind.alias("kind"),
        )
    )
