"""Individual import steps, for inspecting a feed's data at each stage from source file to target table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.functions.text import file_stem
from fieldbook.operators.joins import union_all, drop_nulls
from fieldbook.plans.imports import run_log
from fieldbook.plans.imports.conversion import workbooks_to_csv
from fieldbook.plans.imports.delivery import (
    FILE_POSITION_COLUMN,
    Delivery,
    Inbox,
    select_report_columns,
    verdicts,
)
from fieldbook.plans.imports.importer import ImportRun, create_import_run
from fieldbook.plans.imports.manifest import resolve_entries
from fieldbook.plans.imports.rehearsals import TOTALS_TABLE, count_target_rows
from fieldbook.plans.imports.transfer import copy_to_database
from fieldbook.runtime import new_scratch_path
from fieldbook.settings import AS_OF
from fieldbook.sources.files import ReadOptions, read_records
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.tables import read_table
from fieldbook.sources.targets import TargetColumn
from fieldbook.sources.warehouse import Warehouse


def _read_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_entries(read_table(spark, data_dir, "import_manifest"))


def planned_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's source location, reader and target table."""
    return _read_manifest_entries(spark, data_dir).select(
        "import_id", "name", "is_remote", "source_path", "reader", "target_table"
    )


def declared_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manifest entries by file type (case-insensitive) and reader."""
    entries_by_type = _read_manifest_entries(spark, data_dir).groupBy(
        F.lower("file_type").alias("file_type"), "reader"
    )
    return entries_by_type.agg(F.count("*").alias("n_entries"))


def file_stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manifest entries by file stem, regardless of format."""
    return (
        _read_manifest_entries(spark, data_dir)
        .groupBy(file_stem("file_name").alias("stem"))
        .agg(F.count("*").alias("n_entries"))
    )


def hook_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manifest entries by target table and combination of hooks."""
    usage = _read_manifest_entries(spark, data_dir).groupBy(
        "target_table", "has_pre_sql", "has_post_sql"
    )
    return usage.agg(F.count("*").alias("n_entries"))


def sample_row(
    spark: SparkSession, data_dir: str, table: str = "rate_cards"
) -> DataFrame:
    """Return a target table's first row, to show data providers the required columns and example values."""
    df = read_table(spark, data_dir, table)
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(1)


def _read_raw_records(inbox: Inbox, schema: str | None = None) -> DataFrame:
    """Read raw records. With a ``schema``, cells map to columns by position and failed casts become null."""
    records = read_records(inbox.entries, inbox.folders, inbox.options)
    if schema is None:
        return records
    fields = enumerate(StructType.fromDDL(schema), 1)
    value_exprs = [
        TargetColumn(ordinal, field.name, field.dataType.simpleString()).value_sql()
        for ordinal, field in fields
    ]
    return records.selectExpr("import_id", "record_no", *value_exprs, "problem")


def csv_records(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    options: ReadOptions = ReadOptions(),
    schema: str | None = None,
) -> DataFrame:
    """Return numbered, unvalidated CSV records, as raw cells or cast to ``schema``, plus any read errors."""
    return _read_raw_records(
        Inbox.open(spark, data_dir, folders, options).where("reader = 'csv'"), schema
    )


def workbook_records(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    options: ReadOptions = ReadOptions(),
    schema: str | None = None,
) -> DataFrame:
    """Return numbered, unvalidated workbook records, as raw cells or cast to ``schema``, plus any read errors."""
    return _read_raw_records(
        Inbox.open(spark, data_dir, folders, options).where("reader = 'workbook'"),
        schema,
    )


def remote_records(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    options: ReadOptions = ReadOptions(),
    schema: str | None = None,
) -> DataFrame:
    """Read remote CSV files and workbooks in place and return their numbered records and read errors."""
    return _read_raw_records(
        Inbox.open(spark, data_dir, folders, options).where("is_remote"), schema
    )


def converted_records(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Convert the workbooks to CSV and read the records back."""
    output_dir = new_scratch_path(spark, "csv")
    files = drop_nulls(
        workbooks_to_csv(spark, data_dir, folders, output_dir), "csv_path"
    ).selectExpr(
        "import_id",
        "string(NULL) AS target_table",
        "'csv' AS reader",
        "false AS is_remote",
        "csv_path AS source_path",
    )
    return _read_raw_records(Inbox(files, SourceFolders(output_dir), {}))


def file_record_counts(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Return the record count of each entry's file."""
    return verdicts(Inbox.open(spark, data_dir, folders)).select(
        "import_id", "source_path", "n_records"
    )


def validation_results_by_reader(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Count entries and records by reader and validation result."""
    grouped_results = verdicts(Inbox.open(spark, data_dir, folders)).groupBy(
        "reader", "verdict"
    )
    return grouped_results.agg(
        F.count("*").alias("n_entries"), F.sum("n_records").alias("n_records")
    )


def typed_records(
    spark: SparkSession,
    data_dir: str,
    table: str = "rate_cards",
    folders: SourceFolders | None = None,
) -> DataFrame:
    """Return the records that match a table's schema, mapped by position with its types and defaults applied."""
    return select_report_columns(
        Delivery(Inbox.open(spark, data_dir, folders).for_targets(table)).fitting(table)
    )


def table_after_append(
    spark: SparkSession,
    data_dir: str,
    table: str = "job_export",
    folders: SourceFolders | None = None,
) -> DataFrame:
    """Return a scratch copy of a table with its valid files appended."""
    delivery = Delivery(Inbox.open(spark, data_dir, folders).for_targets(table))
    with Warehouse.scratch(spark).with_copies(data_dir, table).change() as txn:
        txn.append(table, delivery.accepted(table).drop(FILE_POSITION_COLUMN))
        return txn.table(table)


def expected_errors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
) -> DataFrame:
    """Return the rows that the current files would add to the error log."""
    return run_log.build_error_rows(
        verdicts(Inbox.open(spark, data_dir, folders)),
        run_log.build_run_id("import", as_of),
    )


def errors_to_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
) -> DataFrame:
    """Return the union of all previous runs' errors and :func:`expected_errors`."""
    return union_all(
        [
            read_table(spark, data_dir, "load_errors"),
            expected_errors(spark, data_dir, as_of, folders),
        ]
    )


def _dry_run_import(spark: SparkSession, inbox: Inbox) -> ImportRun:
    run = create_import_run(spark)
    run.load(inbox)
    return run


def row_counts_after_import(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Count rows after importing the full manifest into empty targets. Entries with file or hook errors add no rows."""
    inbox = Inbox.open(spark, data_dir, folders)
    return count_target_rows(_dry_run_import(spark, inbox).warehouse, inbox)


def row_counts_after_refreshes(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Count rows after importing the entries with pre-load SQL (usually a truncate) into empty targets."""
    inbox = Inbox.open(spark, data_dir, folders).where("has_pre_sql")
    return count_target_rows(_dry_run_import(spark, inbox).warehouse, inbox)


def totals_after_hooks(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Return the totals table after importing the entries with post-load SQL."""
    return _dry_run_import(
        spark, Inbox.open(spark, data_dir, folders).where("has_post_sql")
    ).warehouse.table(TOTALS_TABLE)


def load_funnel(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Import the full manifest and return the audit log's event and row counts by stage."""
    run = create_import_run(spark).run(Inbox.open(spark, data_dir, folders))
    events_by_stage = run.logged(run_log.AUDIT_TABLE).groupBy("stage")
    return events_by_stage.agg(
        F.count("*").alias("n_events"), F.sum("n_rows").alias("n_rows")
    )


def timecard_database_append(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "timecards"
) -> DataFrame:
    """Append all timecards to a database table for payroll and read them back."""
    return copy_to_database(read_table(spark, data_dir, "timecards"), url, table)
