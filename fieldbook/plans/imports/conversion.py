"""Cell extraction and CSV conversion for source workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import or_zero
from fieldbook.functions.text import concat_null_safe, strip_extension
from fieldbook.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    union_all,
    drop_nulls,
)
from fieldbook.plans.imports.delivery import resolve_source_folders
from fieldbook.plans.imports.manifest import resolve_entries
from fieldbook.runtime import materialize, new_scratch_path
from fieldbook.sources.delimited import write_csv_files
from fieldbook.sources.files import read_rows
from fieldbook.sources.folders import Folder, SourceFolders, normalize_path
from fieldbook.sources.tables import read_table


def _read_workbook_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_entries(read_table(spark, data_dir, "import_manifest")).where(
        "reader = 'workbook'"
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None = None
) -> DataFrame:
    """Return the non-empty cells of each readable workbook's active sheet, with their row and column numbers."""
    folders = resolve_source_folders(spark, data_dir, folders)
    rows_df = materialize(
        read_rows(_read_workbook_entries(spark, data_dir), folders), "sheets"
    )
    return (
        lookup(
            rows_df,
            drop_nulls(rows_df, "problem").select("import_id"),
            ["import_id"],
            "left_anti",
        )
        .select(
            "import_id",
            "sheet_name",
            "row_no",
            F.posexplode("cells").alias("col_no", "value"),
        )
        .where("value <> ''")
        .withColumn("col_no", F.col("col_no") + 1)
    )


def sheets_to_csv(
    entries_df: DataFrame, sheet_rows_df: DataFrame, output_folder: Folder
) -> DataFrame:
    """Write each readable workbook's rows to a CSV file named after it, and return per-file counts.

    If several workbooks map to the same path, the last entry wins, as if they ran sequentially. An
    entry whose path falls outside the output folder gets the status ``refused``.
    """
    rows_df = materialize(
        sheet_rows_df.select("import_id", "position", "cells", "problem"), "sheets"
    )
    metrics = {
        "n_records": "count(*)",
        "n_values": "sum(size(array_remove(cells, '')))",
        "n_chars": "sum(length(array_join(cells, '')))",
    }
    stats_df = rows_df.groupBy("import_id").agg(
        F.max("problem").alias("problem"),
        *[
            F.expr(f"{agg_sql} FILTER (WHERE position > 0)").alias(name)
            for name, agg_sql in metrics.items()
        ],
    )
    is_readable = F.isnull("problem")
    report_df = entries_df.join(stats_df, "import_id", "left").select(
        "import_id",
        F.coalesce("problem", F.lit("converted")).alias("status"),
        F.when(
            is_readable,
            concat_null_safe("file_path", strip_extension("file_name"), F.lit(".csv")),
        ).alias("csv_path"),
        *[F.when(is_readable, or_zero(name)).alias(name) for name in metrics],
    )
    report_df = materialize(
        report_df.withColumn("path", normalize_path("csv_path")), "conversions"
    )
    files_df = (
        drop_nulls(report_df, "path")
        .groupBy("path")
        .agg(F.max("import_id").alias("import_id"))
    )
    refused_df = write_csv_files(
        union_all([lookup(rows_df, files_df, ["import_id"], "inner"), files_df]),
        output_folder,
    )
    refused_entries_df = semi_join(report_df, refused_df, ["path"]).select(
        "import_id", F.lit("refused").alias("status")
    )
    return union_all(
        [anti_join(report_df, refused_df, ["path"]).drop("path"), refused_entries_df]
    )


def workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    folders: SourceFolders | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the stored values of each workbook's active sheet to a CSV file under ``output_dir``."""
    entries_df = _read_workbook_entries(spark, data_dir)
    rows_df = read_rows(entries_df, resolve_source_folders(spark, data_dir, folders))
    return sheets_to_csv(
        entries_df, rows_df, Folder(output_dir or new_scratch_path(spark, "csv"))
    )
