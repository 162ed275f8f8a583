"""Resolve manifest entries and reconcile them with the files in the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import or_zero
from fieldbook.functions.text import file_stem, has_text, is_blank, concat_null_safe
from fieldbook.operators.joins import lookup
from fieldbook.runtime import materialize
from fieldbook.sources.tables import read_tables

# Declared file types that are read as workbooks. All other types are read as CSV, regardless of extension.
WORKBOOK_TYPES = ("xlsx", "xls")


def resolve_entries(manifest: DataFrame) -> DataFrame:
    """Add each entry's source path, reader and hook flags.

    A whitespace-only hook appears in the audit log but does not count toward ``runs_hooks``.
    """
    folder = F.when(F.col("is_remote"), F.col("remote_path")).otherwise(
        F.col("file_path")
    )
    return manifest.withColumns(
        {
            "source_path": concat_null_safe(folder, "file_name"),
            "reader": F.when(
                F.lower("file_type").isin(*WORKBOOK_TYPES), "workbook"
            ).otherwise("csv"),
            "has_pre_sql": has_text("sql_before"),
            "has_post_sql": has_text("sql_after"),
            "runs_hooks": ~(is_blank("sql_before") & is_blank("sql_after")),
        }
    )


def manifest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preflight report of each entry's file, reader and hooks, and whether its file and target exist."""
    manifest, files, columns = read_tables(
        spark, data_dir, "import_manifest", "landing_files", "target_columns"
    )
    entries = lookup(
        resolve_entries(manifest),
        files.selectExpr("path AS source_path", "path"),
        ["source_path"],
    )
    entries = lookup(
        entries,
        columns.groupBy(F.col("table_name").alias("target_table")).count(),
        ["target_table"],
    )
    return entries.select(
        "import_id",
        "source_path",
        "reader",
        file_stem("file_name").alias("stem"),
        "has_pre_sql",
        "has_post_sql",
        F.isnotnull("path").alias("source_exists"),
        F.isnotnull("count").alias("target_exists"),
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its manifest entry count and the earlier file it duplicates, if any.

    Files are compared by SHA-256 digest, so their contents are read once and never shuffled.
    """
    manifest, landing_files = read_tables(
        spark, data_dir, "import_manifest", "landing_files"
    )
    digests = landing_files.select(
        "path",
        "modified_at",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    files = materialize(digests, "digests")
    duplicates = (
        files.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "path")).path.alias("original"),
            F.count("*").alias("n_sent"),
        )
        .where("n_sent > 1")
    )
    entry_counts = (
        resolve_entries(manifest).groupBy(F.col("source_path").alias("path")).count()
    )
    return (
        lookup(files, duplicates, ["digest"])
        .join(entry_counts, "path", "left")
        .select(
            "path",
            "n_bytes",
            or_zero("count").alias("n_entries"),
            F.nullif("original", "path").alias("copy_of"),
        )
    )
