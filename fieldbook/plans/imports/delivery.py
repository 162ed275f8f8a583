"""Validation and staging of source files before any table is modified.

All files are read and validated in one pass and staged in the shared folder. Loads read from the
staged copy, so they load exactly what was validated, and the number of Spark jobs scales with the
number of target tables rather than files. Validation-only runs stage cells for bad records only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import or_zero
from fieldbook.functions.text import concat_null_safe
from fieldbook.operators.joins import lookup
from fieldbook.plans.imports.manifest import resolve_entries
from fieldbook.runtime import (
    CODEGEN_SETTINGS,
    configured,
    new_scratch_path,
    temporary_folder,
    write_and_read,
)
from fieldbook.sources.copies import write_landing_files
from fieldbook.sources.files import (
    ReadOptions,
    number_records,
    read_rows,
    count_records_before_part,
)
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.tables import read_table, read_tables
from fieldbook.sources.targets import (
    ENCODING_ERROR_SQL,
    VALIDATION_ERROR_TYPE,
    Target,
    dispatch_by_target,
    read_targets,
)

# A typed record's manifest entry and its position in the file. Targets must not use these column names.
IMPORT_ID_COLUMN = "_import_id"
FILE_POSITION_COLUMN = "_place_in_file"

# The failed stage and error source for each verdict that rejects an entry.
FAILED_STAGES = {
    "missing": "fetch",
    "unreadable": "convert",
    "unknown_target": "load",
    "bad_records": "load",
}
ERROR_SOURCES = {
    "missing": "transfer",
    "unreadable": "workbook",
    "unknown_target": "manifest",
    "bad_records": "reader",
}

FAULT_MESSAGES = {
    "encoding": "bytes that the file's encoding does not allow",
    "width": "wrong number of cells",
    "type": "not a value of the column's type",
    "length": "longer than the column allows",
    "required": "a value is required",
}


def resolve_source_folders(
    spark: SparkSession, data_dir: str, folders: SourceFolders | None
) -> SourceFolders:
    """Return ``folders`` if given, otherwise a scratch folder populated from the ``landing_files`` table."""
    return folders or write_landing_files(read_table(spark, data_dir, "landing_files"))


def select_report_columns(records_df: DataFrame) -> DataFrame:
    """Select ``import_id`` followed by the target's columns from typed records."""
    return records_df.select(F.col(IMPORT_ID_COLUMN).alias("import_id"), "*").drop(
        IMPORT_ID_COLUMN, FILE_POSITION_COLUMN
    )


@dataclass(frozen=True)
class Inbox:
    """Manifest entries with their source folders and target table definitions."""

    entries: DataFrame
    folders: SourceFolders
    targets: dict[str, Target]
    options: ReadOptions = ReadOptions()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        folders: SourceFolders | None = None,
        options: ReadOptions = ReadOptions(),
    ) -> Inbox:
        """Create an inbox from the full manifest in ``data_dir``."""
        manifest_df, columns_df = read_tables(
            spark, data_dir, "import_manifest", "target_columns"
        )
        return cls(
            resolve_entries(manifest_df),
            resolve_source_folders(spark, data_dir, folders),
            read_targets(columns_df),
            options,
        )

    def where(self, condition: Column | str) -> Inbox:
        return replace(self, entries=self.entries.where(condition))

    def for_targets(self, *names: str) -> Inbox:
        """Return an inbox filtered to the named targets, with hooks disabled."""
        no_hooks = dict.fromkeys(
            ("has_pre_sql", "has_post_sql", "runs_hooks"), F.lit(False)
        )
        entries_df = self.entries.where(F.col("target_table").isin(*names)).withColumns(
            no_hooks
        )
        return replace(
            self,
            entries=entries_df,
            targets={name: self.targets[name] for name in names},
        )

    def has_known_target(self) -> Column:
        return F.col("target_table").isin(*self.targets).eqNullSafe(True)


def _map_lookup(mapping: dict[str, str], key_col: str) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair]),
        key_col,
    )


def _error_columns() -> dict[str, Column]:
    """Build an entry's error columns from its verdict and validation summary. All are null for a valid file."""
    verdict = F.col("verdict")
    first_error = F.concat_ws(
        ": ",
        "first_bad.fault.column_name",
        _map_lookup(FAULT_MESSAGES, "first_bad.fault.reason"),
    )
    count_suffix = F.when(
        F.col("n_bad") > 1, F.format_string(" (the first of %d bad records)", "n_bad")
    )
    message = (
        F.when(verdict == "bad_records", concat_null_safe(first_error, count_suffix))
        .when(
            verdict == "unknown_target",
            concat_null_safe(F.lit("no target table named "), "target_table"),
        )
        .otherwise(F.col("detail"))
    )
    return {
        "failed_stage": _map_lookup(FAILED_STAGES, "verdict"),
        "source": _map_lookup(ERROR_SOURCES, "verdict"),
        "message": message,
        "row_index": F.when(verdict == "bad_records", F.col("row_index")),
        "raw_record": F.when(verdict == "bad_records", F.col("first_bad.raw_record")),
    }


def _validate_rows(inbox: Inbox) -> DataFrame:
    """Read the files and add each record's first error as ``fault``. Encoding errors also apply to headers."""
    schema_error = dispatch_by_target(
        inbox.targets, Target.first_fault_sql, VALIDATION_ERROR_TYPE
    )
    first_error = F.when(F.col("is_garbled"), F.expr(ENCODING_ERROR_SQL)).when(
        F.col("position") > 0, schema_error
    )
    rows_df = read_rows(inbox.entries, inbox.folders, inbox.options).drop(
        "sheet_name", "row_no"
    )
    # Also store bad records as JSON, so that validating staged entries does not have to scan the cells column.
    return rows_df.withColumn("fault", first_error).withColumn(
        "raw_record", F.expr("nvl2(fault, to_json(cells), NULL)")
    )


def _summarize_validation(rows_df: DataFrame) -> DataFrame:
    """Aggregate record counts and errors for each entry whose file is not empty."""
    part_stats_df = rows_df.groupBy("import_id", "part").agg(
        F.expr("count_if(position > 0)").alias("n_records"),
        F.count("fault").alias("n_bad"),
        F.expr(
            "min(if(fault IS NULL, NULL, struct(position, fault, raw_record)))"
        ).alias("first_bad"),
        F.max("problem").alias("problem"),
        F.max("detail").alias("detail"),
    )
    return (
        part_stats_df.withColumn(
            "row_index", count_records_before_part() + F.col("first_bad.position")
        )
        .groupBy("import_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_records", "n_bad")],
            *[F.min(name).alias(name) for name in ("problem", "detail", "row_index")],
            F.min_by("first_bad", "row_index").alias("first_bad"),
        )
    )


def _validate_entries(inbox: Inbox, rows_df: DataFrame, folder: str) -> DataFrame:
    files_df = inbox.entries.join(_summarize_validation(rows_df), "import_id", "left")
    is_readable = F.isnull("problem")
    has_known_target = inbox.has_known_target()
    verdict = (
        F.when(~is_readable, F.col("problem"))
        .when(~has_known_target, "unknown_target")
        .when(F.col("n_bad") > 0, "bad_records")
        .when(F.col("n_records") > 0, "ready")
        .otherwise("empty")
    )
    counts = {
        "n_records": F.when(is_readable, or_zero("n_records")),
        "n_bad": F.when(is_readable & has_known_target, or_zero("n_bad")),
    }
    validated_df = files_df.withColumn("verdict", verdict).withColumns(
        counts | _error_columns()
    )
    return write_and_read(validated_df.drop("problem", "detail", "first_bad"), folder)


def verdicts(inbox: Inbox) -> DataFrame:
    """Return the inbox's entries with their ``verdict`` and total and bad record counts, computed on read.

    Rejected entries also have ``failed_stage`` and the error log columns populated.
    """
    spark = inbox.entries.sparkSession
    with configured(spark, CODEGEN_SETTINGS):
        return _validate_entries(
            inbox, _validate_rows(inbox), new_scratch_path(spark, "verdicts")
        )


def _stage_rows(rows_df: DataFrame, folder: str) -> DataFrame:
    with configured(rows_df.sparkSession, CODEGEN_SETTINGS):
        return write_and_read(rows_df, folder)


def _select_bad_records(rows_df: DataFrame, targets: dict[str, Target]) -> DataFrame:
    schema_errors = dispatch_by_target(
        targets, Target.all_faults_sql, f"array<{VALIDATION_ERROR_TYPE}>"
    )
    errors = (
        F.when(F.col("is_garbled"), F.array("fault"))
        .otherwise(schema_errors)
        .alias("faults")
    )
    bad_records_df = number_records(rows_df, "fault.ordinal IS NOT NULL")
    return bad_records_df.select(
        "import_id", "target_table", "record_no", "cells", errors
    )


def bad_records(inbox: Inbox) -> DataFrame:
    """Return the records that fail validation, with their per-file ``record_no``, ``cells`` and ``faults``."""
    rows_df = (
        _validate_rows(inbox)
        .withColumn("cells", F.expr("nvl2(fault, cells, NULL)"))
        .drop("raw_record")
    )
    return _select_bad_records(
        _stage_rows(rows_df, new_scratch_path(rows_df.sparkSession, "faults")),
        inbox.targets,
    )


class Delivery:
    """The staged rows of an inbox's files, with each record's first validation error in ``fault``."""

    def __init__(self, inbox: Inbox, folder: str | None = None):
        self.inbox = inbox
        self._folder = folder or new_scratch_path(
            inbox.entries.sparkSession, "delivery"
        )
        self._rows = _stage_rows(_validate_rows(inbox), f"{self._folder}/rows")

    @cached_property
    def entries(self) -> DataFrame:
        """Validation results for the staged files. See :func:`verdicts`."""
        return _validate_entries(self.inbox, self._rows, f"{self._folder}/verdicts")

    def fitting(self, target: str) -> DataFrame:
        """Return a target's valid records: ``IMPORT_ID_COLUMN``, ``FILE_POSITION_COLUMN``, then the typed columns."""
        valid_df = self._rows.where(F.col("target_table") == target).where(
            "position > 0 AND fault IS NULL"
        )
        lineage_exprs = (
            f"import_id AS {IMPORT_ID_COLUMN}",
            f"struct(part, position) AS {FILE_POSITION_COLUMN}",
        )
        return valid_df.selectExpr(
            *lineage_exprs, *self.inbox.targets[target].values_sql()
        )

    def accepted(self, target: str, entries_df: DataFrame | None = None) -> DataFrame:
        """Return the :meth:`fitting` records of the fully valid files in ``entries_df`` (default: all entries)."""
        ready_df = (self.entries if entries_df is None else entries_df).where(
            "verdict = 'ready'"
        )
        return lookup(
            self.fitting(target),
            ready_df.select(F.col("import_id").alias(IMPORT_ID_COLUMN)),
            [IMPORT_ID_COLUMN],
            "left_semi",
        )

    def bad_records(self) -> DataFrame:
        """Return the staged records that fail validation. See :func:`bad_records`."""
        return _select_bad_records(self._rows, self.inbox.targets)


@contextmanager
def staged(inbox: Inbox) -> Iterator[Delivery]:
    """Stage a delivery for loading. The staged copy is as large as the source files and is deleted on exit."""
    with temporary_folder(inbox.entries.sparkSession, "delivery") as folder:
        yield Delivery(inbox, folder)
