"""Read all files listed in a manifest, regardless of format, in one Spark job.

The manifest is never collected: tasks check which files exist, large CSV files are divided into
splits, and the splits are distributed across the cluster by size. Python only fetches the text of a
CSV split, as a single value; its records and cells are parsed in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.measures import or_zero
from fieldbook.operators.joins import lookup, union_all
from fieldbook.operators.tasks import flat_map, spread
from fieldbook.runtime import checkpoint, materialize, register_module_by_value
from fieldbook.sources.delimited import (
    REPLACEMENT_CHAR,
    Dialect,
    find_header_end,
    split_at_row_boundaries,
)
from fieldbook.sources.folders import FILE_UNAVAILABLE_ERRORS, SourceFolders
from fieldbook.sources.workbooks import CorruptWorkbookError, Workbook, to_dense_rows

register_module_by_value(__name__)

# In equivalent CSV bytes: the target cost per task, the cost of opening a file, and the cost per workbook byte.
_TASK_COST = 64 << 20
_OPEN_COST = 8 << 10
_WORKBOOK_COST = 20

_MIN_SPLIT_BYTES = 4 << 20

_FILE_COLUMNS = [
    "import_id",
    "target_table",
    "reader",
    "is_remote",
    "source_path",
    "n_bytes",
]

# Each row read from a split holds a block of CSV text, an error, or a workbook row.
_PARSED_ROW_SCHEMA = """text string, has_bad_bytes boolean, problem string, detail string,
              sheet_position bigint, sheet_cells array<string>, sheet_name string, row_no int"""


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading source files.

    If ``header`` is false, a file's first row is treated as data. ``sheet`` selects a sheet other than
    the workbook's active one. ``part_bytes`` is the approximate maximum size of a CSV split.
    """

    dialect: Dialect = Dialect()
    header: bool = True
    sheet: str | None = None
    part_bytes: int = 32 << 20
    headers_only: bool = False


def add_file_sizes(entries_df: DataFrame, folders: SourceFolders) -> DataFrame:
    """Add ``n_bytes``, the current size of each entry's file, or null if the file is missing.

    The input is returned unchanged if it already has that column.
    """

    def add_size(**entry) -> Iterator[tuple]:
        yield *entry.values(), folders.of(entry["is_remote"]).size(entry["source_path"])

    if "n_bytes" in entries_df.columns:
        return entries_df
    schema = f"{entries_df.schema.toNullable().toDDL()}, n_bytes bigint"
    return checkpoint(flat_map(spread(entries_df, "import_id"), add_size, schema))


def _plan_splits(
    entries_df: DataFrame, folders: SourceFolders, options: ReadOptions
) -> DataFrame:
    """Plan the byte ranges to read, scaling the number of tasks with their total size."""
    files_df = add_file_sizes(entries_df, folders).select(_FILE_COLUMNS)
    is_csv = F.col("reader") == "csv"
    cost = F.col("n_bytes") * F.when(is_csv, 1).otherwise(_WORKBOOK_COST) + _OPEN_COST
    splittable_bytes = or_zero(
        F.when(is_csv & F.lit(not options.headers_only), F.col("n_bytes"))
    )
    total_cost, max_splittable_bytes = files_df.agg(
        or_zero(F.sum(cost)), or_zero(F.max(splittable_bytes))
    ).first()
    n_tasks = math.ceil(total_cost / _TASK_COST)
    cost_per_core = (
        total_cost // entries_df.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = min(options.part_bytes, max(_MIN_SPLIT_BYTES, cost_per_core * 3 // 2))
    splits_df = files_df.where(splittable_bytes <= split_bytes).selectExpr(
        "*", "0L AS part", "n_bytes AS part_end"
    )
    if max_splittable_bytes > split_bytes:
        large_files_df = files_df.where(splittable_bytes > split_bytes)
        splits_df = splits_df.unionByName(
            split_at_row_boundaries(
                large_files_df, folders, split_bytes, n_tasks, options.dialect
            )
        )
    # Sort by target so that reads of one target's staged rows can skip the pages of other targets.
    return spread(splits_df, at_least=n_tasks).sortWithinPartitions(
        "target_table", "import_id", "part"
    )


def _make_error_row(error_type: str, detail: str) -> tuple:
    return None, None, error_type, detail


def _read_workbook_rows(content: bytes, options: ReadOptions) -> Iterator[tuple]:
    try:
        workbook = Workbook(content, options.sheet)
        for position, (row_no, cells) in enumerate(to_dense_rows(workbook.rows())):
            if position == 0 or not options.headers_only:
                yield None, None, None, None, position, cells, workbook.sheet_name, row_no
    except CorruptWorkbookError as error:
        yield _make_error_row("unreadable", f"not a sound workbook: {error}")


def _parse_split(
    split: SimpleNamespace, folders: SourceFolders, options: ReadOptions
) -> Iterator[tuple]:
    """Read one file split, yielding rows that match ``_PARSED_ROW_SCHEMA``."""
    try:
        with folders.of(split.is_remote).open(split.source_path) as file:
            if file.size() != split.n_bytes:
                yield _make_error_row(
                    "missing", f"the file at {split.source_path} is still being written"
                )
            elif split.reader == "csv":
                end = (
                    find_header_end(file, options.dialect)
                    if options.headers_only
                    else split.part_end
                )
                yield options.dialect.decode(
                    file.read_at(end - split.part, split.part), is_first=split.part == 0
                )
            else:
                yield from _read_workbook_rows(file.read(), options)
    except FILE_UNAVAILABLE_ERRORS:
        yield _make_error_row(
            "missing", f"the file at {split.source_path} cannot be opened"
        )


def read_rows(
    entries_df: DataFrame, folders: SourceFolders, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read each entry's file into rows of ``cells``, tagged with the entry's import ID and target table.

    ``part`` and ``position`` define the row order within a file. The header is at position 0, and records
    are numbered from 1 within each split. ``is_garbled`` flags rows with bytes that are invalid in the
    file's encoding. Workbook rows also include ``sheet_name`` and ``row_no``.

    A ``missing`` or ``unreadable`` file produces an error row with ``problem`` and ``detail`` set.
    Workbook corruption may be detected only after some rows have been emitted. Those rows must be
    discarded, as :func:`read_records` does.
    """

    def read_split(**columns) -> Iterator[tuple]:
        split = SimpleNamespace(**columns)
        split_metadata = (split.import_id, split.target_table, split.part)
        if split.n_bytes is None:
            return iter(
                [
                    split_metadata
                    + _make_error_row("missing", f"no file at {split.source_path}")
                ]
            )
        return (
            split_metadata + parsed_row
            for parsed_row in _parse_split(split, folders, options)
        )

    schema = f"import_id bigint, target_table string, part bigint, {_PARSED_ROW_SCHEMA}"
    raw_df = flat_map(
        _plan_splits(entries_df, folders, options), read_split, schema, bulky="text"
    )
    records = F.posexplode_outer(options.dialect.records("text")).alias(
        "index", "record"
    )
    is_past_header = (F.col("part") > 0) | F.lit(not options.header)
    rows_df = (
        raw_df.select(*raw_df.drop("text").columns, records)
        .where("record IS NOT NULL OR has_bad_bytes IS NULL")
        .select(
            *["import_id", "target_table", "part"],
            (F.coalesce("sheet_position", "index") + is_past_header.cast("int")).alias(
                "position"
            ),
            F.coalesce("sheet_cells", options.dialect.cells("record")).alias("cells"),
            (F.col("has_bad_bytes") & F.col("record").contains(REPLACEMENT_CHAR))
            .eqNullSafe(True)
            .alias("is_garbled"),
            *["problem", "detail", "sheet_name", "row_no"],
        )
    )
    return (
        rows_df.where("position = 0 OR problem IS NOT NULL")
        if options.headers_only
        else rows_df
    )


def count_records_before_part() -> Column:
    """Sum ``n_records`` over the preceding splits of the same file. Expects one row per split."""
    preceding_window = (
        Window.partitionBy("import_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return or_zero(F.sum("n_records").over(preceding_window))


def number_records(rows_df: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Return the materialized records matching ``condition`` with their ``record_no``, excluding files with errors."""
    split_offsets_df = (
        rows_df.groupBy("import_id", "part")
        .agg(
            F.expr("count_if(position > 0)").alias("n_records"),
            F.count("problem").alias("n_problems"),
        )
        .withColumn(
            "n_problems", F.sum("n_problems").over(Window.partitionBy("import_id"))
        )
        .where("n_problems = 0")
        .select("import_id", "part", count_records_before_part().alias("n_before"))
    )
    records_df = lookup(
        rows_df.where("position > 0").where(condition),
        split_offsets_df,
        ["import_id", "part"],
        "inner",
    )
    return records_df.withColumn(
        "record_no", F.col("n_before") + F.col("position")
    ).drop("n_before")


def read_records(
    entries_df: DataFrame, folders: SourceFolders, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return each file's records with ``record_no`` and ``cells``, or a single ``problem`` row if the read failed.

    Records with bytes that are invalid in the file's encoding have ``problem`` set to ``encoding``.
    """
    rows_df = materialize(read_rows(entries_df, folders, options), "rows")
    encoding_error = F.when(F.col("is_garbled"), "encoding").alias("problem")
    file_errors_df = (
        rows_df.where("problem IS NOT NULL")
        .groupBy("import_id")
        .agg(F.min("problem").alias("problem"))
    )
    return union_all(
        [
            number_records(rows_df).select(
                "import_id", "record_no", "cells", encoding_error
            ),
            file_errors_df,
        ]
    )
