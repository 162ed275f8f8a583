"""Parse CSV files with Spark's string functions, split large files, and write CSV output.

Spark's CSV source reads each file in a single task in multiline mode, skips some file names, and
reports neither a record's position nor its cell count. Imports cannot accept those limitations, so
tasks return whole blocks of text, which :meth:`Dialect.records` and :meth:`Dialect.cells` parse
in the JVM.

Whether a line break ends a record depends on every preceding quote. Tasks therefore first probe each
block of a large file for both possible initial states: inside and outside a quoted cell.
A window over the results, one row per block, then resolves the actual state and the record boundaries.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.tasks import flat_map, map_partitions, spread
from fieldbook.runtime import materialize, register_module_by_value
from fieldbook.sources.folders import (
    BUFFER_BYTES,
    FILE_UNAVAILABLE_ERRORS,
    Folder,
    SourceFolders,
    is_safe_relative_path,
)

register_module_by_value(__name__)

# Substituted for bytes that are invalid in a file's encoding.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

_PROBE_SCHEMA = "has_text boolean, row_start bigint, row_start_if_quoted bigint, ends_quoted boolean, stays_quoted boolean"


@dataclass(frozen=True)
class Dialect:
    """The delimiter and encoding of a CSV file.

    A quote opens a quoted cell only as the cell's first character; anywhere else it is a literal.
    Empty lines are skipped, and whitespace is not trimmed.
    """

    sep: str = ","
    encoding: str = "utf-8"

    def __post_init__(self):
        if len(self.sep) != 1 or not self.sep.isascii() or self.sep in '"\r\n':
            raise ValueError(
                "sep must be one ASCII character other than a quote or a line break"
            )
        if (special_chars := f'{self.sep}"\r\n').encode(
            self.encoding
        ) != special_chars.encode():
            raise ValueError(
                f"{self.encoding} does not write ASCII characters as single bytes"
            )

    @property
    def _sep(self) -> str:
        return re.escape(self.sep)

    def decode(self, data: bytes, is_first: bool) -> tuple[str, bool]:
        """Decode a block, returning its text and whether any invalid bytes were replaced."""
        data = data.removeprefix(codecs.BOM_UTF8) if is_first else data
        try:
            return data.decode(self.encoding), False
        except UnicodeDecodeError:
            return data.decode(self.encoding, "replace"), True

    def records(self, text_col: str) -> Column:
        """Split a block of text into an array of raw records."""
        record_pattern = (
            rf'(?:[^"\r\n]++|(?<![^{self._sep}\r\n])"{_QUOTED_TEXT_PATTERN}"?+|")++'
        )
        return F.regexp_extract_all(text_col, F.lit(record_pattern), 0)

    def cells(self, record_col: str) -> Column:
        """Parse a raw record from :meth:`records` into an array of unquoted cell values."""
        quoted_pattern = f'"({_QUOTED_TEXT_PATTERN})"?+'
        quote = F.lit('"')

        def unquote(cell: Column) -> Column:
            unescaped = F.replace(
                F.regexp_extract(cell, rf"\A{quoted_pattern}", 1), F.lit('""'), quote
            )
            suffix = F.regexp_replace(cell, rf"\A{quoted_pattern}", "")
            return F.when(
                cell.startswith(quote), F.concat(unescaped, suffix)
            ).otherwise(cell)

        cell_pattern = F.lit(rf"{self._sep}((?:{quoted_pattern})?+[^{self._sep}]*+)")
        unquoted_cells = F.transform(
            F.regexp_extract_all(
                F.concat(F.lit(self.sep), record_col), cell_pattern, 1
            ),
            unquote,
        )
        return F.when(F.contains(record_col, quote), unquoted_cells).otherwise(
            F.split(record_col, self._sep)
        )

    def _quoting(self) -> str:
        return (
            rf'(?<![^{self._sep}\r\n])"{_QUOTED_TEXT_PATTERN}"|(?<=[^{self._sep}\r\n])"'
        )

    def first_row(self, data: bytes) -> re.Match | None:
        """Match everything up to and including the first unquoted line feed."""
        return re.match(rf'(?:[^"\n]++|{self._quoting()})*+\n'.encode(), data)

    def ends_quoted(self, data: bytes) -> bool:
        return not re.fullmatch(rf'(?:[^"]++|{self._quoting()})*+'.encode(), data)


def find_header_end(file: pa.NativeFile, dialect: Dialect) -> int:
    """Return the byte offset of a row boundary at or shortly after the end of the first row."""
    read_size = 1 << 12
    while read_size < file.size():
        data = file.read_at(read_size, 0).removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
        if header_match := dialect.first_row(data):
            return read_size - len(data) + header_match.end()
        read_size *= 2
    return file.size()


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first line starting at or after ``offset``."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), BUFFER_BYTES):
        if (newline_index := file.read_at(BUFFER_BYTES, position).find(b"\n")) >= 0:
            return position + newline_index + 1
    return file.size()


def _extract_quote_context(data: bytes) -> bytes:
    """Extract each quote and its preceding byte, which are enough to determine the quote state."""
    byte_values = np.frombuffer(data, np.uint8)
    is_quote = byte_values == ord('"')
    return byte_values[is_quote | np.roll(is_quote, -1)].tobytes()


def _probe_block_quoting(
    file: pa.NativeFile, block_offset: int, block_bytes: int, dialect: Dialect
) -> tuple:
    """Return row offsets and final quote states for the lines starting in a block, matching ``_PROBE_SCHEMA``."""
    start = _find_next_line_start(file, block_offset)
    end = _find_next_line_start(file, block_offset + block_bytes)
    data = file.read_at(end - start, start)
    if start == 0:
        data = data.removeprefix(codecs.BOM_UTF8)
    rest_of_row = dialect.first_row(b'"' + data)
    quote_context = _extract_quote_context(data)
    return (
        bool(data.strip(b"\r\n")),
        start,
        start + rest_of_row.end() - 1 if rest_of_row else None,
        dialect.ends_quoted(quote_context),
        dialect.ends_quoted(b'"' + quote_context),
    )


def split_at_row_boundaries(
    files_df: DataFrame,
    folders: SourceFolders,
    block_bytes: int,
    n_tasks: int,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Split files into row-aligned byte ranges, from ``part`` to ``part_end``, of about ``block_bytes`` each.

    The split at offset 0 contains the file's first row. A file that cannot be probed is not split.
    """

    def probe_block(
        import_id: int, is_remote: bool, source_path: str, block: int
    ) -> Iterator[tuple]:
        try:
            with folders.of(is_remote).open(source_path) as file:
                yield import_id, block, *_probe_block_quoting(
                    file, block, block_bytes, dialect
                )
        except FILE_UNAVAILABLE_ERRORS:
            yield import_id, block

    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("n_bytes") - 1, F.lit(block_bytes).cast("bigint")
    )
    blocks_df = files_df.select(
        "import_id", "is_remote", "source_path", F.explode(offsets).alias("block")
    )
    blocks_df = spread(blocks_df, "import_id", "block", at_least=n_tasks)
    file_window = Window.partitionBy("import_id")
    block_window = file_window.orderBy("block")
    # A block whose final quote state is independent of its initial state resets it; later blocks keep or toggle it.
    since_reset_window = Window.partitionBy("import_id", "n_settled").orderBy("block")
    first_row_offset = F.when(
        F.col("starts_quoted"), F.col("row_start_if_quoted")
    ).otherwise(F.col("row_start"))
    split_starts_df = (
        flat_map(
            blocks_df, probe_block, f"import_id bigint, block bigint, {_PROBE_SCHEMA}"
        )
        .withColumn(
            "n_settled",
            F.count_if(F.col("ends_quoted") == F.col("stays_quoted")).over(
                block_window
            ),
        )
        .withColumn("n_flips", F.count_if("ends_quoted").over(since_reset_window))
        .withColumn(
            "starts_quoted", F.lag("n_flips").over(block_window).bitwiseAND(1) == 1
        )
        .withColumn(
            "after_text",
            F.bool_or("has_text").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "may_cut",
            F.col("after_text")
            & F.bool_and(F.isnotnull("row_start")).over(file_window),
        )
        .select(
            "import_id",
            F.when(F.col("block") == 0, 0)
            .when(F.col("may_cut"), first_row_offset)
            .alias("part"),
        )
        .where("part IS NOT NULL")
    )
    next_start = F.lead("part").over(file_window.orderBy("part"))
    return split_starts_df.join(files_df, "import_id").withColumn(
        "part_end", F.coalesce(next_start, "n_bytes")
    )


def _write_file(folder: Folder, path: str, rows: Iterator[dict]) -> bool:
    if not is_safe_relative_path(path):
        return False
    try:
        with folder.draft_of(path) as temp_path, io.TextIOWrapper(
            folder.create(temp_path), "utf-8", newline=""
        ) as stream:
            csv.writer(stream).writerows(row["cells"] for row in rows if row["cells"])
    except (*FILE_UNAVAILABLE_ERRORS, FileExistsError):
        return False
    return True


def write_csv_files(rows_df: DataFrame, folder: Folder) -> DataFrame:
    """Atomically write one CSV file per ``path``, containing its rows' ``cells`` ordered by ``position``.

    A row with null cells represents an empty file. Each file is written by a single task. Returns the
    paths that could not be written; these failures do not affect other files.
    """

    def write_partition(partition_rows: Iterator[dict]) -> Iterator[tuple]:
        rows_by_path = itertools.groupby(partition_rows, lambda row: row["path"])
        return (
            (path,)
            for path, file_rows in rows_by_path
            if not _write_file(folder, path, file_rows)
        )

    sorted_df = (
        rows_df.select("path", "position", "cells")
        .repartition("path")
        .sortWithinPartitions("path", "position")
    )
    return materialize(
        map_partitions(sorted_df, write_partition, "path string"), "refused"
    )
