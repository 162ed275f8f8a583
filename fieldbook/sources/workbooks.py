"""Reading the active sheet of an xlsx workbook (ECMA-376) inside a task.

A sheet is one compressed stream of at most 1,048,576 rows, so a workbook is the unit of work. Its
rows are passed on as they are parsed.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any
from xml.etree import ElementTree

from fieldbook.runtime import register_module_by_value
from fieldbook.sources.cell_formats import (
    BUILT_IN_DATE_FORMATS,
    format_serial_date,
    is_date_format,
)

register_module_by_value(__name__)

# What the archive and XML readers raise on bad bytes. Only their own calls are guarded against these.
_DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MAX_COLUMNS = 16_384
_MAX_ROWS = 1_048_576

_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

# A sheet's rows: each row's number, and the text of its cells by column from 0.
SheetRows = Iterator[tuple[int, dict[int, str]]]


class CorruptWorkbookError(Exception):
    """The file breaks the rules of the format. Any other error while reading it is not the sender's fault."""


@contextmanager
def _wrap_decoding_errors() -> Iterator[None]:
    try:
        yield
    except _DECODING_ERRORS as error:
        raise CorruptWorkbookError(error) from error


def _parse_value(parse: Callable[[str], Any], text: str) -> Any:
    try:
        return parse(text)
    except (ValueError, OverflowError) as error:
        raise CorruptWorkbookError(f"{text!r} is not a possible value") from error


def _resolve_reference(
    things: Sequence | Mapping, key: int | str | None, kind: str
) -> Any:
    try:
        return things[key]
    except LookupError as error:
        raise CorruptWorkbookError(f"there is no {kind} {key}") from error


def _round_to_second(moment: str) -> str:
    return (
        datetime.fromisoformat(moment).replace(tzinfo=None) + timedelta(seconds=0.5)
    ).isoformat(" ", "seconds")


def _unescape_text(text: str) -> str:
    def decode(escapes: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decode, text) if "_x" in text else text


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


class Workbook:
    """An xlsx file, opened at the sheet of the given name, or else at its active sheet."""

    def __init__(self, content: bytes, sheet_name: str | None = None):
        with _wrap_decoding_errors():
            self._archive = zipfile.ZipFile(io.BytesIO(content))
            if damaged := self._archive.testzip():
                raise CorruptWorkbookError(f"the part {damaged} is damaged")
        main = _resolve_reference(
            dict(self._related("").values()), "officeDocument", "part"
        )
        book = self._tree(main)
        self._tag = book.tag.removesuffix("workbook")
        related = self._related(main)
        sheets = {
            _unescape_text(sheet.get("name", "")): sheet
            for sheet in book.findall("{*}sheets/{*}sheet")
        }
        active = _parse_value(
            int, self._setting(book, "workbookView", "activeTab") or "0"
        )
        self.sheet_name = sheet_name or _resolve_reference(
            list(sheets), active, "sheet"
        )
        attributes = _resolve_reference(sheets, self.sheet_name, "sheet").attrib
        link = next(
            (value for key, value in attributes.items() if key.endswith("}id")), None
        )
        _, self._sheet = _resolve_reference(related, link, "link")
        self._from_1904 = self._setting(book, "workbookPr", "date1904") in ("1", "true")
        parts = dict(related.values())
        self._strings = list(
            map(self._text, self._elements(parts.get("sharedStrings"), "si"))
        )
        self._is_date_style = self._date_styles(parts.get("styles"))

    def rows(self) -> SheetRows:
        number = 0
        for row in self._elements(self._sheet, "row"):
            number = _parse_value(int, row.get("r", number + 1))
            column = -1
            cells = {}
            for cell in row.findall(f"{self._tag}c"):
                column = (
                    _parse_column_index(address)
                    if (address := cell.get("r"))
                    else column + 1
                )
                if not (0 <= column < _MAX_COLUMNS and 0 < number <= _MAX_ROWS):
                    raise CorruptWorkbookError(
                        f"a cell of row {number} lies outside the sheet"
                    )
                cells[column] = self._cell(cell)
            yield number, cells

    def _cell(self, cell: ElementTree.Element) -> str:
        kind = cell.get("t", "n")
        stored = cell.findtext(f"{self._tag}v")
        if kind == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._tag}is")))
        if not stored:
            return ""
        if kind == "s":
            return _resolve_reference(
                self._strings, _parse_value(int, stored), "string"
            )
        if kind == "d":
            return _parse_value(_round_to_second, stored)
        if kind != "n":
            return _unescape_text(stored)
        is_date = _resolve_reference(
            self._is_date_style, _parse_value(int, cell.get("s", "0")), "style"
        )
        return format_serial_date(stored, self._from_1904) if is_date else stored

    def _text(self, string: ElementTree.Element) -> str:
        """A string's plain text or formatted runs, without the phonetic hints that may follow."""
        runs = (string, *string.findall(f"{self._tag}r"))
        return _unescape_text(
            "".join(run.findtext(f"{self._tag}t", "") for run in runs)
        )

    def _date_styles(self, part: str | None) -> list[bool]:
        """For each style of cell, whether it shows numbers as dates."""
        styles = self._tree(part) if part else ElementTree.Element("styleSheet")
        is_date = dict.fromkeys(map(str, BUILT_IN_DATE_FORMATS), True)
        for own in styles.findall("{*}numFmts/*"):
            is_date[own.get("numFmtId")] = is_date_format(own.get("formatCode", ""))
        return [
            is_date.get(style.get("numFmtId", "0"), False)
            for style in styles.findall("{*}cellXfs/*")
        ] or [False]

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """The kind and path of each part that ``part`` links to, by the link's id."""
        folder, name = posixpath.split(part)
        return {
            link.get("Id", ""): (
                posixpath.basename(link.get("Type", "")),
                posixpath.normpath(
                    posixpath.join(folder, link.get("Target", ""))
                ).lstrip("/"),
            )
            for link in self._tree(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _setting(
        self, book: ElementTree.Element, element: str, attribute: str
    ) -> str | None:
        return next(
            (found.get(attribute) for found in book.iter(self._tag + element)), None
        )

    def _tree(self, part: str) -> ElementTree.Element:
        with _wrap_decoding_errors():
            return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str | None, name: str) -> Iterator[ElementTree.Element]:
        """The elements of one name in a large part, each forgotten once it has been used."""
        if part is None:
            return
        wanted = self._tag + name
        with _wrap_decoding_errors(), self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == wanted:
                    yield element
                    element.clear()


def to_dense_rows(rows: SheetRows) -> Iterator[tuple[int, list[str]]]:
    """The number and the texts of each row that has a value.

    The first such row is the header. The others are as wide, or reach to their last value.
    """
    header_width = 0
    for number, cells in rows:
        if width := max(
            (column + 1 for column, text in cells.items() if text), default=0
        ):
            header_width = header_width or width
            yield number, [
                cells.get(column, "") for column in range(max(width, header_width))
            ]
