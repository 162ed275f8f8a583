"""A simple, unoptimized reference implementation of the import that shares no code with the library.

It parses files sequentially, character by character, and loads each manifest entry in a DuckDB transaction.
"""

import functools
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow as pa

from tests.support import ARROW_TYPES, read_table_rows


def csv_rows(content):
    rows, cells, cell, state = [], [], "", "row start"
    for char in content.decode("utf-8-sig"):
        if state == "quoted":
            cell, state = (cell, "after quote") if char == '"' else (cell + char, state)
        elif char == '"' and state != "plain":
            cell = cell + '"' * (state == "after quote")
            state = "quoted"
        elif char == ",":
            cells = [*cells, cell]
            cell = ""
            state = "cell start"
        elif char in "\r\n":
            rows += [[*cells, cell]] * (state != "row start")
            cells, cell, state = [], "", "row start"
        else:
            cell, state = cell + char, "plain"
    return rows + [[*cells, cell]] * (state != "row start")


def sheet_cells(content):
    """Return the active sheet's name and cell text keyed by (row, column). Non-default styles are read as dates."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = [
        dict(rel.attributes.items())
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    parts = {
        rel[key].split("/")[-1]: rel["Target"]
        for rel in relationships
        for key in ("Id", "Type")
    }
    sheet = read_elements("workbook.xml", "sheet")[
        int(
            read_elements("workbook.xml", "workbookView")[0].getAttribute("activeTab")
            or 0
        )
    ]
    shared_strings = [
        get_text(item, "t") for item in read_elements(parts["sharedStrings"], "si")
    ]
    uses_1904_epoch = read_elements("workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    ) in ("1", "true")
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    cells = {}
    for row_no, row in enumerate(
        read_elements(parts[sheet.getAttribute("r:id")], "row"), 1
    ):
        for col_no, cell in enumerate(row.childNodes, 1):
            value = get_text(cell, "v") + get_text(cell, "t")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif value and cell.getAttribute("s"):
                value = str(epoch + timedelta(seconds=round(Decimal(value) * 86_400)))
            address = cell.getAttribute("r")
            cells[
                (
                    (int(address[1:]), ord(address[0]) - 64)
                    if address
                    else (row_no, col_no)
                )
            ] = value
    return sheet.getAttribute("name"), {
        address: value for address, value in cells.items() if value
    }


def sheet_rows(cells):
    widths = dict(sorted(cells))
    header_width = next(iter(widths.values()), 0)
    return [
        [cells.get((row, col + 1), "") for col in range(max(width, header_width))]
        for row, width in widths.items()
    ]


def typed(text, column):
    """Return the cell cast to its column type, or a ValueError (not raised) naming the failed validation."""
    text = text or column["default_value"]
    data_type = column["data_type"]
    if text is None and not column["is_nullable"]:
        return ValueError("required")
    if text is None or data_type == "string":
        return (
            ValueError("length")
            if text and len(text) > (column["max_length"] or len(text))
            else text
        )
    if data_type == "timestamp_ntz":
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return ValueError("type")
        return (
            timestamp
            if text in (f"{timestamp:%F}", f"{timestamp:%F %T}")
            else ValueError("type")
        )
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    limit = {
        "int": 2**31,
        "bigint": 2**63,
        "decimal(18,2)": 10**16,
        "decimal(9,2)": 10**7,
    }[data_type]
    if not (
        text.isascii()
        and integer_part.isdigit()
        and (not point or "decimal" in data_type and re.fullmatch(r"\d\d?", fraction))
    ):
        return ValueError("type")
    if "decimal" in data_type:
        return Decimal(text) if int(integer_part) < limit else ValueError("type")
    return int(text) if -limit <= int(text) < limit else ValueError("type")


@dataclass
class Entry:
    import_id: int
    name: str
    file_name: str
    file_path: str
    file_type: str
    is_remote: bool
    remote_path: str
    target_table: str
    sql_before: str
    sql_after: str
    is_garbled: bool = False

    def read(self, files, target_schemas):
        self.source_path = (
            (self.remote_path if self.is_remote else self.file_path) or ""
        ) + (self.file_name or "")
        self.reader = "workbook" if self.file_type.lower() in ("xls", "xlsx") else "csv"
        self.columns = target_schemas.get(self.target_table)
        self.problem, self.sheet_name, self.cells, self.rows = None, None, {}, []
        if self.source_path not in files:
            self.problem = "missing"
        elif self.reader == "csv":
            content = files[self.source_path]
            self.rows = csv_rows(sanitized := content.decode(errors="replace").encode())
            self.is_garbled = sanitized != content
        else:
            try:
                self.sheet_name, self.cells = sheet_cells(files[self.source_path])
                self.rows = sheet_rows(self.cells)
            except (zipfile.BadZipFile, ExpatError):
                self.problem = "unreadable"
        self.records = self.rows[1:]
        self.n_records = None if self.problem else len(self.records)
        self._check()
        return self

    def _check(self):
        self.fitting, self.faults = [], []
        for record_no, record in enumerate(self.records if self.columns else [], 1):
            values = list(map(typed, record, self.columns))
            errors = [
                (
                    record_no,
                    column["ordinal"],
                    column["column_name"],
                    str(value),
                    text or None,
                )
                for column, text, value in zip(self.columns, record, values)
                if isinstance(value, ValueError)
            ]
            errors = (
                errors
                if len(record) == len(self.columns)
                else [(record_no, 0, None, "width", None)]
            )
            self.faults += errors
            self.fitting += [] if errors else [tuple(values)]
        self.n_bad = (
            None
            if self.problem or not self.columns
            else len(self.records) - len(self.fitting)
        )
        content_status = (
            "bad_records"
            if self.faults or self.is_garbled
            else "ready" if self.records else "empty"
        )
        self.verdict = self.problem or (
            content_status if self.columns else "unknown_target"
        )

    def load(self, database):
        """Load the entry in a transaction and return the failed stage (None on success) and the audit events."""
        events = ["begin"]
        if self.problem:
            return {"missing": "fetch", "unreadable": "convert"}[self.problem], [
                *events,
                "failed",
            ]
        database.begin()
        try:
            events += ["pre_sql"] if self.sql_before else []
            database.execute(self.sql_before or "")
            events.append("load")
            if self.verdict not in ("ready", "empty"):
                raise duckdb.Error
            schema = pa.schema(
                {
                    column["column_name"]: ARROW_TYPES[column["data_type"]]
                    for column in self.columns
                }
            )
            records = pa.Table.from_pylist(
                [dict(zip(schema.names, values)) for values in self.fitting], schema
            )
            database.from_arrow(records).insert_into(self.target_table)
            events += ["imported", "post_sql"] if self.sql_after else ["imported"]
            database.execute(self.sql_after or "")
        except duckdb.Error:
            database.rollback()
            return events[-1], [*events, "failed"]
        database.commit()
        return None, [*events, "committed"]


class ImportModel:
    def __init__(self, data_dir):
        self.targets = {}
        for column in sorted(
            read_table_rows(data_dir, "target_columns"),
            key=lambda column: column["ordinal"],
        ):
            self.targets.setdefault(column["table_name"], []).append(column)
        self.files = {
            row["path"]: row["content"]
            for row in read_table_rows(data_dir, "landing_files")
        }
        manifest = sorted(
            read_table_rows(data_dir, "import_manifest"),
            key=lambda row: row["import_id"],
        )
        self.entries = [Entry(**row).read(self.files, self.targets) for row in manifest]

    def accepted(self, table):
        """Return ``(import_id, *values)`` for each record in the table's files that passed validation."""
        valid_entries = [
            entry
            for entry in self.entries
            if entry.target_table == table and entry.verdict == "ready"
        ]
        return [
            (entry.import_id, *values)
            for entry in valid_entries
            for values in entry.fitting
        ]

    def empty_targets(self):
        database = duckdb.connect()
        for name, columns in self.targets.items():
            columns_ddl = ", ".join(
                f"{column['column_name']} {column['data_type']}" for column in columns
            )
            database.execute(f"CREATE TABLE {name} ({columns_ddl.replace('_ntz', '')})")
        return database

    def run(self, predicate=lambda entry: True):
        """Load the matching entries and return ``(entry, failed stage, events)`` tuples and each target's final rows."""
        with self.empty_targets() as database:
            outcomes = [
                (entry, *entry.load(database))
                for entry in self.entries
                if predicate(entry)
            ]
            return outcomes, {
                name: database.table(name).fetchall() for name in self.targets
            }


def runs_hooks(entry):
    return bool((entry.sql_before or "").strip() or (entry.sql_after or "").strip())


get_import_model = functools.cache(ImportModel)
