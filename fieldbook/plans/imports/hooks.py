"""Transactional execution of a manifest's SQL hooks, as written.

A hook runs in a scratch database, where views and staging tables shadow the warehouse tables it
references. Its output becomes part of the open transaction and is committed or rolled back with it.

Tables that a hook only reads are exposed as views, at no cost. A single ``TRUNCATE`` or ``INSERT``
writes to an empty staging table, so nothing is copied and it can read the table it overwrites.
Any other statement, such as a ``BEGIN ... END`` script, gets a copy of each table it writes to.
``CALL name()`` instead runs a Python procedure against the transaction.

Tables referenced by a database-qualified name are outside the warehouse, and changes to them
cannot be rolled back.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.sql import SparkSession

from fieldbook.functions.text import quote_identifier, sql_string
from fieldbook.operators.tasks import force_evaluation
from fieldbook.sources.warehouse import Transaction, TableNotFoundError, Warehouse

Procedures = Mapping[str, Callable[[Transaction], object]]

_CALL = re.compile(r"\s*CALL\s+(?P<name>\w+)\s*(\(\s*\))?[\s;]*", re.IGNORECASE)
_COMMENT_OR_STRING = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/""", re.DOTALL
)
_WRITTEN_TABLE = re.compile(
    r"\b(?P<verb>INTO|OVERWRITE|TABLE|EXISTS)\s+(?:TABLE\s+)?+`?(?P<table>\w++)`?+(?!\s*\.)",
    re.IGNORECASE,
)
_SINGLE_WRITE = re.compile(
    r"\s*(TRUNCATE|INSERT|WITH\b.*\bINSERT)\b", re.IGNORECASE | re.DOTALL
)
_HOOK_OUTPUT_NAME = "rows_written_by_hook"

# SQLSTATE classes for lost connections, resource exhaustion, cancellation, storage errors and internal errors.
_SYSTEM_SQLSTATE_CLASSES = ("08", "40", "53", "57", "58", "82", "HY", "KD", "XX")


class HookError(Exception):
    """A non-retryable failure caused by the hook itself. Its transaction must not be committed."""


def _mask_comments_and_strings(sql: str) -> str:
    """Replace comments and string literals with spaces, preserving character offsets."""
    return _COMMENT_OR_STRING.sub(lambda match: " " * len(match[0]), sql)


def find_referenced_tables(sql: str | None, tables: Iterable[str]) -> set[str]:
    """Return the subset of ``tables`` that a hook might read or write."""
    if _CALL.fullmatch(_mask_comments_and_strings(sql or "")):
        return set(tables)
    return {
        table
        for table in tables
        if re.search(rf"(?<!\w){re.escape(table)}(?!\w)", sql or "", re.IGNORECASE)
    }


def _is_deterministic_error(error: PySparkException) -> bool:
    """Return whether an error was caused by the statement or its data rather than by the cluster."""
    sql_state = error.getSqlState() or "XX"
    return isinstance(
        error, (AnalysisException, PythonException)
    ) or not sql_state.startswith(_SYSTEM_SQLSTATE_CLASSES)


class HookRunner:
    """Runs hooks inside a warehouse's open transactions."""

    def __init__(self, warehouse: Warehouse, procedures: Procedures | None = None):
        self._warehouse = warehouse
        self._procedures = procedures or {}

    def run(self, sql: str | None, txn: Transaction) -> None:
        """Run a hook in ``txn``. A blank hook is a no-op, and a faulty one raises :class:`HookError`.

        Job cancellations and storage or executor failures propagate unchanged, because the hook may
        succeed on retry.
        """
        if not sql or sql.isspace():
            return
        masked_sql = _mask_comments_and_strings(sql)
        if call_match := _CALL.fullmatch(masked_sql):
            self._call(call_match["name"], txn)
            return
        referenced_tables = {
            table.lower(): table for table in find_referenced_tables(sql, txn.names())
        }
        write_matches = list(_WRITTEN_TABLE.finditer(masked_sql))
        targets = [
            referenced_tables.get(match["table"].lower()) for match in write_matches
        ]
        if len(write_matches) == 1 and targets[0] and _SINGLE_WRITE.match(masked_sql):
            rewritten_sql = (
                sql[: write_matches[0].start("table")]
                + _HOOK_OUTPUT_NAME
                + sql[write_matches[0].end("table") :]
            )
            folder = self._run_single_write(
                rewritten_sql, txn, referenced_tables.values(), targets[0]
            )
            if write_matches[0]["verb"].upper() != "INTO":
                txn.truncate(targets[0])
            txn.attach(targets[0], folder)
        else:
            self._run_on_copies(
                sql, txn, referenced_tables.values(), set(filter(None, targets))
            )

    def _call(self, name: str, txn: Transaction) -> None:
        if name not in self._procedures:
            raise HookError(f"there is no procedure named {name}")
        try:
            self._procedures[name](txn)
        except TableNotFoundError as error:
            raise HookError(str(error)) from error

    def _execute(self, sql: str) -> None:
        try:
            if (result_df := self._session.sql(sql)).columns:
                force_evaluation(result_df)
        except PySparkException as error:
            if not _is_deterministic_error(error):
                raise
            raise HookError(str(error).strip().partition("\n")[0]) from error

    def _run_single_write(
        self, sql: str, txn: Transaction, referenced_tables: Iterable[str], target: str
    ) -> str:
        """Run a single write against an empty staging table and return the output folder."""
        database_folder = txn.new_folder()
        output_folder = txn.new_folder()
        with self._scratch_database(database_folder):
            self._show(txn, find_referenced_tables(sql, referenced_tables))
            self._create_like(txn, target, _HOOK_OUTPUT_NAME)
            self._execute(sql)
            self._warehouse.move(
                f"{database_folder}/{_HOOK_OUTPUT_NAME}", output_folder
            )
        return output_folder

    def _run_on_copies(
        self,
        sql: str,
        txn: Transaction,
        referenced_tables: Iterable[str],
        targets: Collection[str],
    ) -> None:
        """Run a hook on copies of its targets, then write every scratch table, including new ones, back to ``txn``."""
        with self._scratch_database(txn.new_folder()):
            self._show(txn, set(referenced_tables).difference(targets))
            for table in targets:
                self._create_like(txn, table, table)
                txn.seen_from(self._session).table(table).write.insertInto(
                    quote_identifier(table)
                )
            self._execute(sql)
            scratch_tables = {
                table.name: table.name
                for table in self._session.catalog.listTables()
                if not table.isTemporary
            }
            for name, table in (
                scratch_tables | {table.lower(): table for table in targets}
            ).items():
                if name not in scratch_tables:
                    raise HookError(
                        f"a hook may change the rows of {table}, but not drop it"
                    )
                df = self._session.table(quote_identifier(table))
                if table in targets and df.schema != txn.schema(table):
                    raise HookError(
                        f"a hook may change the rows of {table}, but not its columns"
                    )
                txn.replace(table, df)

    def _show(self, txn: Transaction, tables: Iterable[str]) -> None:
        # Spark allows writes through a view over a plain file scan, so add a no-op filter to make it read-only.
        for table in tables:
            txn.seen_from(self._session).table(table).where(
                "true"
            ).createOrReplaceTempView(quote_identifier(table))

    def _create_like(self, txn: Transaction, source_table: str, new_table: str) -> None:
        self._session.catalog.dropTempView(new_table)
        self._session.sql(
            f"CREATE TABLE {quote_identifier(new_table)} ({txn.schema(source_table).toDDL()}) USING parquet"
        )

    @cached_property
    def _session(self) -> SparkSession:
        """A clone of the caller's session, with the same configuration and functions but isolated temp views."""
        spark = self._warehouse.spark
        return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())

    @contextmanager
    def _scratch_database(self, folder: str) -> Iterator[None]:
        database = f"hook_{uuid.uuid4().hex}"
        self._session.sql(f"CREATE DATABASE {database} LOCATION {sql_string(folder)}")
        try:
            self._session.catalog.setCurrentDatabase(database)
            yield
        finally:
            self._session.catalog.setCurrentDatabase("default")
            self._session.sql(f"DROP DATABASE {database} CASCADE")
