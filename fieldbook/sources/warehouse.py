"""Parquet tables with atomic multi-table transactions.

Spark cannot update two Parquet tables atomically, and a failed overwrite leaves its table empty.
Jobs therefore write, then commit: Spark writes every change to a new folder, and a small versioned
manifest, committed with a single rename, lists the folders that make up each table. Uncommitted
rows are invisible to readers, and committed files are never modified or deleted.

The manifest also stores progress markers (``marks``), so a job can commit its progress atomically
with its data. A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldbook.functions.text import quote_identifier
from fieldbook.runtime import create_empty_df, new_scratch_path, write_and_read
from fieldbook.sources.schemas import get_schema_ddl, table_path


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of the failed transaction's changes are visible."""


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""


class Snapshot:
    """The tables and progress markers of a warehouse at a given version."""

    def __init__(self, spark: SparkSession, state: dict):
        self.spark = spark
        self.version: int = state["version"]
        self.marks: dict[str, Any] = state["marks"]
        self._tables: dict[str, dict] = state["tables"]

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def folders(self, name: str) -> list[str]:
        return self._entry(name)["folders"]

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        folders: list[str] | None = None,
    ) -> DataFrame:
        """Read a table, or only the given folders. Pass ``schema`` to read a different set of stored columns."""
        if folders := self.folders(name) if folders is None else folders:
            return self.spark.read.schema(schema or self.schema(name)).parquet(*folders)
        return create_empty_df(self.spark, schema or self.schema(name))

    def seen_from(self, session: SparkSession) -> Snapshot:
        """Return a copy of this snapshot bound to another Spark session."""
        return Snapshot(session, json.loads(self.to_json()))

    def to_json(self) -> str:
        return json.dumps(
            {"version": self.version, "marks": self.marks, "tables": self._tables}
        )

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise TableNotFoundError(f"there is no table named {name}")
        return self._tables[name]


class Transaction(Snapshot):
    """The next, uncommitted version. Its writes are visible only to itself until it is committed."""

    def __init__(self, spark: SparkSession, state: dict, root: str):
        super().__init__(spark, state | {"version": state["version"] + 1})
        self._root = root

    def new_folder(self) -> str:
        return f"{self._root}/data/{self.version:08d}-{uuid.uuid4().hex}"

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(
            name, {"schema": schema.toNullable().jsonValue(), "folders": []}
        )

    def truncate(self, name: str) -> None:
        self.folders(name).clear()

    def attach(self, name: str, location: str) -> None:
        """Register existing Parquet files with a table. The files are never copied or modified."""
        self.folders(name).append(location)

    def detach(self, name: str, folders: Iterable[str]) -> None:
        to_detach = set(folders)
        self.folders(name)[:] = [
            folder for folder in self.folders(name) if folder not in to_detach
        ]

    def bound(self, name: str, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema, matching columns by name. A new table takes the schema of ``df``.

        Extra columns, such as lineage metadata, are stored but not exposed in the table's schema.
        """
        self.create(name, df.schema)
        schema = self.schema(name)
        casts = [
            f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
            for f in schema
        ]
        return df.selectExpr(
            *casts,
            *[
                quote_identifier(column)
                for column in df.columns
                if column not in schema.names
            ],
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Cast ``df`` with :meth:`bound`, append it to the table, and return the written rows."""
        folder = self.new_folder()
        written_df = write_and_read(self.bound(name, df), folder)
        self.attach(name, folder)
        return written_df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but overwrite the table. ``df`` may be derived from the same table."""
        self.create(name, df.schema)
        self.truncate(name)
        return self.append(name, df)


class Warehouse:
    """A set of tables under one root folder, on any file system that Spark can write to."""

    # Registered temp views (view name -> table name), keyed by session and warehouse root.
    _views: dict[tuple[SparkSession, str], dict[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.root = self._in_full(str(root))
        self._files = self._file_system(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def with_copies(self, data_dir: str, *names: str) -> Warehouse:
        """Shallow-clone the named tables from ``data_dir``, skipping any that already exist.

        A clone shares the source's files until it is overwritten, so no data is copied.
        """
        with self.change() as txn:
            for name, folders in (
                Warehouse(self.spark, data_dir)
                .locations(*{*names} - {*txn.names()})
                .items()
            ):
                txn.create(name, StructType.fromDDL(get_schema_ddl(name)))
                txn.folders(name).extend(folders)
        return self

    def locations(self, *names: str) -> dict[str, list[str]]:
        """Return each table's folders from one snapshot. A root with no commits is treated as a plain data folder."""
        latest = self.snapshot()
        return {
            name: (
                latest.folders(name)
                if latest.version
                else [table_path(self.root, name)]
            )
            for name in names
        }

    def view_of(self, table: str) -> str:
        """Register a temp view of a table and return its name. This application's commits refresh the view.

        As with any Parquet table in Spark, another application's changes are visible only after :meth:`refresh_views`.
        """
        view = f"{table}_{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex}"
        self._views.setdefault((self.spark, self.root), {})[view] = table
        self.table(table).createOrReplaceTempView(view)
        return view

    def refresh_views(self) -> None:
        for view, table in self._views.get((self.spark, self.root), {}).items():
            self.table(table).createOrReplaceTempView(view)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        return Snapshot(
            self.spark,
            self._state(self._latest_version() if version is None else version),
        )

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        return self.snapshot().table(name, schema)

    def mark(self, name: str) -> Any:
        return self.snapshot().marks.get(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        txn = Transaction(self.spark, self._state(self._latest_version()), self.root)
        initial_state = txn.to_json()
        yield txn
        if txn.to_json() != initial_state:
            self._publish(txn)

    def once(
        self, step: str, action: Callable[[Transaction], object] | None = None
    ) -> None:
        """Run ``action`` and mark ``step`` as complete in one transaction, unless it is already complete."""
        if not self.mark(step):
            with self.change() as txn:
                if action:
                    action(txn)
                txn.marks[step] = True

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and aborted transactions. Only readers of old versions need them."""
        latest = self.snapshot()
        data_path = self._path(f"{self.root}/data")
        in_use = {folder for name in latest.names() for folder in latest.folders(name)}
        paths = (
            [status.getPath() for status in self._files.listStatus(data_path)]
            if self._files.exists(data_path)
            else []
        )
        # Skip folders with a later version, which may belong to a transaction still in progress.
        candidates = {
            path.toString()
            for path in paths
            if int(path.getName().partition("-")[0]) <= latest.version
        }
        return sorted(candidates - in_use)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder in this warehouse, failing if the destination already exists."""
        target = self._path(destination)
        if self._files.exists(target) or not self._files.rename(
            self._path(source), target
        ):
            raise ConcurrentWriteError(f"could not publish {destination}")

    def _file_system(self, location: str):
        return self._path(location).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _in_full(self, location: str) -> str:
        return (
            self._file_system(location).makeQualified(self._path(location)).toString()
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

    def _is_unpublished(self, version: int) -> bool:
        return not self._files.exists(self._path(self._version_file(version)))

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not self._is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_unpublished
        )

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "marks": {}, "tables": {}}
        with closing(
            self._files.open(self._path(self._version_file(version)))
        ) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _publish(self, txn: Transaction) -> None:
        temp_path = f"{self.root}/versions/draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(txn.to_json().encode())
        self.move(temp_path, self._version_file(txn.version))
        self.refresh_views()
