"""Partitioned warehouse tables that let a job read and overwrite only the partitions it needs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.sources.warehouse import Transaction, Snapshot

_PARTITION_COLUMN = "part_no"
_PARTITION_FOLDER_PATTERN = re.compile(rf"/{_PARTITION_COLUMN}=(-?\d+)\Z")


def _parse_partition_value(folder: str) -> int | None:
    return (
        int(match[1]) if (match := _PARTITION_FOLDER_PATTERN.search(folder)) else None
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a SQL ``expression`` over its columns, which must evaluate to a non-null integer.

    Rows written by other means, such as a copy or a hook, are unpartitioned and may belong to any partition.
    They are included in every partition read and are partitioned by the first :meth:`replace`.
    """

    name: str
    expression: str

    @property
    def partition(self) -> Column:
        return F.expr(self.expression)

    def partitions_of(self, df: DataFrame) -> set[int]:
        return {value for (value,) in df.select(self.partition).distinct().collect()}

    def holding(self, snapshot: Snapshot, df: DataFrame) -> set[int]:
        """Like :meth:`partitions_of`, but return an empty set without running a job if the table has no partitions."""
        return self.partitions_of(df) if self.folder_counts(snapshot) else set()

    def folder_counts(self, snapshot: Snapshot) -> Counter[int]:
        return Counter(
            value
            for value in map(_parse_partition_value, snapshot.folders(self.name))
            if value is not None
        )

    def read(self, snapshot: Snapshot, partitions: Container[int]) -> DataFrame:
        """Read the given partitions and any unpartitioned rows, without listing files in other partitions."""
        return snapshot.table(self.name, folders=self._folders(snapshot, partitions))

    def read_others(self, snapshot: Snapshot, partitions: Container[int]) -> DataFrame:
        """Read the rows that :meth:`read` excludes."""
        excluded = set(self._folders(snapshot, partitions))
        return snapshot.table(
            self.name,
            folders=[
                folder
                for folder in snapshot.folders(self.name)
                if folder not in excluded
            ],
        )

    def append(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append rows like :meth:`Transaction.append`, writing one folder per partition."""
        df = txn.bound(self.name, df)
        folder = txn.new_folder()
        df.withColumn(_PARTITION_COLUMN, self.partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        path = txn.spark._jvm.org.apache.hadoop.fs.Path(folder)
        statuses = path.getFileSystem(txn.spark._jsc.hadoopConfiguration()).listStatus(
            path
        )
        partition_folders = [
            name
            for status in statuses
            if _parse_partition_value(name := status.getPath().toString()) is not None
        ]
        txn.folders(self.name).extend(partition_folders)
        return txn.table(self.name, df.schema, partition_folders)

    def replace(
        self, txn: Transaction, df: DataFrame, partitions: Container[int]
    ) -> DataFrame:
        """Replace the rows that :meth:`read` returns with ``df``, whose rows may belong to any partition."""
        txn.detach(self.name, self._folders(txn, partitions))
        return self.append(txn, df)

    def _folders(self, snapshot: Snapshot, partitions: Container[int]) -> list[str]:
        parsed_folders = (
            (_parse_partition_value(folder), folder)
            for folder in snapshot.folders(self.name)
        )
        return [
            folder
            for value, folder in parsed_folders
            if value is None or value in partitions
        ]
