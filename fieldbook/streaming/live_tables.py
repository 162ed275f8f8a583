"""Merge-on-read tables updated by streaming queries, with each micro-batch applied exactly once.

Without a watermark, state grows without bound. Where possible, it is therefore stored in Parquet
rather than on the executors. The cost of a micro-batch is proportional to its own size: its rows are
appended, and rows with the same key are merged on read or during compaction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldbook.operators.tasks import force_evaluation
from fieldbook.runtime import configured, is_local_mode, create_empty_df
from fieldbook.sources.warehouse import Transaction, Snapshot, Warehouse

# Maximum number of folders per compaction tier. Above this, they are merged into one folder in the next tier.
COMPACT_AFTER = 24

# The default state store keeps all state on the executor heap. RocksDB spills to disk and checkpoints only changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ApplyBatch = Callable[[Transaction, DataFrame], object]


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    In local mode, shuffle partitions are capped at the core count, as each state store writes files in every batch.
    """
    if not is_local_mode(spark):
        return STATE_ON_DISK
    conf_key = "spark.sql.shuffle.partitions"
    return STATE_ON_DISK | {
        conf_key: str(
            min(int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism)
        )
    }


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or with ``availableNow`` if it is not set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A micro-batch belongs to the query's own session, where adaptive query execution may be disabled.
    # A union uses the session of its left side, so this rebinds the batch to the caller's session.
    bind_to_caller_session = create_empty_df(warehouse.spark, stream.schema).union
    with configured(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    bind_to_caller_session(batch_df), batch_id
                )
            )
            .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table. ``merge`` reduces rows to one per key and must be safe to reapply to its own output."""

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, tables: Warehouse | Snapshot) -> DataFrame:
        return self.merge(tables.table(self.name))

    def upsert(self, change: Transaction, df: DataFrame) -> None:
        self.add(change, self.merge(df))

    def add(self, change: Transaction, merged_df: DataFrame) -> DataFrame:
        """Upsert rows that are already unique per key, and return the written rows."""
        written_df = change.append(self.name, merged_df)
        self.compact_if_due(change)
        return written_df

    def compact_if_due(self, change: Transaction) -> None:
        """Run tiered compaction when the newest tier has more than ``COMPACT_AFTER`` folders.

        A folder's tier is the number of times its rows have been compacted. Both the rewrites per row
        and the folder count grow logarithmically.
        """
        folders = change.folders(self.name)
        tiers = change.marks.get(f"merges of {self.name}", [])
        tiers = (tiers + [0] * len(folders))[: len(folders)]
        while tiers and (n_in_tier := tiers.count(tiers[-1])) > COMPACT_AFTER:
            tier_df = change.table(self.name, folders=folders[-n_in_tier:])
            change.detach(self.name, folders[-n_in_tier:])
            change.append(self.name, self.merge(tier_df))
            tiers[-n_in_tier:] = [tiers[-1] + 1]
            change.marks[f"merges of {self.name}"] = tiers

    def compact(self, change: Transaction) -> None:
        """Rewrite the whole table with one row per key, for consumers that do not merge on read."""
        change.replace(self.name, self.read(change))


def make_append_only_table(name: str) -> LiveTable:
    """Create an append-only table. Compaction keeps every row and only reduces the file count."""
    return LiveTable(name, merge=lambda df: df)


@dataclass(frozen=True)
class StreamJob:
    """A stream and its target table. By default, each micro-batch is upserted directly."""

    stream: DataFrame
    table: LiveTable
    apply: ApplyBatch | None = None

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. Batch progress is committed with the data, so replays are idempotent."""
        marker_key = f"batches in {self.table.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < (warehouse.mark(marker_key) or 0):
                # Spark commits a stateful query's state only when the batch is evaluated.
                force_evaluation(batch_df)
                return
            with warehouse.change() as change:
                self._apply(change, batch_df)
                change.marks[marker_key] = batch_id + 1

        return start_foreach_batch(
            self.stream, warehouse, self.table.name, process_batch, every
        )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available data, stop, and return the table with one row per key."""
        self.start(warehouse).awaitTermination()
        with warehouse.change() as change:
            if self.table.name not in change.names():
                self._apply(
                    change, create_empty_df(warehouse.spark, self.stream.schema)
                )
        return self.table.read(warehouse)

    def _apply(self, change: Transaction, batch_df: DataFrame) -> None:
        (self.apply or self.table.upsert)(change, batch_df)
