"""Streaming file ingestion and import log monitoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldbook.functions.measures import or_zero
from fieldbook.operators.joins import semi_join, union_all, drop_nulls
from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.importer import ImportRun
from fieldbook.plans.imports.run_log import SCHEMAS
from fieldbook.plans.monitoring.runs import LOAD_KEY, LOG_TABLES
from fieldbook.runtime import configured, is_local_mode
from fieldbook.settings import AS_OF
from fieldbook.sources.files import add_file_sizes
from fieldbook.sources.folders import Folder, SourceFolders, normalize_path
from fieldbook.sources.warehouse import Warehouse
from fieldbook.streaming.inputs import replay
from fieldbook.streaming.live_tables import (
    LiveTable,
    StreamJob,
    make_append_only_table,
    start_foreach_batch,
)

# The stream is a single unbounded run, so its run ID has no date.
LANDING_RUN = "landing"

FILES_PER_BATCH = 100_000

# Scanning for ignored files requires a file lookup for every pending entry, so it runs only every N batches.
BATCHES_PER_SWEEP = 10

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_file_arrivals(
    spark: SparkSession, folder: Folder, files_per_batch: int
) -> DataFrame:
    """Stream the ``landed_path`` of each new file in a folder or its subfolders, without reading file contents."""
    folder.make()
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    relative_path = F.substr(
        "path", F.instr("path", folder.prefix) + len(folder.prefix)
    )
    return reader.load(folder.location).select(relative_path.alias("landed_path"))


def _load_existing_files(
    run: ImportRun, inbox: Inbox, entries: DataFrame, condition: str = "true"
) -> None:
    """Load the entries whose file exists and satisfies ``condition``."""
    run.load(
        replace(
            inbox,
            entries=drop_nulls(add_file_sizes(entries, inbox.folders), "n_bytes").where(
                condition
            ),
        )
    )
    with run.warehouse.change() as txn:
        for log_table in SCHEMAS:
            make_append_only_table(log_table).compact_if_due(txn)


def load_ignored_files(run: ImportRun, inbox: Inbox) -> None:
    """Load files that Spark's file source ignores, such as empty files and names starting with ``.`` or ``_``."""
    inbox = inbox.where("NOT runs_hooks")
    _load_existing_files(
        run,
        inbox,
        run.unsettled(inbox),
        "n_bytes = 0 OR source_path RLIKE '(^|/)[._]|[.]_COPYING_$'",
    )


def watch_folders(
    run: ImportRun,
    inbox: Inbox,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads each inbox entry without hooks as soon as its file arrives.

    Senders must give a file its final name only once it is fully written. The run's ledger guarantees
    exactly-once loading, even when a batch is replayed. With a trigger interval (``every``), the query
    also calls :func:`load_ignored_files` periodically; in ``availableNow`` mode the caller must do so. See
    :func:`get_listing_settings` for the session configuration.
    """
    spark, inbox = run.warehouse.spark, inbox.where("NOT runs_hooks")
    run.start(inbox)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (arrivals_df := drop_nulls(batch_df, "landed_path")).isEmpty():
            pending_df = run.unsettled(inbox).withColumn(
                "landed_path", normalize_path("source_path")
            )
            _load_existing_files(
                run, inbox, semi_join(pending_df, arrivals_df, ["landed_path"])
            )
        if every and batch_id % BATCHES_PER_SWEEP == 0:
            load_ignored_files(run, inbox)

    watched_folders = {
        folder.location: folder
        for folder in (inbox.folders.local, inbox.folders.remote)
    }
    streams = [
        stream_file_arrivals(spark, folder, files_per_batch)
        for folder in watched_folders.values()
    ]
    if every:
        # Emit one heartbeat row per trigger so a micro-batch runs even when no new files are detected.
        streams.append(
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
    return start_foreach_batch(
        union_all(streams),
        run.warehouse,
        f"{run.run_id}-live" if every else run.run_id,
        process_batch,
        every,
    )


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings to apply while watching folders. They avoid one listing task per file in a batch."""
    if is_local_mode(spark):
        return {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": str(
                FILES_PER_BATCH
            )
        }
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def stream_file_import(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the files that have arrived since the last call, and return each entry's current outcome.

    Row counts come from the target tables, where each row records its source entry.
    """
    inbox = Inbox.open(spark, data_dir, folders)
    run = ImportRun(warehouse or Warehouse.scratch(spark), LANDING_RUN, as_of)
    # Split a backlog into several batches so an interruption does not lose all progress.
    files_per_batch = min(FILES_PER_BATCH, 1 + inbox.entries.count() * 2 // 3)
    with configured(spark, get_listing_settings(spark)):
        watch_folders(run, inbox, files_per_batch).awaitTermination()
    load_ignored_files(run, inbox)
    outcomes_df = run.outcomes().join(
        run.stored_rows(inbox.targets), "import_id", "left"
    )
    return outcomes_df.select(
        "import_id", "target_table", "status", or_zero("n_rows").alias("rows_loaded")
    )


def _merge_loads(sightings: DataFrame) -> DataFrame:
    state = (
        F.when(F.col("n_errors") > 0, "failed")
        .when(F.isnotnull("imported_at"), "imported")
        .otherwise("unfinished")
    )
    loads_df = sightings.groupBy(*LOAD_KEY).agg(
        F.min("began_at").alias("began_at"),
        F.max("imported_at").alias("imported_at"),
        F.max("n_rows").alias("n_rows"),
        (F.max("imported_at") - F.min("began_at"))
        .cast("decimal(18,6)")
        .cast("double")
        .alias("load_seconds"),
        F.sum("n_errors").alias("n_errors"),
    )
    return loads_df.withColumn("state", state)


LOAD_STATES = LiveTable("load_states", _merge_loads)


def track_loads(audit_stream: DataFrame, error_stream: DataFrame) -> StreamJob:
    """Build a streaming job that tracks the state and duration of each file load.

    The two logs are unioned and aggregated by file rather than joined, so an error can arrive at any
    time before or after the file's audit events.
    """
    progress_df = audit_stream.selectExpr(
        *LOAD_KEY,
        "if(stage = 'begin', logged_at, NULL) AS began_at",
        "if(stage = 'imported', logged_at, NULL) AS imported_at",
        "if(stage = 'imported', n_rows, NULL) AS n_rows",
        "0 AS n_errors",
    )
    events_df = union_all(
        [progress_df, error_stream.selectExpr(*LOAD_KEY, "1 AS n_errors")]
    )
    return StreamJob(drop_nulls(events_df, "file_name"), LOAD_STATES)


def stream_import_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the audit and error logs through :func:`track_loads` and return the load states."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return track_loads(
        *[replay(warehouse, data_dir, name) for name in LOG_TABLES]
    ).catch_up(warehouse)
