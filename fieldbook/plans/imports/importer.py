"""Manifest import: each entry is loaded atomically with its hooks, or rolled back.

The result is equivalent to loading the entries sequentially by ``import_id``. Entries without hooks
are append-only, so their order does not matter and they are batched. An entry with hooks runs in
its own transaction, after any earlier entries for the tables it may read or write.

Each transaction also writes its entries' outcomes to a ledger, and their events and errors to the logs.
A restarted run skips entries already in the ledger, so each entry is processed exactly once no matter
where the run was interrupted. An entry's ``begin`` event is committed before its file is read, so the
logs of an interrupted run show each file's progress.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.operators.joins import union_all
from fieldbook.operators.ranges import split_by_weight, split_into_ranges
from fieldbook.plans.imports import run_log
from fieldbook.plans.imports.delivery import (
    IMPORT_ID_COLUMN,
    FILE_POSITION_COLUMN,
    Delivery,
    Inbox,
    staged,
)
from fieldbook.plans.imports.hooks import (
    HookError,
    HookRunner,
    Procedures,
    find_referenced_tables,
)
from fieldbook.plans.jobs.load import load_stored_export
from fieldbook.plans.monitoring.runs import format_error_line
from fieldbook.runtime import run_concurrently
from fieldbook.settings import AS_OF
from fieldbook.sources.files import ReadOptions, add_file_sizes
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Transaction, Snapshot, Warehouse

# Lineage column stored with each loaded row, like the import ID, but not part of the table schema.
RUN_ID_COLUMN = "_run_id"

# Approximate batch size for reads and commits, which bounds the work lost to an interruption.
ENTRIES_PER_STEP = 100_000
BYTES_PER_CORE_AND_STEP = 256 << 20


class _EntryFailedError(Exception):
    """Raised to roll back an entry's transaction. ``findings`` holds the outcome columns set by the failure."""

    def __init__(self, **findings: str | None):
        super().__init__(findings)
        self.findings = findings


def _find_entry_tables(entry: Row, tables: list[str]) -> set[str]:
    """Return the subset of ``tables`` that an entry or its hooks may read or write."""
    hook_tables = find_referenced_tables(
        entry.sql_before, tables
    ) | find_referenced_tables(entry.sql_after, tables)
    return hook_tables | {table for table in tables if table == entry.target_table}


class ImportRun:
    """A single import run. All progress state is persisted in the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        as_of: datetime,
        procedures: Procedures | None = None,
    ):
        self.warehouse = warehouse
        self.run_id = run_id
        self._spark = warehouse.spark
        self._hooks = HookRunner(warehouse, procedures)
        self._mark = f"import run {run_id}"
        self._clock_mark = f"clock of {run_id}"
        last_logged_at = datetime.fromisoformat(
            warehouse.mark(self._clock_mark) or as_of.isoformat()
        )
        self._as_of = max(as_of, last_logged_at)
        self._started = time.monotonic()

    def now(self) -> datetime:
        """Return the current log timestamp. After a restart, the run's clock resumes where it left off."""
        return self._as_of + timedelta(seconds=time.monotonic() - self._started)

    def is_finished(self) -> bool:
        return self.warehouse.mark(self._mark) == "finished"

    def logged(self, table: str) -> DataFrame:
        """Return this run's rows from the ledger or a log table."""
        return self.warehouse.table(table).where(F.col("run_id") == self.run_id)

    def unsettled(self, inbox: Inbox) -> DataFrame:
        """Return the pending inbox entries, which this run has neither loaded nor rejected.

        An ID already processed for a different file or target raises an error instead of being skipped.
        """
        file_and_target = F.struct("file_name", "target_table")
        processed = self.logged(run_log.LEDGER_TABLE).select(
            "import_id", file_and_target.alias("settled")
        )
        conflict_error = F.raise_error(
            F.format_string(
                f"{self.run_id} has used import_id %d for another file", "import_id"
            )
        )
        is_new = F.when(F.isnull("settled"), True).when(
            F.col("settled") != file_and_target, conflict_error
        )
        return (
            inbox.entries.join(processed, "import_id", "left")
            .where(is_new)
            .drop("settled")
        )

    def without_loaded(self, inbox: Inbox) -> Inbox:
        """Return the inbox without the entries this run loaded, for use in a retry."""
        loaded = self.logged(run_log.LEDGER_TABLE).where("failed_stage IS NULL")
        return replace(
            inbox, entries=inbox.entries.join(loaded, "import_id", "left_anti")
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each entry processed so far."""
        rows_loaded = (
            F.when(F.isnull("failed_stage"), F.col("n_records"))
            .otherwise(0)
            .alias("rows_loaded")
        )
        ledger = self.logged(run_log.LEDGER_TABLE)
        return ledger.select(
            "import_id",
            "name",
            "target_table",
            run_log.status(),
            "failed_stage",
            rows_loaded,
        )

    def stored_rows(self, tables: Iterable[str]) -> DataFrame:
        """Count this run's rows in ``tables`` per entry, as ``n_rows``. Entries with no rows are omitted."""
        snapshot = self.warehouse.snapshot()
        lineage = union_all(
            snapshot.table(name, f"{RUN_ID_COLUMN} string, {IMPORT_ID_COLUMN} bigint")
            for name in tables
        )
        run_rows = lineage.where(F.col(RUN_ID_COLUMN) == self.run_id)
        return run_rows.groupBy(F.col(IMPORT_ID_COLUMN).alias("import_id")).agg(
            F.count("*").alias("n_rows")
        )

    def run(self, inbox: Inbox) -> ImportRun:
        """Import pending entries, including those left by an interruption or added after the run finished."""
        self.load(inbox)
        self.finish()
        return self

    def start(self, inbox: Inbox) -> None:
        """Create any missing tables and log the run's start if it is not already logged."""
        with self.warehouse.change() as txn:
            for name, target in inbox.targets.items():
                txn.create(name, target.schema)
            for name, schema in run_log.SCHEMAS.items():
                txn.create(name, StructType.fromDDL(schema))
            if self._mark not in txn.marks:
                self.log(
                    txn, run_log.build_run_event(self._spark, "run_start", self._as_of)
                )
                txn.marks[self._mark] = "started"

    def load(
        self,
        inbox: Inbox,
        entries_per_step: int = ENTRIES_PER_STEP,
        bytes_per_step: int | None = None,
    ) -> None:
        """Process the inbox's pending entries in batches, one ID range at a time."""
        self.start(inbox)
        bytes_per_step = (
            bytes_per_step
            or BYTES_PER_CORE_AND_STEP * self._spark.sparkContext.defaultParallelism
        )
        for entries in split_into_ranges(
            self.unsettled(inbox), "import_id", entries_per_step
        ):
            for batch in split_by_weight(
                add_file_sizes(entries, inbox.folders),
                "import_id",
                "n_bytes",
                bytes_per_step,
            ):
                self.begin(batch)
                with staged(replace(inbox, entries=batch)) as delivery:
                    self._load_delivery(delivery)

    def begin(self, entries: DataFrame) -> None:
        """Log a ``begin`` event for each entry, unless one was logged before an interruption."""
        new_entries = entries.join(
            self.logged(run_log.AUDIT_TABLE).where("stage = 'begin'"),
            "import_id",
            "left_anti",
        )
        if not new_entries.isEmpty():
            with self.warehouse.change() as txn:
                self.log(
                    txn,
                    run_log.build_entry_events(
                        new_entries, "begin", self.now(), F.lit(1).alias("step_no")
                    ),
                )
                txn.marks[self._mark] = "started"

    def finish(self) -> None:
        """Log the run's end and upsert its summary. No-op if nothing has changed since it last finished."""
        if self.is_finished():
            return
        ended_at = self.now()
        summary = run_log.build_run_summary(
            self.logged(run_log.LEDGER_TABLE), self.run_id, ended_at
        )
        with self.warehouse.change() as txn:
            txn.create(run_log.SUMMARY_TABLE, summary.schema)
            other_summaries = txn.table(run_log.SUMMARY_TABLE).where(
                F.col("run_id") != self.run_id
            )
            run_concurrently(
                self._spark,
                lambda: self.log(
                    txn, run_log.build_run_event(self._spark, "run_end", ended_at)
                ),
                lambda: txn.replace(
                    run_log.SUMMARY_TABLE, other_summaries.unionByName(summary)
                ),
            )
            txn.marks[self._mark] = "finished"

    def log(self, txn: Transaction, events: DataFrame) -> None:
        """Append events to the audit log. Call at most once per transaction."""
        txn.append(
            run_log.AUDIT_TABLE,
            run_log.build_audit_rows(events, self.run_id, txn.version),
        )
        txn.marks[self._clock_mark] = self.now().isoformat()

    def _load_delivery(self, delivery: Delivery) -> None:
        entries = delivery.entries
        pending = entries.where("NOT runs_hooks")
        # Collects only one row per target table: the first entry without hooks that has rows to load.
        first_ids = dict(
            pending.where("verdict = 'ready'")
            .groupBy("target_table")
            .min("import_id")
            .collect()
        )
        for entry in entries.where("runs_hooks").orderBy("import_id").toLocalIterator():
            earlier_targets = [
                table
                for table, import_id in first_ids.items()
                if import_id < entry.import_id
            ]
            if referenced_tables := _find_entry_tables(entry, earlier_targets):
                is_prerequisite = F.col("target_table").isin(*referenced_tables) & (
                    F.col("import_id") < entry.import_id
                )
                self._load_together(
                    delivery, pending.where(is_prerequisite), referenced_tables
                )
                pending = pending.where(~is_prerequisite.eqNullSafe(True))
            self._load_alone(
                delivery, entries.where(F.col("import_id") == entry.import_id), entry
            )
        self._load_together(delivery, pending, first_ids)

    def _load_together(
        self, delivery: Delivery, entries: DataFrame, tables: Iterable[str]
    ) -> None:
        """Process entries without hooks in a single transaction, with one write per table."""
        stage_times = dict.fromkeys(("pre_sql", "load"), self.now())
        with self.warehouse.change() as txn:
            appends = [
                partial(self._append, txn, table, delivery.accepted(table, entries))
                for table in tables
            ]
            run_concurrently(self._spark, *appends, *self._settlements(txn, entries))
            stage_times |= dict.fromkeys(("imported", "post_sql"), self.now())
            self.log(txn, run_log.build_stage_events(entries, stage_times, self.now()))

    def _load_alone(self, delivery: Delivery, outcome: DataFrame, entry: Row) -> None:
        """Process an entry with hooks. On failure, roll back and commit only its outcome, error and audit events."""
        stage_times = {"pre_sql": self.now()}
        try:
            with self.warehouse.change() as txn:
                if entry.failed_stage not in ("fetch", "convert"):
                    self._run_hook(txn, "pre_sql", entry.sql_before)
                stage_times["load"] = self.now()
                if entry.failed_stage:
                    raise _EntryFailedError()
                records = delivery.fitting(entry.target_table).where(
                    F.col(IMPORT_ID_COLUMN) == entry.import_id
                )
                write_ledger, _ = self._settlements(txn, outcome)
                run_concurrently(
                    self._spark,
                    partial(self._append, txn, entry.target_table, records),
                    write_ledger,
                )
                stage_times |= dict.fromkeys(("imported", "post_sql"), self.now())
                self._run_hook(txn, "post_sql", entry.sql_after)
                self.log(
                    txn, run_log.build_stage_events(outcome, stage_times, self.now())
                )
        except _EntryFailedError as failure:
            outcome = outcome.withColumns(
                {name: F.lit(value) for name, value in failure.findings.items()}
            )
            with self.warehouse.change() as txn:
                events = run_log.build_stage_events(outcome, stage_times, self.now())
                run_concurrently(
                    self._spark,
                    partial(self.log, txn, events),
                    *self._settlements(txn, outcome),
                )

    def _run_hook(self, txn: Transaction, stage: str, sql: str | None) -> None:
        try:
            self._hooks.run(sql, txn)
        except HookError as error:
            raise _EntryFailedError(
                failed_stage=stage,
                source="hook",
                message=str(error),
                row_index=None,
                raw_record=None,
            ) from error

    def _append(self, txn: Transaction, table: str, records: DataFrame) -> None:
        txn.append(
            table,
            records.drop(FILE_POSITION_COLUMN).withColumn(
                RUN_ID_COLUMN, F.lit(self.run_id)
            ),
        )

    def _settlements(
        self, txn: Transaction, outcomes: DataFrame
    ) -> tuple[Callable, Callable]:
        """Return two callables: one appends the outcomes to the ledger, the other appends failures to the error log."""
        metadata_columns = {"run_id": F.lit(self.run_id), "version": F.lit(txn.version)}
        ledger_rows = outcomes.select(*run_log.OUTCOME_COLUMNS).withColumns(
            metadata_columns
        )
        return (
            partial(txn.append, run_log.LEDGER_TABLE, ledger_rows),
            partial(
                txn.append,
                run_log.ERROR_TABLE,
                run_log.build_error_rows(outcomes, self.run_id),
            ),
        )


def target_rows(
    snapshot: Snapshot, targets: Iterable[str], count_column: str
) -> DataFrame:
    """Return each ``target_table`` with its row count in ``count_column``."""
    row_count = F.count("*").alias(count_column)
    return union_all(
        snapshot.table(target).select(F.lit(target).alias("target_table"), row_count)
        for target in targets
    )


def create_import_run(
    spark: SparkSession,
    as_of: datetime = AS_OF,
    warehouse: Warehouse | None = None,
    attempt: int = 1,
) -> ImportRun:
    """Create a run for one attempt of the daily import, using an empty scratch warehouse by default.

    A ``CALL load_new_jobs()`` hook runs the job load on the warehouse tables within its entry's transaction.
    """
    procedures = {"load_new_jobs": partial(load_stored_export, as_of=as_of)}
    run_id = run_log.build_run_id(
        "import" if attempt == 1 else f"import-attempt-{attempt}", as_of
    )
    return ImportRun(warehouse or Warehouse.scratch(spark), run_id, as_of, procedures)


def manifest_import(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
    attempt: int = 1,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Import the full manifest and return each entry's outcome. A failed entry does not block the others.

    After files are corrected, the next ``attempt`` for the same day retries only the entries that
    no earlier attempt loaded. Binary xls workbooks are rejected as unreadable.
    """
    inbox = Inbox.open(spark, data_dir, folders, options)
    run = create_import_run(spark, as_of, warehouse).run(inbox)
    for attempt_number in range(2, attempt + 1):
        inbox = run.without_loaded(inbox)
        run = create_import_run(spark, as_of, run.warehouse, attempt_number).run(inbox)
    return run.outcomes()


def import_audit_trail(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Import the full manifest and return each entry's events from the stored audit log."""
    audit = (
        create_import_run(spark, as_of, warehouse)
        .run(Inbox.open(spark, data_dir, folders))
        .logged(run_log.AUDIT_TABLE)
    )
    return audit.where("import_id IS NOT NULL").select(
        "import_id", "step_no", "stage", "n_rows"
    )


def file_outcomes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Import the full manifest and return each file's outcome, with errors formatted as in the run notification."""
    ledger = (
        create_import_run(spark, as_of, warehouse)
        .run(Inbox.open(spark, data_dir, folders))
        .logged(run_log.LEDGER_TABLE)
    )
    error = F.when(F.isnotnull("failed_stage"), format_error_line()).alias("error")
    return ledger.select(
        "import_id", "file_name", run_log.status(), "failed_stage", "n_records", error
    )


def import_notice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Import the full manifest and return the stored run summary for a scheduler to send as a notification."""
    return (
        create_import_run(spark, as_of, warehouse)
        .run(Inbox.open(spark, data_dir, folders))
        .logged(run_log.SUMMARY_TABLE)
    )
