"""Test the import jobs against a reference model that loads files sequentially."""

import re
from collections import Counter
from dataclasses import replace
from itertools import zip_longest

import pytest

from fieldbook.plans.imports import (
    conversion,
    file_checks,
    importer,
    rehearsals,
    steps,
    table_loads,
)
from fieldbook.plans.imports.delivery import Delivery, Inbox
from fieldbook.plans.jobs.sql import LOAD_NEW_JOBS_SQL
from fieldbook.plans.nightly import nightly_run
from fieldbook.plans.scorecard.sql import REVIEWER_SCORECARD_SQL
from fieldbook.sources.files import ReadOptions
from fieldbook.sources.schemas import COLUMNS
from fieldbook.streaming.imports import stream_file_import
from tests.import_model import csv_rows, get_import_model, runs_hooks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    stopped_at_publish,
    read_table_rows,
    copy_with_table_overrides,
)


def read_table_tuples(data_dir, table_name):
    return [tuple(row.values()) for row in read_table_rows(data_dir, table_name)]


def get_expected_rows(data_dir, table_name):
    return [row[1:] for row in get_import_model(data_dir).accepted(table_name)]


def status(failed_stage):
    return "failed" if failed_stage else "loaded"


def count_table_rows(tables):
    return [(name, len(rows), len(set(rows))) for name, rows in tables.items()]


def assert_rejections_are_logged(warehouse, data_dir, *target_tables):
    entries = [
        entry
        for entry in get_import_model(data_dir).entries
        if entry.target_table in target_tables
    ]
    rejected = [
        (entry.import_id,)
        for entry in entries
        if entry.verdict not in ("ready", "empty")
    ]
    assert_same_rows(warehouse.table("load_errors").select("import_id"), rejected)


def test_import_outcomes_tables_and_logs_match_reference_model(
    spark, data_dir, warehouse
):
    outcomes, tables = get_import_model(data_dir).run()
    assert_same_rows(
        importer.manifest_import(spark, data_dir, warehouse=warehouse),
        [
            (
                e.import_id,
                e.name,
                e.target_table,
                status(failed_stage),
                failed_stage,
                0 if failed_stage else e.n_records,
            )
            for e, failed_stage, _ in outcomes
        ],
    )
    for name, rows in tables.items():
        assert_same_rows(warehouse.table(name), rows)
    version = warehouse.snapshot().version
    expected_events = [
        (
            entry.import_id,
            event_no,
            stage,
            entry.n_records if stage == "imported" else None,
        )
        for entry, _, events in outcomes
        for event_no, stage in enumerate(events, 1)
    ]
    assert_same_rows(
        importer.import_audit_trail(spark, data_dir, warehouse=warehouse),
        expected_events,
    )
    errors_df = warehouse.table("load_errors").where(
        "source IS NOT NULL AND message <> ''"
    )
    failures = [
        (
            entry.file_name,
            failed_stage,
            entry.faults[0][0] if failed_stage == "load" and entry.faults else None,
        )
        for entry, failed_stage, _ in outcomes
        if failed_stage
    ]
    assert_same_rows(errors_df.select("file_name", "stage", "row_index"), failures)
    failed_files_df = importer.file_outcomes(
        spark, data_dir, warehouse=warehouse
    ).where("error IS NOT NULL")
    assert_same_rows(
        failed_files_df.select("file_name", "failed_stage"),
        [failure[:2] for failure in failures],
    )
    [notification] = importer.import_notice(
        spark, data_dir, warehouse=warehouse
    ).collect()
    assert notification[1:4] == (
        "Import 2000 11 15",
        sum(event[3] or 0 for event in expected_events),
        len(failures),
    )
    audit_events = sorted(
        warehouse.table("load_audit").collect(), key=lambda event: event.seq
    )
    assert (audit_events[0].stage, audit_events[-1].stage) == ("run_start", "run_end")
    assert len({event.seq for event in audit_events}) == len(expected_events) + 2
    assert warehouse.snapshot().version == version


@pytest.mark.parametrize("limit", ["entries_per_step", "bytes_per_step"])
def test_batched_manifest_load_produces_same_tables(
    spark, awkward_dir, warehouse, limit
):
    model = get_import_model(awkward_dir)
    n_bytes = sum(
        len(model.files.get(entry.source_path, "")) for entry in model.entries
    )
    batch_size = 11 if limit == "entries_per_step" else n_bytes // 3 + 1
    importer.create_import_run(spark, warehouse=warehouse).load(
        Inbox.open(spark, awkward_dir), **{limit: batch_size}
    )
    for name, rows in model.run()[1].items():
        assert_same_rows(warehouse.table(name), rows)
    assert (
        warehouse.table("load_audit")
        .where("stage = 'begin'")
        .select("logged_at")
        .distinct()
        .count()
        == 3
    )


def test_restarted_import_matches_single_run(spark, data_dir):
    assert_same_rows(
        rehearsals.import_restart(spark, data_dir),
        count_table_rows(get_import_model(data_dir).run()[1]),
    )


def test_import_hooks_reports_row_counts_per_entry(spark, data_dir):
    model, expected = get_import_model(data_dir), []
    with model.empty_targets() as database:

        def count_target_rows(entry):
            return (
                len(database.table(entry.target_table).fetchall())
                if entry.columns
                else None
            )

        for entry in filter(runs_hooks, model.entries):
            count_before, (failed_stage, _) = count_target_rows(entry), entry.load(
                database
            )
            total = sum(
                n_rows for _, n_rows in database.table("load_totals").fetchall()
            )
            expected.append(
                (
                    entry.import_id,
                    entry.target_table,
                    status(failed_stage),
                    count_before,
                    count_target_rows(entry),
                    total,
                )
            )
    assert_same_rows(rehearsals.import_hooks(spark, data_dir), expected)


def test_dry_run(spark, data_dir):
    expected = [
        (entry.import_id, entry.n_records, entry.n_bad, entry.verdict)
        for entry in get_import_model(data_dir).entries
    ]
    assert_same_rows(file_checks.import_dry_run(spark, data_dir), expected)


def test_quarantine_contains_all_errors_and_raw_cells(spark, data_dir, warehouse):
    entries = {entry.import_id: entry for entry in get_import_model(data_dir).entries}
    errors = [
        (import_id, *error)
        for import_id, entry in entries.items()
        for error in entry.faults
    ]
    assert_same_rows(
        file_checks.import_quarantine(spark, data_dir, warehouse=warehouse), errors
    )
    quarantined_rows = warehouse.table("import_quarantine").collect()
    assert len(quarantined_rows) == len({error[:2] for error in errors})
    assert all(
        row.cells == entries[row.import_id].records[row.record_no - 1]
        for row in quarantined_rows
    )


@pytest.mark.parametrize(
    "data_dir, part_bytes", [("sample", 1500), ("awkward", 40)], indirect=["data_dir"]
)
def test_split_file_reads_produce_same_records(spark, data_dir, part_bytes):
    inbox = Inbox.open(spark, data_dir).where("reader = 'csv'")
    delivery = Delivery(replace(inbox, options=ReadOptions(part_bytes=part_bytes)))
    entries = [
        entry for entry in get_import_model(data_dir).entries if entry.reader == "csv"
    ]
    assert_same_rows(
        delivery.entries.select("import_id", "n_records", "n_bad", "row_index"),
        [
            (e.import_id, e.n_records, e.n_bad, e.faults[0][0] if e.faults else None)
            for e in entries
        ],
    )
    bad_record_keys = {
        (entry.import_id, error[0]) for entry in entries for error in entry.faults
    }
    assert_same_rows(
        delivery.bad_records().select("import_id", "record_no"), bad_record_keys
    )
    assert not delivery.fitting("job_export").where("part > 0").isEmpty()


def test_export_csv_read_keeps_valid_records_from_invalid_files(
    spark, data_dir, warehouse
):
    entries = [
        e
        for e in get_import_model(data_dir).entries
        if e.reader == "csv" and e.target_table == "job_export"
    ]
    expected = [
        (entry.import_id, *values) for entry in entries for values in entry.fitting
    ]
    assert_same_rows(
        file_checks.export_csv_read(spark, data_dir, warehouse=warehouse), expected
    )
    assert warehouse.table("import_quarantine").count() == sum(
        entry.n_bad or 0 for entry in entries
    )


def test_header_drift(spark, data_dir):
    def normalize(name):
        return name and re.sub("[^a-zA-Z0-9]", "", name).lower()

    expected = []
    for entry in (
        entry
        for entry in get_import_model(data_dir).entries
        if entry.rows and entry.columns
    ):
        column_names = [column["column_name"] for column in entry.columns]
        for ordinal, (actual_name, expected_name) in enumerate(
            zip_longest(entry.rows[0], column_names), 1
        ):
            mismatch_type = (
                "moved"
                if normalize(actual_name) in map(normalize, column_names)
                else "renamed"
            )
            drift_type = (
                "extra"
                if expected_name is None
                else "missing" if actual_name is None else mismatch_type
            )
            expected += [
                (entry.import_id, ordinal, actual_name, expected_name, drift_type)
            ] * (normalize(actual_name) != normalize(expected_name))
    assert_same_rows(file_checks.header_drift(spark, data_dir), expected)


def test_workbook_cells(spark, data_dir):
    entries = get_import_model(data_dir).entries
    expected = [
        (e.import_id, e.sheet_name, *address, text)
        for e in entries
        for address, text in e.cells.items()
    ]
    assert_same_rows(conversion.workbook_cells(spark, data_dir), expected)


def test_workbooks_to_csv_round_trip(spark, data_dir, tmp_path):
    report_df = conversion.workbooks_to_csv(spark, data_dir, output_dir=str(tmp_path))
    expected, expected_files = [], {}
    for entry in (
        entry
        for entry in get_import_model(data_dir).entries
        if entry.reader == "workbook"
    ):
        path = (
            (entry.file_path or "") + (entry.file_name or "").rsplit(".", 1)[0] + ".csv"
        )
        values = [cell for record in entry.records for cell in record if cell]
        file_stats = (path, entry.n_records, len(values), len("".join(values)))
        expected.append(
            (
                entry.import_id,
                entry.problem or "converted",
                *([None] * 4 if entry.problem else file_stats),
            )
        )
        expected_files |= {} if entry.problem else {tmp_path / path: entry.rows}
    assert_same_rows(report_df, expected)
    assert {
        path: csv_rows(path.read_bytes())
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == expected_files


def test_timecards_are_appended_unchanged(spark, data_dir, warehouse):
    appended_df = table_loads.timecard_file_load(spark, data_dir, warehouse=warehouse)
    assert_same_rows(appended_df, get_import_model(data_dir).accepted("timecards"))
    assert_same_rows(
        warehouse.table("timecards"),
        read_table_tuples(data_dir, "timecards")
        + get_expected_rows(data_dir, "timecards"),
    )
    assert_rejections_are_logged(warehouse, data_dir, "timecards")


def test_rate_cards_are_replaced(spark, data_dir, warehouse):
    refreshed_df = table_loads.rate_card_refresh(spark, data_dir, warehouse=warehouse)
    assert_same_rows(refreshed_df, get_expected_rows(data_dir, "rate_cards"))
    assert_same_rows(
        warehouse.table("rate_cards"), get_expected_rows(data_dir, "rate_cards")
    )
    assert_rejections_are_logged(warehouse, data_dir, "rate_cards")


def test_staff_upsert_is_idempotent(spark, data_dir, warehouse):
    existing = {row[0]: row for row in read_table_tuples(data_dir, "managers")}
    merged = existing | {row[0]: row for row in get_expected_rows(data_dir, "managers")}
    expected = [
        (
            *row,
            (
                "inserted"
                if key not in existing
                else "unchanged" if row == existing[key] else "updated"
            ),
        )
        for key, row in merged.items()
    ]
    assert_same_rows(
        table_loads.staff_upsert(spark, data_dir, warehouse=warehouse), expected
    )
    assert_rejections_are_logged(warehouse, data_dir, "managers")
    rerun_df = table_loads.staff_upsert(spark, data_dir, warehouse=warehouse)
    assert_same_rows(rerun_df, [(*row, "unchanged") for row in merged.values()])


def test_export_files_are_staged_and_loaded_atomically(
    spark, data_dir, warehouse, tmp_path
):
    staged_rows = get_expected_rows(data_dir, "job_export")
    warehouse.with_copies(data_dir, "job_export", "loaded_jobs")
    appended_df = table_loads.export_files_to_jobs(spark, data_dir, warehouse=warehouse)
    assert_matches_sql(
        appended_df,
        LOAD_NEW_JOBS_SQL,
        copy_with_table_overrides(
            data_dir, tmp_path / "staged", job_export=staged_rows
        ),
    )
    assert_same_rows(warehouse.table("job_export"), staged_rows)
    previous_snapshot = warehouse.snapshot(warehouse.snapshot().version - 1)
    for name in ("job_export", "loaded_jobs"):
        assert previous_snapshot.table(name).count() == len(
            read_table_tuples(data_dir, name)
        )


def assert_nightly_run_complete(scorecard_df, warehouse, data_dir, tmp_dir):
    expected_tables = {
        name: read_table_tuples(data_dir, name) + get_expected_rows(data_dir, name)
        for name in ("job_export", "timecards")
    }
    expected_dir = copy_with_table_overrides(data_dir, tmp_dir, **expected_tables)
    assert_matches_sql(scorecard_df, REVIEWER_SCORECARD_SQL, expected_dir)
    expected_jobs = (
        read_table_tuples(data_dir, "loaded_jobs")
        + run_sql(LOAD_NEW_JOBS_SQL, expected_dir)[1]
    )
    for name, rows in (
        expected_tables
        | {"loaded_jobs": expected_jobs, "reviewer_scorecard": scorecard_df}
    ).items():
        assert_same_rows(warehouse.table(name), rows)
    assert_rejections_are_logged(warehouse, data_dir, *expected_tables)
    assert warehouse.table("run_summaries").count() == 1


def test_nightly_run(spark, data_dir, warehouse, tmp_path):
    assert_nightly_run_complete(
        nightly_run(spark, data_dir, warehouse=warehouse),
        warehouse,
        data_dir,
        tmp_path / "after",
    )


def test_nightly_run_resumes_after_interruption_at_each_stage(
    spark, awkward_dir, warehouse, tmp_path
):
    warehouse.with_copies(awkward_dir, *COLUMNS.keys() - {"load_audit", "load_errors"})
    for _ in range(6):
        with stopped_at_publish(warehouse, 2):
            nightly_run(spark, awkward_dir, warehouse=warehouse)
    scorecard_df = nightly_run(spark, awkward_dir, warehouse=warehouse)
    version = warehouse.snapshot().version
    nightly_run(spark, awkward_dir, warehouse=warehouse)
    assert warehouse.snapshot().version == version
    assert_nightly_run_complete(
        scorecard_df, warehouse, awkward_dir, tmp_path / "after"
    )


def test_streaming_import_loads_landed_files(spark, data_dir, warehouse):
    outcomes, tables = get_import_model(data_dir).run(
        lambda entry: entry.problem != "missing" and not runs_hooks(entry)
    )
    assert_same_rows(
        stream_file_import(spark, data_dir, warehouse=warehouse),
        [
            (
                e.import_id,
                e.target_table,
                status(failed_stage),
                0 if failed_stage else e.n_records,
            )
            for e, failed_stage, _ in outcomes
        ],
    )
    for name, rows in tables.items():
        assert_same_rows(warehouse.table(name), rows)


@pytest.mark.parametrize(
    "step, keep",
    [
        (steps.csv_records, lambda entry: entry.reader == "csv"),
        (steps.workbook_records, lambda entry: entry.reader == "workbook"),
        (steps.remote_records, lambda entry: entry.is_remote),
        (
            steps.converted_records,
            lambda entry: entry.reader == "workbook" and not entry.problem,
        ),
    ],
)
def test_read_steps_return_raw_records(spark, sample_dir, step, keep):
    entries = list(filter(keep, get_import_model(sample_dir).entries))
    expected = [
        (e.import_id, None, n, *record)
        for e in entries
        for n, record in enumerate(e.records, 1)
    ]
    expected += [
        (entry.import_id, entry.problem, None) for entry in entries if entry.problem
    ]
    rows = step(spark, sample_dir).collect()
    assert_same_rows(
        [
            (row.import_id, row.problem, row.record_no, *(row.cells or []))
            for row in rows
        ],
        expected,
    )


def test_file_validation_steps(spark, awkward_dir):
    entries = get_import_model(awkward_dir).entries
    record_counts = [
        (entry.import_id, entry.source_path, entry.n_records) for entry in entries
    ]
    assert_same_rows(steps.file_record_counts(spark, awkward_dir), record_counts)
    status_counts = Counter((entry.reader, entry.verdict) for entry in entries)
    by_reader_df = steps.validation_results_by_reader(spark, awkward_dir).drop(
        "n_records"
    )
    assert_same_rows(by_reader_df, [(*key, n) for key, n in status_counts.items()])
    rate_cards = [
        (e.import_id, *values)
        for e in entries
        if e.target_table == "rate_cards"
        for values in e.fitting
    ]
    assert_same_rows(steps.typed_records(spark, awkward_dir), rate_cards)
    rejected = [
        (entry.import_id,)
        for entry in entries
        if entry.verdict not in ("ready", "empty")
    ]
    assert_same_rows(
        steps.expected_errors(spark, awkward_dir).select("import_id"), rejected
    )
    existing_errors = [(None,)] * len(read_table_tuples(awkward_dir, "load_errors"))
    assert_same_rows(
        steps.errors_to_date(spark, awkward_dir).select("import_id"),
        existing_errors + rejected,
    )


def test_file_load_steps(spark, awkward_dir):
    model = get_import_model(awkward_dir)
    expected_export = read_table_tuples(awkward_dir, "job_export") + get_expected_rows(
        awkward_dir, "job_export"
    )
    assert_same_rows(steps.table_after_append(spark, awkward_dir), expected_export)
    outcomes, tables = model.run()
    assert_same_rows(
        steps.row_counts_after_import(spark, awkward_dir), count_table_rows(tables)
    )
    stage_counts = Counter(
        [
            "run_start",
            "run_end",
            *(stage for _, _, events in outcomes for stage in events),
        ]
    )
    assert_same_rows(
        steps.load_funnel(spark, awkward_dir).drop("n_rows"), stage_counts.items()
    )
    _, refreshed_tables = model.run(lambda entry: entry.sql_before)
    assert_same_rows(
        steps.row_counts_after_refreshes(spark, awkward_dir),
        count_table_rows(refreshed_tables),
    )
    assert_same_rows(
        steps.totals_after_hooks(spark, awkward_dir),
        model.run(lambda e: e.sql_after)[1]["load_totals"],
    )
