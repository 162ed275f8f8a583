"""Tests for import recovery: diagnosing failures, retrying and backing out loads."""

from datetime import date

from fieldbook.plans.imports import rehearsals
from fieldbook.plans.imports.backout import import_backout
from fieldbook.plans.imports.importer import manifest_import
from fieldbook.plans.monitoring.runs import restart_worklist
from tests.awkward_files import ImportFixtureBuilder
from tests.import_model import get_import_model, runs_hooks
from tests.support import (
    assert_same_rows,
    at,
    stopped_at_publish,
    read_table_rows,
    copy_with_table_overrides,
    write_tables,
)


def test_restart_worklist_lists_files_of_interrupted_import(spark, tmp_path, warehouse):
    builder = (
        ImportFixtureBuilder()
        .send("a.csv", "h\n1,,,", "timecards")
        .send("b.csv", "h\nx", "timecards")
    )
    builder.send("c.csv", "h\n2,,,", "timecards", after="SELECT * FROM timecards")
    with stopped_at_publish(warehouse, 4):
        manifest_import(
            spark,
            write_tables(tmp_path / "tables", **builder.tables()),
            warehouse=warehouse,
        )
    expected = [
        ("a.csv", "committed", "copied"),
        ("b.csv", "failed", "failed"),
        ("c.csv", "begin", "unfinished"),
    ]
    assert_same_rows(
        restart_worklist(spark, warehouse.root).select(
            "file_name", "last_stage", "state"
        ),
        expected,
    )


def test_postmortem_matches_reference_model_events(spark, awkward_dir):
    *finished, (last_entry, _, _) = get_import_model(awkward_dir).run()[0]
    expected = [
        (
            e.import_id,
            e.file_name,
            len(stages),
            stages[-1],
            stages[-2],
            e.n_records if "imported" in stages else None,
            failed_stage,
        )
        for e, failed_stage, stages in finished
    ]
    expected.append(
        (
            last_entry.import_id,
            last_entry.file_name,
            1,
            "unfinished",
            "begin",
            None,
            None,
        )
    )
    assert_same_rows(rehearsals.import_postmortem(spark, awkward_dir), expected)


def test_retry_loads_corrected_files_and_skips_successful_loads(
    spark, tmp_path, warehouse
):
    builder = (
        ImportFixtureBuilder()
        .send("sound.csv", "h\n1,,,", "timecards")
        .send("bad.csv", "h\nx", "timecards")
    )
    builder.send("late.csv", None, "timecards").send("sound.csv", None, "nowhere")
    # The last file deliberately contains an invalid UTF-8 byte.
    corrected = {
        "sound.csv": b"h\n9,,,",
        "bad.csv": b"h\n2,,,\n3,,,",
        "late.csv": b"\xff\n4,,,",
    }
    corrected = [
        (path, at("1999-01-01"), content) for path, content in corrected.items()
    ]
    data_dir = write_tables(
        tmp_path / "tables", corrected_files=corrected, **builder.tables()
    )
    assert sorted(rehearsals.import_retry(spark, data_dir, warehouse).collect()) == [
        (1, "timecards", None, 1, "loaded", None, 1, 3),
        (2, "timecards", "load", 2, "loaded", None, 2, 3),
        (3, "timecards", "fetch", 2, "failed", "load", 0, 3),
        (4, "nowhere", "load", 2, "failed", "load", 0, None),
    ]
    assert_same_rows(warehouse.table("timecards").select("job_id"), [(1,), (2,), (3,)])
    assert warehouse.table("load_errors").count() == 3 + 2


def test_retry_matches_reference_model(spark, sample_dir, tmp_path):
    files = {
        row["path"]: row
        for name in ("landing_files", "corrected_files")
        for row in read_table_rows(sample_dir, name)
    }
    model = get_import_model(sample_dir)
    corrected_model = get_import_model(
        copy_with_table_overrides(sample_dir, tmp_path, landing_files=files.values())
    )
    with model.empty_targets() as database:
        first_failed_stages = [entry.load(database)[0] for entry in model.entries]
        final_attempts = [
            (
                (retry_entry, 2, retry_entry.load(database)[0])
                if failed_stage
                else (entry, 1, None)
            )
            for entry, retry_entry, failed_stage in zip(
                model.entries, corrected_model.entries, first_failed_stages
            )
        ]
        row_counts = {
            name: len(database.table(name).fetchall()) for name in model.targets
        }
    expected = [
        (
            e.import_id,
            first_failed_stage,
            attempt,
            failed_stage,
            0 if failed_stage else e.n_records,
            row_counts.get(e.target_table),
        )
        for first_failed_stage, (e, attempt, failed_stage) in zip(
            first_failed_stages, final_attempts
        )
    ]
    assert_same_rows(
        rehearsals.import_retry(spark, sample_dir).drop("target_table", "status"),
        expected,
    )


def test_backout_removes_only_rows_from_duplicate_loads(spark, tmp_path, warehouse):
    duplicate_rows_csv = "h\n1,,,\n1,,,"
    managers_csv = "h\n1,a,b,1"
    builder = (
        ImportFixtureBuilder()
        .send("a.csv", duplicate_rows_csv, "timecards")
        .send("resent.csv", duplicate_rows_csv, "timecards")
    )
    builder.send("alike.csv", f"{duplicate_rows_csv}\n", "timecards").send(
        "a.csv", None, "timecards", after="SELECT 1"
    )
    builder.send("staff.csv", managers_csv, "managers").send(
        "staff.csv", None, "managers"
    )
    builder.send("none.csv", "", "managers", before="TRUNCATE TABLE managers")
    data_dir = write_tables(tmp_path / "tables", **builder.tables())
    assert sorted(
        import_backout(spark, data_dir, warehouse=warehouse)
        .drop("target_table")
        .collect()
    ) == [
        (1, 2, None, 0, 8, 6),
        (2, 2, 1, 2, 8, 6),
        (3, 2, None, 0, 8, 6),
        (4, 2, None, 0, 8, 6),
        (5, 1, None, 0, 0, 0),
        (6, 1, 5, 0, 0, 0),
        (7, 0, None, 0, 0, 0),
    ]
    version = warehouse.snapshot().version
    import_backout(spark, data_dir, warehouse=warehouse)
    assert warehouse.snapshot().version == version


def test_backout_matches_import_without_duplicate_loads(spark, sample_dir, warehouse):
    model = get_import_model(sample_dir)
    first_entry_by_key = {}

    def is_not_duplicate(entry):
        dedup_key = entry.target_table, model.files.get(entry.source_path)
        return (
            runs_hooks(entry)
            or first_entry_by_key.setdefault(dedup_key, entry) is entry
        )

    assert (
        not import_backout(spark, sample_dir, warehouse=warehouse)
        .where("rows_removed > 0")
        .isEmpty()
    )
    for name, rows in model.run(is_not_duplicate)[1].items():
        assert_same_rows(warehouse.table(name), rows)


def test_window_reload_requires_both_hooks_to_succeed(spark, tmp_path):
    existing_rows = [
        (1, 1, at("2000-11-02 23:59"), at("2000-11-03 00:04")),
        *[(2, 1, at("2000-11-03"))] * 2,
        (3, 1, None),
    ]
    builder = ImportFixtureBuilder().send(
        "a.csv", "h\n4,1,2000-11-04 10:00:00,2000-11-04 10:07:00", "timecards"
    )
    data_dir = write_tables(
        tmp_path,
        timecards=existing_rows,
        **builder.send("bad.csv", "h\nx", "timecards").tables(),
    )
    assert set(rehearsals.timecard_window_reload(spark, data_dir).collect()) == {
        (date(2000, 11, 2), 1, 1, 1, 5),
        (date(2000, 11, 3), 2, 2, 0, None),
        (date(2000, 11, 4), 0, 0, 1, 7),
        (None, 1, 1, 1, None),
    }
