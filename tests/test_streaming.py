"""Tests that streaming jobs produce the same tables regardless of restarts and input order."""

import random
import re

import pyarrow.parquet as pq
import pytest

from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.importer import ImportRun
from fieldbook.settings import AS_OF
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.tables import read_tables
from fieldbook.streaming import imports, jobs, live_tables, scorecard, sql
from fieldbook.streaming.inputs import replay, read_table_stream
from tests.awkward_files import ImportFixtureBuilder
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    stopped_at_publish,
    read_table_rows,
    write_tables,
)

# Maps each job to its streaming tables, its static tables and the SQL for its expected output.
STREAM_CASES = {
    jobs.price_new_jobs: (
        ["job_export"],
        ["loaded_jobs", "rate_cards", "match_overrides"],
        sql.STREAM_JOB_LOAD_SQL,
    ),
    jobs.track_job_states: (["export_archive"], [], sql.STREAM_JOB_STATE_SQL),
    scorecard.total_daily_minutes: (
        ["timecards"],
        ["managers"],
        sql.STREAM_REVIEWER_MINUTES_SQL,
    ),
    scorecard.total_credits: (
        ["timecards"],
        ["managers", "job_export", "rate_cards"],
        sql.STREAM_REVIEWER_CREDITS_SQL,
    ),
    scorecard.count_quality_errors: (
        ["job_export"],
        ["managers"],
        sql.STREAM_QUALITY_ERRORS_SQL,
    ),
    scorecard.track_work_sessions: (["timecards"], [], sql.STREAM_WORK_SESSIONS_SQL),
    imports.track_loads: (
        ["load_audit", "load_errors"],
        [],
        sql.STREAM_IMPORT_MONITOR_SQL,
    ),
}


@pytest.mark.parametrize("build", STREAM_CASES)
def test_stream_recovers_from_interruption_before_and_after_publish(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, build
):
    streaming_tables, static_tables, expected_sql = STREAM_CASES[build]
    monkeypatch.setattr(live_tables, "COMPACT_AFTER", 2)

    def write_batch_and_resume(batch_index):
        for name in streaming_tables:
            rows = read_table_rows(awkward_dir, name)
            random.Random(0).shuffle(rows)
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows[batch_index::3]),
                tmp_path / name / f"{batch_index}.parquet",
            )
        inputs = [
            read_table_stream(spark, str(tmp_path / name), name)
            for name in streaming_tables
        ]
        inputs += read_tables(spark, awkward_dir, *static_tables)
        return (
            build(*inputs, AS_OF) if build is jobs.price_new_jobs else build(*inputs)
        ).catch_up(warehouse)

    with stopped_at_publish(warehouse, 1, published=False):
        write_batch_and_resume(0)
    with stopped_at_publish(warehouse, 2, published=True):
        write_batch_and_resume(1)
    result_df = write_batch_and_resume(2)
    report_df = (
        scorecard.build_credits_report(result_df)
        if build is scorecard.total_credits
        else result_df
    )
    assert_matches_sql(report_df, expected_sql, awkward_dir)
    if build is jobs.price_new_jobs:
        quarantined_df = warehouse.table("export_rows_without_id")
        assert_matches_sql(
            quarantined_df, "FROM job_export WHERE job_id IS NULL", awkward_dir
        )


def test_replay_runs_in_multiple_batches_and_is_resumable(
    spark, awkward_dir, warehouse
):
    with stopped_at_publish(warehouse, 3):
        jobs.stream_job_state(spark, awkward_dir, warehouse)
    assert warehouse.mark("batches in job_states") == 1
    assert_matches_sql(
        jobs.stream_job_state(spark, awkward_dir, warehouse),
        sql.STREAM_JOB_STATE_SQL,
        awkward_dir,
    )
    assert warehouse.mark("batches in job_states") == 3


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, warehouse):
    (tmp_path / "feed").mkdir()
    stream_df = read_table_stream(spark, str(tmp_path / "feed"), "timecards")
    sessions_df = scorecard.track_work_sessions(stream_df).catch_up(warehouse)
    assert sessions_df.isEmpty() and "session_end" in sessions_df.columns


def test_arriving_files_are_loaded_exactly_once(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(live_tables, "COMPACT_AFTER", 2)
    builder = (
        ImportFixtureBuilder()
        .send("a.csv", "h\n1,1,,\n1,1,,", "timecards")
        .send("bad.csv", "h\n1,1,,\nx", "timecards")
    )
    builder.send("b.csv", "h\n2,2,,", "timecards", remote=True)
    builder.send("a.csv", None, "timecards").send("c.csv", "", "timecards")
    data_dir = write_tables(tmp_path / "tables", **builder.tables())
    local_dir = tmp_path / "local"
    remote_dir = tmp_path / "remote"

    def write_files_and_resume(folder, *paths):
        for path in paths:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_bytes(builder.files[path])
        return imports.stream_file_import(
            spark,
            data_dir,
            folders=SourceFolders(local_dir, remote_dir),
            warehouse=warehouse,
        )

    with stopped_at_publish(warehouse, 3, published=True):
        write_files_and_resume(local_dir, "a.csv", "bad.csv")
    # Publish order: log compaction (the replayed batch's only remaining step), the new file's begin event, then its load.
    with stopped_at_publish(warehouse, 3, published=False):
        write_files_and_resume(remote_dir, "far/b.csv")
    assert warehouse.table("timecards").count() == 4
    assert write_files_and_resume(local_dir).count() == 4
    outcomes_df = write_files_and_resume(local_dir, "c.csv").drop("target_table")
    expected = [
        (1, "loaded", 2),
        (2, "failed", 0),
        (3, "loaded", 1),
        (4, "loaded", 2),
        (5, "loaded", 0),
    ]
    assert_same_rows(outcomes_df, expected)
    assert_same_rows(warehouse.table("timecards").select("job_id"), [(1,)] * 4 + [(2,)])
    assert_same_rows(
        warehouse.table("load_errors").select("file_name", "row_index"),
        [("bad.csv", 2)],
    )
    assert (
        warehouse.table("load_audit").where("stage IN ('committed', 'failed')").count()
        == 5
    )


def test_hidden_file_is_loaded_when_no_other_files_arrive(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(imports, "BATCHES_PER_SWEEP", 1)
    builder = (
        ImportFixtureBuilder()
        .send("_b.csv", None, "timecards")
        .send(".c.csv", None, "timecards")
    )
    data_dir = write_tables(tmp_path / "tables", **builder.tables())
    folders = SourceFolders(tmp_path / "local")
    folders.local.make()
    (tmp_path / "local/_b.csv").write_text("h\n1,1,,")
    outcomes_df = imports.stream_file_import(
        spark, data_dir, folders=folders, warehouse=warehouse
    )
    assert_same_rows(outcomes_df, [(1, "timecards", "loaded", 1)])

    (tmp_path / "local/.c.csv").write_text("h\n2,2,,")
    run = ImportRun(warehouse, imports.LANDING_RUN, AS_OF)
    query = imports.watch_folders(
        run, Inbox.open(spark, data_dir, folders), every="1 hour"
    )
    try:
        while not query.lastProgress and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
    assert warehouse.table("timecards").count() == 2


def test_small_timecard_batch_reads_only_matching_job_partition(
    spark, tmp_path, warehouse, plans
):
    job_export = [(job_id, 1, 1, 1) for job_id in range(1000)]
    rate_cards = [(1, 1, 1, 1)]
    data_dir = write_tables(
        tmp_path / "tables",
        job_export=job_export,
        rate_cards=rate_cards,
        managers=[(2, "B", "B", 1)],
    )
    (tmp_path / "feed").mkdir()

    def write_batch_and_resume(file_name, timecards):
        pq.write_table(
            make_arrow_table("timecards", timecards), tmp_path / "feed" / file_name
        )
        static_dfs = read_tables(
            spark, data_dir, "managers", "job_export", "rate_cards"
        )
        job = scorecard.total_credits(
            read_table_stream(spark, str(tmp_path / "feed"), "timecards"),
            *static_dfs,
            250,
        )
        return scorecard.build_credits_report(job.catch_up(warehouse))

    write_batch_and_resume(
        "history.parquet",
        [(job_id, 1, None, at("2000-01-01")) for job_id in range(1000)],
    )
    plans.clear()
    totals_df = write_batch_and_resume(
        "news.parquet", [(500, 2, None, at("2000-01-02"))]
    )
    assert set(re.findall(r"part_no=(\d+)", "".join(plans))) == {"3"}
    assert len(warehouse.snapshot().folders("job_worth")) == 7
    assert_same_rows(totals_df, [(2, 1, 0, None)])


def test_timecard_state_uses_rocksdb_state_store(spark, awkward_dir, warehouse):
    [managers_df] = read_tables(spark, awkward_dir, "managers")
    query = scorecard.total_daily_minutes(
        replay(warehouse, awkward_dir, "timecards", 1), managers_df
    ).start(warehouse)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_compaction_skips_compacted_folders_until_enough_accumulate(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(live_tables, "COMPACT_AFTER", 2)
    table = live_tables.make_append_only_table("numbers")
    folder_counts = []
    with warehouse.change() as txn:
        for number in range(9):
            table.add(txn, spark.range(number, number + 1))
            folder_counts.append(len(txn.folders("numbers")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert_same_rows(table.read(warehouse), spark.range(9))
