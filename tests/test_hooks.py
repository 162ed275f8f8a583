"""Tests for SQL hooks and for interrupted, resumed and repeated imports."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from unittest import mock

import pytest

from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.hooks import HookError, HookRunner
from fieldbook.plans.imports.importer import create_import_run, manifest_import
from fieldbook.plans.imports.table_loads import rate_card_refresh
from tests.awkward_files import ImportFixtureBuilder
from tests.import_model import get_import_model
from tests.support import assert_same_rows, stopped_at_publish, write_tables


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("stock", spark.range(1, 3))
        txn.append("Tally", spark.range(9, 10))
    return warehouse


def collect_table_ids(warehouse):
    return [
        sorted(row.id for row in warehouse.table(name).collect())
        for name in ("stock", "Tally")
    ]


@pytest.mark.parametrize(
    "sql, expected",
    [
        (" \t\n", [[1, 2], [9]]),
        ("truncate table `STOCK`;", [[], [9]]),
        ("INSERT INTO tally SELECT sum(id) FROM stock", [[1, 2], [3, 9]]),
        ("INSERT INTO TABLE stock(id) SELECT id + 2 FROM stock", [[1, 2, 3, 4], [9]]),
        ("INSERT OVERWRITE stock SELECT * FROM tally", [[9], [9]]),
        ("/* nightly */ INSERT INTO stock VALUES (5)", [[1, 2, 5], [9]]),
        (
            "BEGIN INSERT INTO tally SELECT * FROM stock; TRUNCATE TABLE stock; END",
            [[], [1, 2, 9]],
        ),
        ("INSERT OVERWRITE stock SELECT stock.id FROM stock WHERE id > 1", [[2], [9]]),
        (
            "WITH low AS (SELECT * FROM stock WHERE id < 2) INSERT OVERWRITE TABLE stock SELECT * FROM low",
            [[1], [9]],
        ),
        (
            "INSERT INTO tally SELECT length('insert into stock') -- truncate table stock",
            [[1, 2], [9, 17]],
        ),
        ("SELECT assert_true(count(*) = 2) FROM stock", [[1, 2], [9]]),
    ],
)
def test_hook_executes_sql(stocked, sql, expected):
    with stocked.change() as txn:
        HookRunner(stocked).run(sql, txn)
    assert collect_table_ids(stocked) == expected


@pytest.mark.parametrize(
    "sql",
    [
        "TRUNCATE TABLE nowhere",
        "this is not SQL",
        "CALL nobody()",
        "DROP TABLE stock",
        "ALTER TABLE stock ADD COLUMN note string",
        "INSERT OVERWRITE tally SELECT if(id = 1, id, raise_error('no')) FROM stock",
        "INSERT OVERWRITE stock SELECT 2 div (id - 2) FROM stock",
        "BEGIN TRUNCATE TABLE stock; TRUNCATE TABLE nowhere; END",
        "SELECT assert_true(count(*) = 0) FROM stock",
    ],
)
def test_failed_hook_rolls_back_and_cleans_up(spark, stocked, sql):
    with pytest.raises(HookError), stocked.change() as txn:
        HookRunner(stocked).run(sql, txn)
    assert collect_table_ids(stocked) == [[1, 2], [9]]
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT count(*) FROM stock",
        "-- nightly\nINSERT INTO stock SELECT max(id) FROM stock",
        "BEGIN TRUNCATE TABLE tally; INSERT INTO tally SELECT * FROM stock; END",
    ],
)
def test_hook_does_not_rewrite_unmodified_rows(stocked, sql):
    [original_dir] = stocked.snapshot().folders("stock")
    with stocked.change() as txn:
        HookRunner(stocked).run(sql, txn)
    assert original_dir in stocked.snapshot().folders("stock")


def test_import_resumes_after_cancellation_in_hook(spark, tmp_path, warehouse):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW workload AS SELECT * FROM range(1000000000000)"
    )
    hook = "INSERT INTO load_totals SELECT 'feed', max(hash(id) % 1) FROM workload"
    data_dir = write_tables(
        tmp_path / "tables",
        **ImportFixtureBuilder()
        .send("a.csv", "h\n1,,,", "timecards", after=hook)
        .tables(),
    )
    original_execute = HookRunner._execute

    def execute_and_cancel(runner, sql):
        with ThreadPoolExecutor() as pool:
            future = pool.submit(original_execute, runner, sql)
            while not wait([future], timeout=0.3).done:
                spark.sparkContext.cancelAllJobs()
            future.result()

    with mock.patch.object(HookRunner, "_execute", execute_and_cancel), pytest.raises(
        Exception, match="cancelled"
    ):
        manifest_import(spark, data_dir, warehouse=warehouse)
    assert_same_rows(
        warehouse.table("load_audit").select("stage"), [("run_start",), ("begin",)]
    )
    spark.range(1).createOrReplaceTempView("workload")
    assert (
        manifest_import(spark, data_dir, warehouse=warehouse).first().status == "loaded"
    )
    assert_same_rows(warehouse.table("load_totals"), [("feed", 0)])
    logged_at = dict(
        warehouse.table("load_audit").select("stage", "logged_at").collect()
    )
    assert (
        logged_at["begin"]
        < logged_at["load"]
        < logged_at["imported"]
        <= logged_at["post_sql"]
        < logged_at["committed"]
    )


def test_same_day_rerun_loads_new_manifest_entries(spark, tmp_path, warehouse):
    def run_import(builder, dir_name):
        return manifest_import(
            spark,
            write_tables(tmp_path / dir_name, **builder.tables()),
            warehouse=warehouse,
        )

    builder = ImportFixtureBuilder().send("a.csv", "h\n1,,,", "timecards")
    run_import(builder, "morning")
    assert (
        run_import(builder.send("b.csv", "h\n2,,,", "timecards"), "evening").count()
        == 2
    )
    assert_same_rows(warehouse.table("timecards").select("job_id"), [(1,), (2,)])
    assert_same_rows(warehouse.table("run_summaries").select("rows_imported"), [(2,)])
    with pytest.raises(Exception, match="has used import_id 1 for another file"):
        run_import(
            ImportFixtureBuilder().send("c.csv", "h\n3,,,", "timecards"), "renumbered"
        )


def test_table_created_by_hook_persists(stocked):
    runner = HookRunner(stocked)
    with stocked.change() as txn:
        runner.run("CREATE TABLE backup AS SELECT * FROM stock", txn)
        runner.run("INSERT INTO tally SELECT * FROM backup", txn)
        runner.run("TRUNCATE TABLE backup", txn)
        runner.run("INSERT INTO tally SELECT count(*) FROM backup", txn)
    assert collect_table_ids(stocked) == [[1, 2], [0, 1, 2, 9]]


def test_hook_resolves_session_functions_and_ignores_shadowing_views(spark, stocked):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION doubled(x bigint) RETURNS bigint RETURN 2 * x"
    )
    for name in ("stock", "tally"):
        spark.range(50).createOrReplaceTempView(name)
    with stocked.change() as txn:
        HookRunner(stocked).run("INSERT INTO tally SELECT doubled(id) FROM stock", txn)
    assert collect_table_ids(stocked) == [[1, 2], [2, 4, 9]]
    assert spark.table("stock").count() == spark.table("tally").count() == 50


def test_hook_can_call_load_new_jobs(spark, tmp_path, warehouse):
    export_csv = "header\n5,1,10,1" + "," * 19
    hooks = {"before": "TRUNCATE TABLE job_export", "after": "CALL load_new_jobs()"}
    builder = ImportFixtureBuilder().send("jobs.csv", export_csv, "job_export", **hooks)
    data_dir = write_tables(
        tmp_path / "tables",
        job_export=[(4,)],
        rate_cards=[(7, 1, 10, 1)],
        **builder.tables(),
    )
    warehouse.with_copies(
        data_dir, "job_export", "rate_cards", "match_overrides", "loaded_jobs"
    )
    assert (
        manifest_import(spark, data_dir, warehouse=warehouse).first().status == "loaded"
    )
    assert_same_rows(
        warehouse.table("loaded_jobs").select("job_id", "card_id"), [(5, 7)]
    )


@pytest.mark.parametrize("number, published", [(1, True), (2, False)])
def test_import_interrupted_at_each_commit_matches_uninterrupted_run(
    spark, tmp_path, warehouse, number, published
):
    count_sql = "INSERT INTO load_totals SELECT 'staff', count(*) FROM managers"
    builder = (
        ImportFixtureBuilder()
        .send("staff.csv", "h\n1,a,b,1\n1,a,b,1", "managers")
        .send("time.csv", "h\n1,2,,", "timecards")
    )
    builder.send("staff.csv", None, "managers", after=count_sql).send(
        "bad.csv", "h\nx", "managers"
    )
    builder.send(
        "staff.csv", None, "managers", before="TRUNCATE TABLE managers", after="broken"
    )
    data_dir = write_tables(
        tmp_path / "tables", **builder.send("staff.csv", None, "managers").tables()
    )
    inbox = Inbox.open(spark, data_dir)
    uninterrupted = create_import_run(spark).run(inbox)
    for _ in range(4):
        with stopped_at_publish(warehouse, number, published):
            create_import_run(spark, warehouse=warehouse).run(inbox)
    assert_same_rows(
        create_import_run(spark, warehouse=warehouse).run(inbox).outcomes(),
        uninterrupted.outcomes(),
    )
    for name, rows in get_import_model(data_dir).run()[1].items():
        assert_same_rows(warehouse.table(name), rows)
    for name in ("load_audit", "load_errors", "run_summaries"):
        assert (
            warehouse.table(name).count() == uninterrupted.warehouse.table(name).count()
        )
    stages = [
        event.stage for event in warehouse.table("load_audit").orderBy("seq").collect()
    ]
    assert (stages[0], stages[-1]) == ("run_start", "run_end")


def test_target_supports_arbitrary_column_names_and_additional_types(
    spark, tmp_path, warehouse
):
    columns = {
        "cells": "boolean",
        "position": "date",
        "import_id": "decimal(5)",
        "run_id": "double",
        "a.`b": "tinyint",
    }
    builder = ImportFixtureBuilder().send(
        "a.csv", "h\ntrue,2000-02-29,12,1.5,-128", "odd", before="TRUNCATE TABLE odd"
    )
    builder.send("a.csv", None, "odd").send("b.csv", "h\ntrue,2000-02-29,1.5,,", "odd")
    target_columns = [
        ("odd", ordinal, *column, None, True)
        for ordinal, column in enumerate(columns.items(), 1)
    ]
    data_dir = write_tables(
        tmp_path / "tables", **builder.tables() | {"target_columns": target_columns}
    )
    manifest_import(spark, data_dir, warehouse=warehouse)
    assert warehouse.table("odd").columns == list(columns)
    assert_same_rows(
        warehouse.table("odd"), [(True, date(2000, 2, 29), 12, 1.5, -128)] * 2
    )
    [error] = warehouse.table("load_errors").collect()
    assert error.message == "import_id: not a value of the column's type"
    assert error.raw_record == '["true","2000-02-29","1.5","",""]'


def test_retry_loads_only_failed_entries(spark, tmp_path, warehouse):
    def run_attempt(attempt, second_file_content):
        builder = (
            ImportFixtureBuilder()
            .send("a.csv", "h\n1,,,", "timecards")
            .send("b.csv", second_file_content, "timecards")
        )
        data_dir = write_tables(tmp_path / f"tables {attempt}", **builder.tables())
        return manifest_import(
            spark, data_dir, warehouse=warehouse, attempt=attempt
        ).select("import_id", "status")

    assert_same_rows(run_attempt(1, "h\nx,,,"), [(1, "loaded"), (2, "failed")])
    assert_same_rows(run_attempt(2, "h\n2,,,"), [(2, "loaded")])
    assert_same_rows(run_attempt(3, "h\n2,,,"), [])
    assert_same_rows(warehouse.table("timecards").select("job_id"), [(1,), (2,)])


@pytest.mark.parametrize(
    "content, n_cards", [("header\nnot a card", 1), ("header only", 0)]
)
def test_rate_cards_are_overwritten_only_by_valid_file(
    spark, tmp_path, content, n_cards
):
    data_dir = write_tables(
        tmp_path,
        rate_cards=[(1,)],
        **ImportFixtureBuilder().send("cards.csv", content, "rate_cards").tables(),
    )
    assert rate_card_refresh(spark, data_dir).count() == n_cards
