"""Tests that jobs run sequentially on a shared warehouse see the writes of earlier jobs."""

from decimal import Decimal

from fieldbook.plans.imports import table_loads
from fieldbook.plans.imports.delivery import Inbox
from fieldbook.plans.imports.importer import create_import_run
from fieldbook.plans.monitoring.runs import run_summary
from fieldbook.plans.rollout import price_list_rollout
from fieldbook.plans.scorecard.credits import SCORECARD_TABLES
from fieldbook.plans.scorecard.live import (
    LIVE_VIEW,
    live_scorecard,
    publish_live_scorecard,
    set_clock,
)
from fieldbook.plans.scorecard.scorecard import reviewer_scorecard
from fieldbook.plans.scorecard.sql import REVIEWER_SCORECARD_SQL
from fieldbook.settings import AS_OF
from fieldbook.sources.warehouse import Warehouse
from tests.awkward_files import ImportFixtureBuilder
from tests.support import assert_matches_sql, assert_same_rows, at, write_tables


def test_new_rate_cards_exports_timecards_and_logs_are_visible_downstream(
    spark, tmp_path, warehouse
):
    # Two new rate cards share an id, so the override matches both. The one with the lower keys is used, including its fees.
    rate_cards_csv = (
        "h\n7,1,10,1,,,,99.00,,,\n8,2,21,1,1.00,,,1.00,,,\n8,2,20,1,5.00,,,6.00,,,"
    )
    builder = (
        ImportFixtureBuilder()
        .send("cards.csv", rate_cards_csv, "rate_cards")
        .send("jobs.csv", "h\n4,2,29,1" + "," * 19, "job_export")
    )
    builder.send(
        "time.csv", "h\n3,1,2000-11-14 10:00:00,2000-11-14 10:30:00", "timecards"
    )
    data_dir = write_tables(
        tmp_path / "tables",
        rate_cards=[(7, 1, 10, 1, None, None, None, Decimal(10))],
        match_overrides=[("client", 2, None, None, 8)],
        loaded_jobs=[
            {"job_id": 1, "card_id": 7, "client_fee": Decimal(10)},
            (2, None, 1, 10, 1),
        ],
        job_export=[(3, 1, 10, 1)],
        managers=[(1, "A", "A", 1)],
        **builder.tables(),
    )
    jobs_df = price_list_rollout(spark, data_dir, warehouse=warehouse).select(
        "job_id", "client_fee", "change"
    )
    assert_same_rows(
        jobs_df,
        [
            (1, 10, "unchanged"),
            (2, 99, "repriced"),
            (3, 99, "appended"),
            (4, 6, "appended"),
        ],
    )

    warehouse.with_copies(data_dir, *SCORECARD_TABLES)
    assert reviewer_scorecard(spark, warehouse.root).first().minutes_wtd is None
    create_import_run(spark, warehouse=warehouse).run(
        Inbox.open(spark, data_dir).for_targets("timecards")
    )
    assert reviewer_scorecard(spark, warehouse.root).first().minutes_wtd == 30
    assert_same_rows(
        run_summary(spark, warehouse.root).select("run_id", "rows_imported"),
        [("import-2000-11-15", 1)],
    )


def test_live_view_reflects_table_and_as_of_changes(spark, tmp_path, warehouse):
    builder = ImportFixtureBuilder().send(
        "time.csv", "h\n3,1,2000-11-14 10:00:00,2000-11-14 10:30:00", "timecards"
    )
    data_dir = write_tables(
        tmp_path / "tables", managers=[(1, "A", "A", 1)], **builder.tables()
    )
    publish_live_scorecard(warehouse.with_copies(data_dir, *SCORECARD_TABLES))

    def query_minutes():
        return spark.sql(f"SELECT minutes_wtd, minutes_lw FROM {LIVE_VIEW}").first()

    assert query_minutes() == (None, None)
    table_loads.timecard_file_load(
        spark, data_dir, warehouse=Warehouse(spark, warehouse.root)
    )
    assert query_minutes() == (0, 0)
    set_clock(spark, AS_OF)
    assert query_minutes() == (30, 0)
    spark.sql("SET VARIABLE scorecard_clock = TIMESTAMP_NTZ '2000-11-20 09:00:00'")
    assert query_minutes() == (0, 30)


def test_live_view_matches_scorecard_at_both_as_of_times(spark, data_dir, warehouse):
    snapshots_df = live_scorecard(spark, data_dir, warehouse=warehouse)
    first_df, second_df = (
        snapshots_df.where(f"day(as_of) = {day}").drop("as_of") for day in (15, 20)
    )
    assert_matches_sql(first_df, REVIEWER_SCORECARD_SQL, data_dir)
    assert_same_rows(
        second_df, reviewer_scorecard(spark, warehouse.root, at("2000-11-20 09:00"))
    )
