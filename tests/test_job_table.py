"""Test the job load against hand-computed results and verify the job table after each write operation."""

import re
from datetime import timedelta
from decimal import Decimal

import pytest

from fieldbook.plans.jobs import maintenance
from fieldbook.plans.jobs.archive import export_change_feed, job_load_backfill
from fieldbook.plans.jobs.load import job_load_exactly_once, load_new_jobs
from fieldbook.plans.jobs.sql import JOB_LOAD_BACKFILL_SQL
from fieldbook.sources.schemas import FEE_SOURCES, JOB_COLUMNS
from fieldbook.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    to_multiset,
    stopped_at_publish,
    write_tables,
)

# Job ID -> ((client, survey, wave), expected rate card ID).
MATCH_CASES = {
    1: ((1, 10, 1), 10),  # Two cards match the wave; the lower ID is selected.
    2: ((1, 10, None), 12),
    3: ((1, 10, -1), 12),
    4: ((1, 10, 7), None),
    5: ((2, 20, 7), 20),  # Falls back to the only card for this client and survey.
    6: ((3, 30, 7), None),  # No fallback with two cards, even though they share a wave.
    7: ((4, 40, 6), 47),  # Wave override.
    8: ((4, 40, 7), None),  # Wave override that references another client's card.
    9: ((5, 51, 1), 54),  # Client override applies regardless of the card's join keys.
    10: ((5, 50, 1), 30),  # The wave match has a lower card ID than the override.
    11: ((5, 52, 1), 54),  # The override has a lower card ID than the wave match.
    12: ((6, 60, 1), None),  # Override that references a missing card.
    13: (
        (1, 10, 7),
        None,
    ),  # Also exported with a matching wave; the unmatched row takes precedence.
}


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory):
    cards = [
        (10, 1, 10, 1),
        (11, 1, 10, 1),
        (12, 1, 10, None),
        (20, 2, 20, 5),
        (21, 3, 30, 5),
        (22, 3, 30, 5),
    ]
    cards += [
        (30, 5, 50, 1),
        (54, 9, 99, 9),
        (60, 5, 52, 1),
        (46, 4, 40, 2),
        (47, 4, 40, 1),
        (48, 8, 88, 8),
    ]
    stored_due_dates = {
        1: at("2000-08-14"),
        2: at("2000-08-13 00:00:01"),
        3: at("2000-08-13"),
        4: None,
    }
    return write_tables(
        tmp_path_factory.mktemp("office"),
        job_export=[
            (job_id, *wave_key) for job_id, (wave_key, _) in MATCH_CASES.items()
        ]
        + [(13, 1, 10, 1)],
        rate_cards=[(*card, *map(Decimal, (1, 2, 3, card[0]))) for card in cards],
        match_overrides=[
            ("wave", 4, 40, 6, 47),
            ("wave", 4, 40, 7, 48),
            ("client", 5, None, None, 54),
            ("client", 6, None, None, 99),
        ],
        loaded_jobs=[
            {"job_id": job_id, "due_date": due_date}
            for job_id, due_date in stored_due_dates.items()
        ],
    )


def test_load_assigns_expected_rate_cards(spark, office_dir):
    loaded_df = load_new_jobs(spark, office_dir, lookback_days=0)
    expected = [
        (job_id, card_id, *((1, 2, 3, card_id) if card_id else [None] * 4))
        for job_id, (_, card_id) in MATCH_CASES.items()
    ]
    assert_same_rows(loaded_df.select("job_id", "card_id", *FEE_SOURCES), expected)


@pytest.mark.parametrize(
    "options, held",
    [
        ({}, {1, 2}),
        ({"as_of": at("2000-11-14 23:59")}, {1, 2, 3}),
        ({"lookback_days": None}, {1, 2, 3, 4}),
    ],
)
def test_duplicate_check_lookback_uses_stored_due_dates(
    spark, office_dir, options, held
):
    assert {
        row.job_id for row in load_new_jobs(spark, office_dir, **options).collect()
    } == MATCH_CASES.keys() - held


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "loaded_jobs")


def test_load_is_atomic_and_append_only(spark, awkward_dir, warehouse, stored):
    with stopped_at_publish(warehouse.with_copies(awkward_dir, "loaded_jobs"), 1):
        load_new_jobs(spark, awkward_dir, warehouse=warehouse)
    assert_same_rows(warehouse.table("loaded_jobs"), stored)
    appended_df = load_new_jobs(spark, awkward_dir, warehouse=warehouse)
    assert_same_rows(warehouse.table("loaded_jobs"), stored.union(appended_df))


def test_exactly_once_load_is_idempotent(spark, awkward_dir, warehouse, stored):
    appended_df = job_load_exactly_once(spark, awkward_dir, warehouse)
    assert job_load_exactly_once(spark, awkward_dir, warehouse).isEmpty()
    assert_same_rows(warehouse.table("loaded_jobs"), stored.union(appended_df))
    null_id_df = read_table(spark, awkward_dir, "job_export").where("job_id IS NULL")
    assert_same_rows(warehouse.table("export_rows_without_id"), null_id_df)


def test_upsert_preserves_non_progress_columns_and_is_idempotent(
    spark, awkward_dir, warehouse, stored
):
    maintenance.jobs_upsert(spark, awkward_dir, warehouse)
    merged_df = warehouse.table("loaded_jobs")
    assert merged_df.columns == list(JOB_COLUMNS)
    assert to_multiset(stored.drop(*maintenance.PROGRESS_COLUMNS)) < to_multiset(
        merged_df.drop(*maintenance.PROGRESS_COLUMNS)
    )
    inserted_df = merged_df.where("job_id IS NOT NULL").join(
        stored, "job_id", "left_anti"
    )
    assert inserted_df.where(
        "length(phone1) > 20 OR length(shopper_state) > 30 OR card_id IS NOT NULL"
    ).isEmpty()
    assert (
        maintenance.jobs_upsert(spark, awkward_dir, warehouse)
        .where("change <> 'unchanged'")
        .isEmpty()
    )
    assert_same_rows(warehouse.table("loaded_jobs"), merged_df)


def test_repricing_updates_only_reported_rows(spark, awkward_dir, warehouse, stored):
    repriced_df = maintenance.reprice_unmatched_jobs(spark, awkward_dir, warehouse)
    jobs_df = warehouse.table("loaded_jobs")
    assert_same_rows(
        jobs_df.drop("card_id", *FEE_SOURCES), stored.drop("card_id", *FEE_SOURCES)
    )
    assert (
        (to_multiset(stored) - to_multiset(jobs_df)).total() == repriced_df.count() > 0
    )
    assert maintenance.reprice_unmatched_jobs(spark, awkward_dir, warehouse).isEmpty()


def test_deduplication_is_idempotent_and_quarantines_null_ids(
    spark, awkward_dir, warehouse, stored
):
    deduplicated_df = maintenance.jobs_deduplicate(spark, awkward_dir, warehouse).drop(
        "n_copies"
    )
    assert (
        maintenance.jobs_deduplicate(spark, awkward_dir, warehouse)
        .where("n_copies > 1")
        .isEmpty()
    )
    assert_same_rows(warehouse.table("loaded_jobs"), deduplicated_df)
    assert_same_rows(warehouse.table("jobs_without_id"), stored.where("job_id IS NULL"))


def test_backfill_resumes_without_reloading_exports(spark, awkward_dir, warehouse):
    with stopped_at_publish(warehouse, 4):
        job_load_backfill(spark, awkward_dir, exports_per_step=2, warehouse=warehouse)
    assert warehouse.table("rebuilt_jobs").select("exported_at").distinct().count() == 4
    for _ in range(2):
        rebuilt_df = job_load_backfill(spark, awkward_dir, warehouse=warehouse)
        assert_matches_sql(rebuilt_df, JOB_LOAD_BACKFILL_SQL, awkward_dir)


def test_duplicate_check_and_upsert_prune_due_month_partitions(
    spark, tmp_path, warehouse, plans
):
    due_dates = {1: at("2000-07-31"), 2: at("2000-08-14"), 3: at("2001-01-01"), 4: None}
    stored_rows = [
        {"job_id": job_id, "due_date": due_date}
        for job_id, due_date in due_dates.items()
    ]
    export_rows = [*stored_rows[:2], stored_rows[1] | {"job_id": 3}]
    data_dir = write_tables(
        tmp_path / "tables", loaded_jobs=stored_rows, job_export=export_rows
    )
    maintenance.jobs_deduplicate(spark, data_dir, warehouse)

    plans.clear()
    assert [
        row.job_id
        for row in load_new_jobs(spark, data_dir, warehouse=warehouse).collect()
    ] == [1]
    assert set(re.findall(r"part_no=(\d+)", plans[0])) == {"200008", "200101"}

    partitions_before = set(warehouse.snapshot().folders("loaded_jobs"))
    merged_df = maintenance.jobs_upsert(spark, data_dir, warehouse).select(
        "job_id", "change"
    )
    assert_same_rows(
        merged_df,
        [
            (1, "unchanged"),
            (1, "unchanged"),
            (2, "unchanged"),
            (3, "updated"),
            (4, "unchanged"),
        ],
    )
    [rewritten_partition] = partitions_before - set(
        warehouse.snapshot().folders("loaded_jobs")
    )
    assert rewritten_partition.endswith("part_no=200101")


def test_change_feed_handles_large_number_of_exports(spark, tmp_path):
    timestamps = [at("2000-01-01") + timedelta(minutes=n) for n in range(60_000)]
    archive = [
        (exported_at, 2 if n == 50_001 else 1)
        for n, exported_at in enumerate(timestamps)
    ]
    expected = [
        (timestamps[0], 1, "added"),
        (timestamps[50_001], 1, "removed"),
        (timestamps[50_001], 2, "added"),
    ]
    expected += [(timestamps[50_002], 1, "added"), (timestamps[50_002], 2, "removed")]
    assert_same_rows(
        export_change_feed(spark, write_tables(tmp_path, export_archive=archive)),
        expected,
    )
