"""Tests for the scorecard against hand-calculated results, and for its reporting periods."""

import calendar
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.functions.periods import Period, get_error_periods, get_work_periods
from fieldbook.plans.scorecard.credits import SCORECARD_TABLES
from fieldbook.plans.scorecard.history import scorecard_weekly_history
from fieldbook.plans.scorecard.scorecard import (
    CostRates,
    ScorecardRules,
    calendar_scorecard,
    reviewer_cost_ranking,
    reviewer_scorecard,
    compute_reviewer_measures,
)
from fieldbook.sources.tables import read_tables
from tests.support import assert_same_rows, at, collect_by_key, write_tables


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory):
    def make_rate_card(card_id, survey_id, wave_id, rollup_type, release_flag, minutes):
        return (
            card_id,
            None,
            survey_id,
            wave_id,
            None,
            None,
            None,
            None,
            Decimal(minutes),
            release_flag,
            rollup_type,
        )

    def make_job(job_id, survey_id, wave_id, status):
        return {
            "job_id": job_id,
            "survey_id": survey_id,
            "wave_id": wave_id,
            "job_status": status,
        }

    def make_quality_error(mgr_id, day):
        return {"survey_id": 5731, "user_loc_id": mgr_id, "job_date": at(day)}

    def make_timecard(job_id, mgr_id, day, start, end):
        return (job_id, mgr_id, at(f"{day} {start}"), at(f"{day} {end}"))

    return write_tables(
        tmp_path_factory.mktemp("office"),
        managers=[
            (1, "A", "A", 1),
            (2, "B", "B", 1),
            (3, "C", "C", 1),
            (4, "D", "D", 0),
        ],
        rate_cards=[
            make_rate_card(1, 10, 1, "W", 1, 20),
            make_rate_card(2, 20, 1, "S", 0, 10),
            make_rate_card(3, 20, 2, "S", 0, 10),
        ],
        job_export=[
            make_job(100, 10, 1, "Finalized"),
            make_job(101, 10, 1, "hold b"),
            make_job(102, 20, 9, "emailed"),
            make_job(103, 10, 1, "locked"),
            make_job(104, 10, 1, "new"),
            make_job(105, 10, 1, "locked"),
            make_quality_error(1, "2000-03-31 09:00"),
            make_quality_error(1, "2000-11-10"),
            make_quality_error(2, "1999-12-31"),
        ],
        timecards=[
            # Crosses 30 minute boundaries, although less than 30 minutes elapse.
            make_timecard(100, 1, "2000-11-14", "10:00:59", "10:30"),
            # A released hold on a Sunday morning, in the gap between last week and the current week.
            make_timecard(101, 1, "2000-11-12", "09:00", "09:10"),
            # This job matches two rate cards, so it is counted twice.
            make_timecard(102, 2, "2000-11-07", "10:00", "10:15"),
            # Prior-year minutes are included. A job closed by a non-reviewer is not credited to anyone.
            make_timecard(103, 2, "1999-06-01", "10:00", "10:45"),
            make_timecard(103, 4, "2000-11-14", "11:00", "11:05"),
            make_timecard(105, 2, "2000-02-01", "10:00", "10:20"),
            make_timecard(105, 4, "2000-02-02", "10:00", "10:05"),
            # Within YTD but after the MTD upper bound. The job is unfinished, but its estimate still counts.
            make_timecard(104, 1, "2000-11-30", "09:00", "09:20"),
        ],
    )


def test_scorecard_matches_hand_calculated_results(spark, office_dir):
    reviewer_scorecard(spark, office_dir)
    rows = collect_by_key(spark.sql("SELECT * FROM reviewer_scorecard"), "mgr_id")

    def get_measure(name):
        return [
            [rows[mgr_id][f"{name}_{period}"] for period in ("ytd", "mtd", "wtd", "lw")]
            for mgr_id in (1, 2, 3)
        ]

    all_nulls = [None] * 4
    assert {mgr_id: row[3:10] for mgr_id, row in rows.items()} == {
        1: (2, 0, 0, 0, 1, 5, 3),
        2: (0, 0, 0, 0, 0, 320, 2),
        3: (None, None, None, None, None, None, 1),
    }
    assert get_measure("finished") == [[2, 2, 1, 0], [2, 2, 0, 2], all_nulls]
    assert get_measure("minutes") == [[60, 40, 30, 0], [80, 15, 0, 15], all_nulls]
    assert get_measure("est_minutes") == [[60, 40, 20, 0], [20, 20, 0, 20], all_nulls]
    assert get_measure("variance") == [[0, 0, 10, 0], [60, -5, 0, -5], all_nulls]
    assert get_measure("ratio") == [[1, 1, 1.5, 0], [4, 0.75, 0, 0.75], all_nulls]
    assert get_measure("rank") == [[2, 3, 3, 2], [3, 2, 2, 3], [1, 1, 1, 1]]
    assert all(len(row) == 38 and list(row[-4:]) == all_nulls for row in rows.values())


def test_as_of_and_quality_survey_are_configurable(spark, office_dir):
    rows = collect_by_key(
        reviewer_scorecard(
            spark, office_dir, at("2000-11-22 08:00"), quality_survey_id=1
        ),
        "mgr_id",
    )
    assert (rows[1].minutes_wtd, rows[1].minutes_lw, rows[1].errors_ytd) == (
        0,
        40,
        None,
    )


def test_rules_support_monday_week_start_and_integer_ratios(spark, office_dir):
    rules = ScorecardRules(first_weekday=calendar.MONDAY, whole_ratios=True)
    tables = read_tables(spark, office_dir, *SCORECARD_TABLES)
    rows = collect_by_key(
        compute_reviewer_measures(*tables, at("2000-11-15 14:30"), rules), "mgr_id"
    )
    assert (
        rows[1].minutes_lw,
        rows[1].ratio_wtd,
        rows[2].ratio_mtd,
        rows[2].ratio_wtd,
    ) == (10, 1, 0, 0)


def test_cost_ranking_uses_configured_rates(spark, office_dir):
    costs_df = reviewer_cost_ranking(
        spark, office_dir, rates=CostRates(per_error=Decimal(10), per_hour=Decimal(30))
    )
    # Reviewer 2 took 35 minutes this year against 20 estimated. Last year's 45 minutes are excluded from the cost.
    expected = [(1, 20, 0, 20, 3), (2, 0, 8, 8, 2), (3, 0, 0, 0, 1)]
    assert_same_rows(costs_df.select("mgr_id", *costs_df.columns[-4:]), expected)


def test_weekly_history_rerun_overwrites_only_that_week(
    spark, office_dir, warehouse, tmp_path
):
    first_run_rows = scorecard_weekly_history(
        spark, office_dir, n_weeks=2, warehouse=warehouse
    ).collect()
    scorecard_weekly_history(
        spark,
        write_tables(tmp_path, managers=[(9, "", "", 1)]),
        n_weeks=1,
        warehouse=warehouse,
    )
    prior_week_rows = [
        row for row in first_run_rows if row.as_of == at("2000-11-08 14:30")
    ]
    assert len(prior_week_rows) == 3
    assert_same_rows(
        warehouse.table("scorecard_history"),
        [*prior_week_rows, (at("2000-11-15 14:30"), 9, *[None] * 4, 1)],
    )


def test_period_bounds_on_first_sunday_of_year():
    assert get_work_periods(at("2000-01-02 09:15")) == {
        "ytd": Period(at("2000-01-01")),
        "mtd": Period(at("2000-01-01"), at("2000-01-31")),
        "wtd": Period(at("2000-01-02 09:15"), at("2000-01-08 09:15")),
        "lw": Period(at("1999-12-26 09:15"), at("2000-01-01 09:15")),
    }
    assert get_work_periods(at("2000-01-02"), calendar.MONDAY)["wtd"] == Period(
        at("1999-12-27"), at("2000-01-02")
    )
    assert get_work_periods(at("2000-02-10"))["mtd"].end == at("2000-02-29")
    assert get_error_periods(at("2000-02-10"))["q2"] == Period(
        at("2000-04-01"), at("2000-06-30")
    )


@settings(deadline=None, database=None)
@given(st.datetimes(at("1900-01-01"), at("2100-01-01")), st.sampled_from(calendar.Day))
def test_current_week_contains_as_of_and_starts_one_day_after_last_week_ends(
    as_of, first_weekday
):
    periods = get_work_periods(as_of, first_weekday)
    assert periods["wtd"].start <= as_of <= periods["wtd"].end
    assert periods["wtd"].start.weekday() == first_weekday
    assert periods["wtd"].start - periods["lw"].end == timedelta(days=1)


def test_calendar_periods_include_last_day_of_month_and_weekend_gap(spark, tmp_path):
    # Each duration is a distinct power of two, so a sum identifies which timecards were included.
    end_times = [
        "2000-11-30 23:59:59.5",
        "2000-11-12 09:00",
        "2000-11-11 20:00",
        "2000-12-01",
        "1999-12-31",
        "2001-01-01",
    ]
    timecards = [
        (n, 1, at(end) - timedelta(minutes=2**n), at(end))
        for n, end in enumerate(end_times)
    ]
    quality_error = {
        "survey_id": 5731,
        "user_loc_id": 1,
        "job_date": at("2000-03-31 09:00"),
    }
    data_dir = write_tables(
        tmp_path,
        managers=[(1, "A", "A", 1)],
        timecards=timecards,
        job_export=[quality_error],
    )
    measures = ["minutes_ytd", "minutes_mtd", "minutes_wtd", "minutes_lw", "errors_q1"]
    assert reviewer_scorecard(spark, data_dir).select(measures).first() == (
        63,
        2 + 4,
        0,
        0,
        0,
    )
    assert calendar_scorecard(spark, data_dir).select(measures).first() == (
        1 + 2 + 4 + 8,
        1 + 2 + 4,
        2,
        4,
        1,
    )
