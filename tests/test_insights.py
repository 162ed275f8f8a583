"""Test approximate aggregates against exact results and evaluate models on holdout data."""

import bisect
import math
import statistics
from datetime import timedelta

import pytest

from fieldbook.plans.insights import staffing
from fieldbook.plans.insights.lateness import late_report_risk
from fieldbook.plans.insights.review_times import (
    QUANTILES,
    learned_review_minutes,
    review_time_quantiles,
)
from fieldbook.plans.insights.shoppers import distinct_shoppers
from fieldbook.plans.insights.staffing import reviewer_workload_forecast
from fieldbook.plans.jobs.export_checks import export_profile, profile_columns
from fieldbook.sources.schemas import EXPORT_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    run_sql,
    read_table_rows,
    copy_with_table_overrides,
)

REVIEWED_JOBS_SQL = """(SELECT job_id, sum(date_diff('minute', in_stamp, out_stamp))::BIGINT AS minutes, max(out_stamp) AS ended
               FROM timecards WHERE out_stamp >= in_stamp GROUP BY job_id)"""
ALL_JOBS_SQL = "(FROM job_export UNION ALL BY NAME FROM loaded_jobs)"

on_all_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)


@on_all_datasets
def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    _, rows = run_sql(
        f"""SELECT survey_id, list(minutes ORDER BY minutes)
            FROM (SELECT DISTINCT job_id, survey_id FROM job_export) JOIN {REVIEWED_JOBS_SQL} USING (job_id)
            WHERE survey_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_by_key(review_time_quantiles(spark, data_dir), "survey_id")
    assert {key: row.n_jobs for key, row in estimates.items()} == {
        key: len(minutes) for key, minutes in rows
    }
    for key, minutes in rows:
        for name, quantile in QUANTILES.items():
            n = len(minutes)
            within_tolerance = [
                value
                for rank, value in enumerate(minutes, 1)
                if abs(rank - quantile * n) <= n / 100 + 1
            ]
            assert estimates[key][name] in within_tolerance


@on_all_datasets
def test_distinct_shopper_counts_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = f"""
        SELECT ['month', 'client', '', 'all'][grouping(client_id, month) + 1] AS level, client_id, month,
               count(*) AS n_rows, count(DISTINCT shopper_id) AS shoppers
        FROM (SELECT client_id, date_trunc('month', job_date)::DATE AS month, shopper_id FROM {ALL_JOBS_SQL})
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (client_id, month) HAVING n_rows > 0"""
    assert_matches_sql(distinct_shoppers(spark, data_dir), exact_sql, data_dir)


def test_export_profile(spark, data_dir):
    rows = read_table_rows(data_dir, "job_export")
    expected = []
    for name, data_type in EXPORT_COLUMNS.items():
        values = [row[name] for row in rows if row[name] is not None]
        string_stats = (
            (values.count(""), max(map(len, values), default=None))
            if data_type == "string"
            else (None, None)
        )
        expected.append(
            (name, len(rows), len(rows) - len(values), *string_stats, len(set(values)))
        )
    assert_same_rows(export_profile(spark, data_dir), expected)


def test_high_cardinality_distinct_count_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    df = spark.range(300_000).selectExpr("string(id) AS text")
    [unique_profile], [duplicated_profile] = (
        profile_columns(df).collect(),
        profile_columns(df.union(df.limit(1000)).repartition(5)).collect(),
    )
    assert (
        unique_profile.n_distinct
        == duplicated_profile.n_distinct
        == pytest.approx(300_000, rel=0.03)
    )


@on_all_datasets
def test_review_time_model_outperforms_median_baseline(spark, data_dir):
    _, jobs = run_sql(
        f"FROM {REVIEWED_JOBS_SQL} SEMI JOIN job_export USING (job_id)", data_dir
    )
    predictions = learned_review_minutes(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [job[:2] for job in jobs if job[2] >= at("2000-10-15")],
    )
    assert all(0 <= row.predicted_minutes < math.inf for row in predictions)
    if len(predictions) >= 500:
        baseline = statistics.median(
            minutes for _, minutes, ended_at in jobs if ended_at < at("2000-10-15")
        )
        error = statistics.median(
            abs(row.predicted_minutes - row.actual_minutes) for row in predictions
        )
        assert error <= 0.85 * statistics.median(
            abs(baseline - row.actual_minutes) for row in predictions
        )


@on_all_datasets
def test_late_report_risk_meets_minimum_auc(spark, data_dir):
    labels_sql = f"""SELECT job_id, max(report_date) > max(due_date) AS was_late FROM {ALL_JOBS_SQL} WHERE job_id IS NOT NULL
                   GROUP BY job_id HAVING was_late IS NOT NULL AND max(due_date) >= '2000-10-01'"""
    scores = late_report_risk(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in scores], run_sql(labels_sql, data_dir)[1])
    assert all(0 <= row.risk <= 1 for row in scores)
    if len(scores) >= 500:
        on_time_risks = sorted(row.risk for row in scores if not row.was_late)
        late_risks = [row.risk for row in scores if row.was_late]
        doubled_ranks = [
            bisect.bisect_left(on_time_risks, risk)
            + bisect.bisect_right(on_time_risks, risk)
            for risk in late_risks
        ]
        assert statistics.mean(doubled_ranks) / 2 / len(on_time_risks) >= 0.58


@on_all_datasets
def test_forecast_outperforms_previous_two_weeks_baseline(spark, data_dir):
    _, rows = run_sql(
        """SELECT mgr_id, sum(if(day BETWEEN '2000-11-01' AND '2000-11-14', minutes, 0))::BIGINT,
                  sum(if(day BETWEEN '2000-10-18' AND '2000-10-31', minutes, 0))
           FROM (SELECT *, date_diff('minute', in_stamp, out_stamp) AS minutes, out_stamp::DATE AS day FROM timecards)
           JOIN managers USING (mgr_id) WHERE is_reviewer = 1 AND out_stamp >= in_stamp AND minutes <= 480
           GROUP BY mgr_id HAVING min(day) < '2000-11-01'""",
        data_dir,
    )
    forecasts = reviewer_workload_forecast(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in forecasts], [row[:2] for row in rows])
    assert all(0 <= row.forecast_minutes < math.inf for row in forecasts)
    if len(forecasts) >= 100:
        error = sum(abs(row.forecast_minutes - row.actual_minutes) for row in forecasts)
        assert error <= 0.95 * sum(
            abs(baseline - actual) for _, actual, baseline in rows
        )


@pytest.mark.parametrize("broadcast_limit", [0, 2, 3])
def test_fit_speed_factors_recovers_known_factors_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staffing, "MAX_BROADCAST_ROWS", broadcast_limit)
    counts = {(1, 10): 5, (1, 30): 3, (2, 10): 2, (2, 30): 4, (3, 30): 1}
    rows = [
        (factor, base_minutes, n, factor * base_minutes * n)
        for (factor, base_minutes), n in counts.items()
    ]
    pairs_df = spark.createDataFrame(
        rows, "mgr_id bigint, survey_id bigint, n_timecards bigint, minutes bigint"
    )
    fitted = collect_by_key(staffing.fit_speed_factors(pairs_df, n_passes=6), "mgr_id")
    assert [
        fitted[mgr_id].factor / fitted[1].factor for mgr_id in (2, 3)
    ] == pytest.approx([2, 3], rel=1e-3)


def test_models_have_no_target_leakage(spark, sample_dir, tmp_path):
    def copy_with_longer_timecards(cutoff):
        rows = read_table_rows(sample_dir, "timecards")
        for row in rows:
            if (
                row["in_stamp"]
                and row["out_stamp"]
                and row["out_stamp"] >= max(at(cutoff), row["in_stamp"])
            ):
                row["in_stamp"] -= timedelta(minutes=45)
        return copy_with_table_overrides(
            sample_dir, tmp_path / cutoff, timecards=rows[::-1]
        )

    def delay_report_dates(table_name):
        rows = read_table_rows(sample_dir, table_name)
        for row in rows:
            if (
                row["report_date"]
                and row["due_date"]
                and row["due_date"] >= at("2000-10-01")
            ):
                row["report_date"] += timedelta(days=30)
        return rows[::-1]

    delayed_tables = {
        name: delay_report_dates(name) for name in ("job_export", "loaded_jobs")
    }
    delayed_dir = copy_with_table_overrides(
        sample_dir, tmp_path / "late", **delayed_tables
    )
    for model, perturbed_dir in (
        (learned_review_minutes, copy_with_longer_timecards("2000-10-15")),
        (reviewer_workload_forecast, copy_with_longer_timecards("2000-11-01")),
        (late_report_risk, delayed_dir),
    ):
        original, perturbed = (
            sorted(model(spark, data_dir).collect())
            for data_dir in (sample_dir, perturbed_dir)
        )
        assert [row[2] for row in original] == [row[2] for row in perturbed]
        assert [row[1] for row in original] != [row[1] for row in perturbed]
