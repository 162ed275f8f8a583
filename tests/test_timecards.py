from collections import Counter

from fieldbook.plans.timecards.review_flow import quality_check_sample
from fieldbook.plans.timecards.sql import LAST_TIMECARD_PER_JOB_SQL
from fieldbook.plans.timecards.validation import timecard_validation
from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_every_distinct_timecard_is_clean_or_quarantined(spark, awkward_dir, warehouse):
    timecard_validation(spark, awkward_dir, warehouse=warehouse)
    invalid_rows = {
        row[:4]
        for row in warehouse.table("timecards_quarantine").collect()
        if row.faults != "repeated"
    }
    distinct_rows = {
        tuple(row.values()) for row in read_table_rows(awkward_dir, "timecards")
    }
    assert_same_rows(warehouse.table("timecards_clean"), distinct_rows - invalid_rows)


def test_sample_has_up_to_three_distinct_jobs_per_reviewer_and_month(spark, data_dir):
    _, rows = run_sql(
        f"""SELECT mgr_id, date_trunc('month', out_stamp)::DATE, list(job_id)
            FROM ({LAST_TIMECARD_PER_JOB_SQL}) JOIN managers USING (mgr_id)
            WHERE is_reviewer = 1 AND job_id IS NOT NULL AND out_stamp IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    job_ids_by_group = {row[:2]: row[2] for row in rows}
    sampled_rows = quality_check_sample(spark, data_dir).collect()
    assert all(row.job_id in job_ids_by_group[row[:2]] for row in sampled_rows)
    assert len({row.job_id for row in sampled_rows}) == len(sampled_rows)
    expected = [
        (*key, rank, len(job_ids))
        for key, job_ids in job_ids_by_group.items()
        for rank in (1, 2, 3)[: len(job_ids)]
    ]
    assert_same_rows([(*row[:3], row.n_jobs) for row in sampled_rows], expected)


def test_sample_is_uniform_and_deterministic_for_a_seed(spark, tmp_path):
    managers = [(mgr_id, "", "", 1) for mgr_id in range(1000)]
    timecards = [
        (job_id, job_id // 10, None, at("2000-11-01"))
        for job_id in range(10_000)
        for _ in range(1 + job_id % 10)
    ]
    ordered_dir = write_tables(
        tmp_path / "forward", managers=managers, timecards=timecards
    )
    reversed_dir = write_tables(
        tmp_path / "backward", managers=managers, timecards=timecards[::-1]
    )
    sampled_rows = quality_check_sample(spark, ordered_dir).collect()
    assert (
        to_multiset(sampled_rows)
        == to_multiset(quality_check_sample(spark, reversed_dir))
        != to_multiset(quality_check_sample(spark, ordered_dir, seed=7))
    )
    sample_counts = Counter(row.job_id % 10 for row in sampled_rows)
    assert all(
        250 < sample_counts[n_extra_timecards] < 350 for n_extra_timecards in range(10)
    )
