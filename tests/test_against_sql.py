"""Check that each job's output matches its reference SQL query, where its package defines one."""

import importlib
import importlib.util

import pytest

from fieldbook.cli import find_jobs
from fieldbook.runtime import configured
from tests.support import assert_matches_sql

# Make small tables behave like large ones: multiple input splits, no auto-broadcast, and skewed partition splitting.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


def get_reference_sql(job):
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
        )
    return None


JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in find_jobs().items() if get_reference_sql(job)
}
STEPS = [
    name
    for name, job in JOBS_WITH_REFERENCE_SQL.items()
    if job.__module__.endswith(".steps")
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, plans, name):
    assert_matches_sql(
        JOBS_WITH_REFERENCE_SQL[name](spark, awkward_dir),
        get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        JOBS_WITH_REFERENCE_SQL[name](spark, sample_dir),
        get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
        sample_dir,
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_REFERENCE_SQL if name not in STEPS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS_WITH_REFERENCE_SQL[name](spark, empty_dir),
        get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
        empty_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "reviewer_scorecard",
        "load_new_jobs",
        "jobs_upsert",
        "review_handoffs",
        "feed_health",
        "shopper_account_groups",
    ],
)
def test_result_is_independent_of_partitioning(spark, awkward_dir, name):
    with configured(spark, SMALL_PARTITION_SETTINGS):
        assert_matches_sql(
            JOBS_WITH_REFERENCE_SQL[name](spark, awkward_dir),
            get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
            awkward_dir,
        )
