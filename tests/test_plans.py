"""Query plan checks that ensure the main jobs scale to large tables."""

import re
import subprocess
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldbook.plans.imports.conversion import workbooks_to_csv
from fieldbook.plans.imports.importer import manifest_import
from fieldbook.plans.insights.shoppers import shopper_account_groups
from fieldbook.plans.jobs.load import load_new_jobs
from fieldbook.plans.scorecard.scorecard import reviewer_scorecard
from fieldbook.runtime import configured
from tests.awkward_files import ImportFixtureBuilder
from tests.support import UNSCALABLE_PLAN_PATTERN, get_executed_plan, write_tables


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_unscalable_plan_pattern_matches_global_window_and_non_equi_join(spark):
    df = spark.range(10)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert UNSCALABLE_PLAN_PATTERN.search(
            get_executed_plan(df.select(F.rank().over(Window.orderBy(-F.col("id")))))
        )
        assert UNSCALABLE_PLAN_PATTERN.search(
            get_executed_plan(df.join(df.toDF("other"), F.expr("id < other")))
        )


def test_scorecard_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, small_dir, plans, large_tables
):
    reviewer_scorecard(spark, small_dir).collect()
    plan_text = "\n".join(plans)
    assert (
        "EqualTo(survey_id,5731)" in plan_text and "EqualTo(is_reviewer,1)" in plan_text
    )
    assert not re.search("status_label|phone1|Broadcast|Python|Arrow", plan_text)


def test_job_load_applies_date_filter_and_anti_join_first(
    spark, small_dir, plans, large_tables
):
    load_new_jobs(spark, small_dir)
    [plan] = plans
    assert "GreaterThan(due_date,2000-08-13T00:00)" in plan
    assert plan.index("LeftOuter") < plan.index("LeftAnti")
    assert not re.search("Broadcast|Python|Arrow", plan)


def test_import_query_count_is_independent_of_file_count(spark, tmp_path, plans):
    def count_queries(n_files):
        builder = ImportFixtureBuilder()
        for index in range(n_files):
            builder.send(f"{index}.csv", f"h\n{index},1,,", "timecards")
        plans.clear()
        outcomes_df = manifest_import(
            spark, write_tables(tmp_path / str(n_files), **builder.tables())
        )
        assert outcomes_df.where("rows_loaded = 1").count() == n_files
        return len(plans)

    assert count_queries(1) == count_queries(200)
