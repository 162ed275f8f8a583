"""A live scorecard view that is published once and reflects the current warehouse tables and as-of time.

A view created from a DataFrame is pinned to its source files. This view is defined in SQL, so Spark
re-resolves it on every read against views of the warehouse tables and a session variable for the as-of time.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldbook.functions.clock import stamp, timestamp_literal_sql, time_bucket_sql
from fieldbook.functions.text import quote_identifier, sql_string
from fieldbook.plans.imports.delivery import resolve_source_folders
from fieldbook.plans.imports.table_loads import staff_upsert, timecard_file_load
from fieldbook.plans.scorecard.credits import SCORECARD_TABLES
from fieldbook.plans.scorecard.scorecard import COST_COLUMNS
from fieldbook.runtime import materialize
from fieldbook.settings import (
    ALL_WAVES_ROLLUP,
    AS_OF,
    FINISHED_STATUSES,
    QUALITY_SURVEY_ID,
    RELEASABLE_STATUS,
)
from fieldbook.sources.folders import SourceFolders
from fieldbook.sources.warehouse import Warehouse

LIVE_VIEW = "live_scorecard"
CLOCK_VARIABLE = "scorecard_clock"

_NOW = f"coalesce({CLOCK_VARIABLE}, localtimestamp())"
_YEAR_START = f"trunc(date({_NOW}), 'year')"


def _build_month_predicate(first_day: str, n_months: int) -> str:
    last_day = f"add_months({first_day}, {n_months}) - 1"
    return f"BETWEEN CAST({first_day} AS timestamp_ntz) AND CAST({last_day} AS timestamp_ntz)"


def _build_week_predicate(n_weeks_ago: int) -> str:
    start = (
        f"{_NOW} - make_dt_interval(dayofweek(date({_NOW})) - 1 + {7 * n_weeks_ago})"
    )
    return f"BETWEEN {start} AND {start} + INTERVAL 6 DAYS"


# The periods from ``functions.periods``, as SQL predicates relative to the as-of time.
_YTD_PERIOD = {"ytd": f">= CAST({_YEAR_START} AS timestamp_ntz)"}
_WORK_PERIODS = _YTD_PERIOD | {
    "mtd": _build_month_predicate(f"trunc(date({_NOW}), 'month')", 1),
    "wtd": _build_week_predicate(0),
    "lw": _build_week_predicate(1),
}
_ERROR_PERIODS = _YTD_PERIOD | {
    f"q{n + 1}": _build_month_predicate(f"add_months({_YEAR_START}, {3 * n})", 3)
    for n in range(4)
}


def _format_per_period(template: str, periods: dict[str, str] = _WORK_PERIODS) -> str:
    return ", ".join(
        template.format(period=name, within=predicate)
        for name, predicate in periods.items()
    )


def _build_view_sql(
    managers: str,
    timecards: str,
    job_export: str,
    rate_cards: str,
    quality_survey_id: int,
) -> str:
    non_ytd_periods = {
        name: predicate for name, predicate in _WORK_PERIODS.items() if name != "ytd"
    }
    return f"""
    WITH errors AS (
        SELECT user_loc_id AS mgr_id, {_format_per_period("count_if(job_date {within}) AS errors_{period}", _ERROR_PERIODS)},
               bigint(datediff(date({_NOW}), date(max(job_date)))) AS days_since_error
        FROM {job_export} WHERE survey_id = {quality_survey_id:d} GROUP BY user_loc_id
    ),
    worked AS (
        SELECT mgr_id, sum(minutes) AS minutes_ytd,
               {_format_per_period("sum(if(out_stamp {within}, minutes, 0)) AS minutes_{period}", non_ytd_periods)}
        FROM (SELECT *, {time_bucket_sql("out_stamp", "1 MINUTE")} - {time_bucket_sql("in_stamp", "1 MINUTE")} AS minutes
              FROM {timecards})
        GROUP BY mgr_id
    ),
    closings AS (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY out_stamp DESC NULLS LAST, mgr_id) AS place
        FROM {timecards}
    ),
    cards AS (SELECT *, lower(rtrim(rollup_type)) <=> {sql_string(ALL_WAVES_ROLLUP)} AS all_waves FROM {rate_cards}),
    covered AS (
        SELECT job_id, job_status, release_flag, est_minutes
        FROM {job_export} JOIN cards USING (survey_id, wave_id) WHERE NOT all_waves
        UNION ALL
        SELECT job_id, job_status, release_flag, est_minutes
        FROM {job_export} JOIN cards USING (survey_id) WHERE all_waves
    ),
    credits AS (
        SELECT mgr_id, out_stamp, est_minutes,
               lower(rtrim(job_status)) IN ({", ".join(map(sql_string, FINISHED_STATUSES))})
               OR lower(rtrim(job_status)) = {sql_string(RELEASABLE_STATUS)} AND release_flag = 1 AS finished
        FROM covered JOIN closings USING (job_id) WHERE place = 1
    ),
    productivity AS (
        SELECT mgr_id, {_format_per_period("count_if(finished AND out_stamp {within}) AS finished_{period}")},
               {_format_per_period("sum(if(out_stamp {within}, est_minutes, 0)) AS est_{period}")}
        FROM credits GROUP BY mgr_id
    ),
    measures AS (
        SELECT *, {_format_per_period("if(est_{period} = 0, 0D, minutes_{period} / double(est_{period})) AS ratio_{period}")}
        FROM {managers}
        LEFT JOIN errors USING (mgr_id) LEFT JOIN productivity USING (mgr_id) LEFT JOIN worked USING (mgr_id)
        WHERE is_reviewer = 1
    )
    SELECT mgr_id, first_name, last_name, {_format_per_period("errors_{period}", _ERROR_PERIODS)}, days_since_error,
           bigint(rank() OVER (ORDER BY errors_ytd)) AS error_rank,
           {_format_per_period("finished_{period}")}, {_format_per_period("minutes_{period}")},
           {_format_per_period("double(est_{period}) AS est_minutes_{period}")},
           {_format_per_period("double(minutes_{period} - est_{period}) AS variance_{period}")}, {_format_per_period("ratio_{period}")},
           {_format_per_period("bigint(rank() OVER (ORDER BY ratio_{period})) AS rank_{period}")},
           {", ".join(f"bigint(NULL) AS {name}" for name in COST_COLUMNS)}
    FROM measures"""


def set_clock(spark: SparkSession, as_of: datetime | None) -> None:
    """Set the as-of time for the session's live scorecards. Pass None to use the current time."""
    spark.sql(
        f"DECLARE OR REPLACE {CLOCK_VARIABLE} timestamp_ntz = {timestamp_literal_sql(as_of) if as_of else 'NULL'}"
    )


def publish_live_scorecard(
    warehouse: Warehouse,
    view_name: str = LIVE_VIEW,
    quality_survey_id: int = QUALITY_SURVEY_ID,
) -> None:
    """Create the temporary view in the warehouse's session and reset the as-of time to follow the current time.

    Ranks are computed in a single task, over one row per reviewer.
    """
    set_clock(warehouse.spark, None)
    view_sql = _build_view_sql(
        *map(warehouse.view_of, SCORECARD_TABLES), quality_survey_id
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(view_name)} AS {view_sql}"
    )


def live_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    later_as_of: datetime = datetime(2000, 11, 20, 9),
    folders: SourceFolders | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Snapshot the live view at ``as_of``, then at ``later_as_of`` after loading the delivered timecards and staff."""
    warehouse = (warehouse or Warehouse.scratch(spark)).with_copies(
        data_dir, *SCORECARD_TABLES
    )
    folders = resolve_source_folders(spark, data_dir, folders)
    view_name = f"{LIVE_VIEW}_{uuid.uuid4().hex}"
    publish_live_scorecard(warehouse, view_name)

    def take_snapshot(snapshot_time: datetime) -> DataFrame:
        set_clock(spark, snapshot_time)
        return materialize(
            spark.table(view_name).select(stamp(snapshot_time).alias("as_of"), "*"),
            "reading",
        )

    initial_snapshot = take_snapshot(as_of)
    for load in (timecard_file_load, staff_upsert):
        load(spark, data_dir, as_of, folders, warehouse)
    return initial_snapshot.unionByName(take_snapshot(later_as_of))
