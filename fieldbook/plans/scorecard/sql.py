"""DuckDB SQL equivalents of the scorecard and its reports, with the default as-of timestamp hardcoded."""

_SHARED_CTES = """
reviewing AS (SELECT mgr_id, first_name, last_name FROM managers WHERE is_reviewer = 1),
worked AS (SELECT *, date_diff('minute', in_stamp, out_stamp) AS minutes FROM timecards),
last_timecard AS (
    SELECT job_id, mgr_id, out_stamp FROM timecards
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY out_stamp DESC NULLS LAST, mgr_id NULLS FIRST) = 1
),
closed AS (
    SELECT t.job_id, t.mgr_id, t.out_stamp, e.export_row, c.card_id, c.est_minutes,
           CASE WHEN e.status = 'hold b' THEN c.release_flag = 1
                ELSE e.status IN ('finalized', 'client finalized', 'emailed', 'locked') END IS TRUE AS finished
    FROM (SELECT *, lower(rtrim(job_status, ' ')) AS status, row_number() OVER () AS export_row FROM job_export) e
    JOIN rate_cards c ON c.survey_id = e.survey_id AND (c.wave_id = e.wave_id OR lower(rtrim(c.rollup_type, ' ')) = 's')
    JOIN last_timecard t ON t.job_id = e.job_id
),
credits AS (FROM closed WHERE mgr_id IN (SELECT mgr_id FROM reviewing))"""

# Inclusive period bounds as of Wednesday 2000-11-15 at 14:30.
_WORK_PERIODS = {
    "ytd": ("2000-01-01", "infinity"),
    "mtd": ("2000-11-01", "2000-11-30"),
    "wtd": ("2000-11-12 14:30:00", "2000-11-18 14:30:00"),
    "lw": ("2000-11-05 14:30:00", "2000-11-11 14:30:00"),
}
_ERROR_PERIODS = {
    "ytd": ("2000-01-01", "infinity"),
    "q1": ("2000-01-01", "2000-03-31"),
    "q2": ("2000-04-01", "2000-06-30"),
    "q3": ("2000-07-01", "2000-09-30"),
    "q4": ("2000-10-01", "2000-12-31"),
}


def _format_per_period(
    template: str, periods: dict = _WORK_PERIODS, but: str = ""
) -> str:
    """Build a select list by formatting ``template`` for each period except the one named by ``but``."""
    return ", ".join(
        template.format(
            p=name, within=f"BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
        )
        for name, (start, end) in periods.items()
        if name != but
    )


def _build_minutes_sql(periods: dict, year_to_date: str = "minutes") -> str:
    return f"""
SELECT mgr_id, sum({year_to_date})::BIGINT AS minutes_ytd,
       {_format_per_period("sum(if(out_stamp {within}, minutes, 0))::BIGINT AS minutes_{p}", periods, but="ytd")}
FROM worked GROUP BY mgr_id"""


def _build_productivity_sql(periods: dict) -> str:
    return f"""
SELECT mgr_id, {_format_per_period("count(*) FILTER (finished AND out_stamp {within}) AS finished_{p}", periods)},
       {_format_per_period("sum(if(out_stamp {within}, est_minutes, 0))::DOUBLE AS est_minutes_{p}", periods)}
FROM credits GROUP BY mgr_id"""


def _build_errors_sql(periods: dict) -> str:
    return f"""
SELECT user_loc_id AS mgr_id, {_format_per_period("count(*) FILTER (job_date {within}) AS errors_{p}", periods)},
       DATE '2000-11-15' - max(job_date)::DATE AS days_since_error
FROM job_export WHERE survey_id = 5731 GROUP BY user_loc_id"""


def _to_calendar_periods(periods: dict) -> dict:
    bounded_periods = periods | {"ytd": ("2000-01-01", "2000-12-31")}
    return {
        name: (start[:10], f"{end[:10]} 23:59:59.999999")
        for name, (start, end) in bounded_periods.items()
    }


_MINUTES = _build_minutes_sql(_WORK_PERIODS)
_PRODUCTIVITY = _build_productivity_sql(_WORK_PERIODS)
_ERRORS = _build_errors_sql(_ERROR_PERIODS)

REVIEWER_MINUTES_SQL = f"""
WITH {_SHARED_CTES} SELECT * EXCLUDE (first_name, last_name) FROM reviewing LEFT JOIN ({_MINUTES}) USING (mgr_id)"""

REVIEWER_PRODUCTIVITY_SQL = f"WITH {_SHARED_CTES} {_PRODUCTIVITY}"

REVIEWER_ERRORS_SQL = f"""
WITH {_SHARED_CTES}
SELECT * EXCLUDE (first_name, last_name), rank() OVER (ORDER BY errors_ytd NULLS FIRST) AS error_rank
FROM reviewing LEFT JOIN ({_ERRORS}) USING (mgr_id)"""


def _build_scorecard_sql(
    errors_sql: str, productivity_sql: str, minutes_sql: str
) -> str:
    return f"""
WITH {_SHARED_CTES},
measures AS (
    SELECT *, {_format_per_period("if(est_minutes_{p} = 0, 0, minutes_{p} / est_minutes_{p}) AS ratio_{p}")}
    FROM reviewing
    LEFT JOIN ({errors_sql}) USING (mgr_id)
    LEFT JOIN ({productivity_sql}) USING (mgr_id)
    LEFT JOIN ({minutes_sql}) USING (mgr_id)
)
SELECT mgr_id, first_name, last_name, {_format_per_period("errors_{p}", _ERROR_PERIODS)}, days_since_error,
       rank() OVER (ORDER BY errors_ytd NULLS FIRST) AS error_rank,
       {_format_per_period("finished_{p}")}, {_format_per_period("minutes_{p}")}, {_format_per_period("est_minutes_{p}")},
       {_format_per_period("minutes_{p} - est_minutes_{p} AS variance_{p}")}, {_format_per_period("ratio_{p}")},
       {_format_per_period("rank() OVER (ORDER BY ratio_{p} NULLS FIRST) AS rank_{p}")},
       NULL::BIGINT AS error_cost, NULL::BIGINT AS productivity_cost,
       NULL::BIGINT AS total_cost, NULL::BIGINT AS total_rank
FROM measures"""


REVIEWER_SCORECARD_SQL = _build_scorecard_sql(_ERRORS, _PRODUCTIVITY, _MINUTES)

CALENDAR_SCORECARD_SQL = _build_scorecard_sql(
    _build_errors_sql(_to_calendar_periods(_ERROR_PERIODS)),
    _build_productivity_sql(_to_calendar_periods(_WORK_PERIODS)),
    _build_minutes_sql(
        _to_calendar_periods(_WORK_PERIODS),
        year_to_date="if(year(out_stamp) = 2000, minutes, 0)",
    ),
)

REVIEWER_COST_RANKING_SQL = f"""
WITH this_year AS (
    SELECT mgr_id, sum(date_diff('minute', in_stamp, out_stamp))::BIGINT AS charged
    FROM timecards WHERE year(out_stamp) >= 2000 GROUP BY mgr_id
),
costs AS (
    SELECT * EXCLUDE (charged) REPLACE (
        25 * coalesce(errors_ytd, 0) AS error_cost,
        round(0.3 * (coalesce(charged, 0) - coalesce(est_minutes_ytd, 0)::DECIMAL(18, 2)))::BIGINT
            AS productivity_cost)
    FROM ({REVIEWER_SCORECARD_SQL}) LEFT JOIN this_year USING (mgr_id)
)
SELECT * REPLACE (error_cost + productivity_cost AS total_cost,
                  rank() OVER (ORDER BY error_cost + productivity_cost) AS total_rank)
FROM costs"""

REVIEWER_JOB_CREDITS_SQL = (
    f"WITH {_SHARED_CTES} SELECT * EXCLUDE (export_row) FROM credits"
)

CREDIT_EXCEPTIONS_SQL = f"""
WITH {_SHARED_CTES},
counted AS (
    SELECT t.job_id, t.mgr_id, count(c.card_id) AS n_credits, count(DISTINCT c.export_row) AS n_rows
    FROM last_timecard t LEFT JOIN credits c USING (job_id)
    WHERE t.job_id IS NOT NULL GROUP BY ALL
)
SELECT job_id, mgr_id, n_credits,
       CASE WHEN NOT EXISTS (FROM reviewing r WHERE r.mgr_id = j.mgr_id) THEN 'not_reviewer'
            WHEN NOT EXISTS (FROM job_export e WHERE e.job_id = j.job_id) THEN 'not_exported'
            WHEN n_credits = 0 THEN 'no_card'
            WHEN n_rows > 1 THEN 'repeated_export'
            ELSE 'several_cards' END AS reason
FROM counted j WHERE n_credits <> 1"""

SCORECARD_WEEKLY_HISTORY_SQL = f"""
WITH {_SHARED_CTES},
grid AS (
    SELECT *, as_of - INTERVAL 3 DAY AS opens, as_of + INTERVAL 3 DAY AS closes
    FROM (SELECT mgr_id, unnest(generate_series(
              TIMESTAMP '2000-01-05 14:30:00', TIMESTAMP '2000-11-15 14:30:00', INTERVAL 7 DAY)) AS as_of
          FROM reviewing)
),
actual AS (
    SELECT as_of, mgr_id, sum(if(out_stamp BETWEEN opens AND closes, minutes, 0))::BIGINT AS minutes
    FROM grid JOIN worked USING (mgr_id) GROUP BY ALL
),
estimated AS (
    SELECT as_of, mgr_id, sum(if(out_stamp BETWEEN opens AND closes, est_minutes, 0))::DOUBLE AS est_minutes,
           count(*) FILTER (finished AND out_stamp BETWEEN opens AND closes) AS finished
    FROM grid JOIN credits USING (mgr_id) GROUP BY as_of, mgr_id
)
SELECT as_of, mgr_id, minutes, est_minutes, finished, if(est_minutes = 0, 0, minutes / est_minutes) AS ratio,
       rank() OVER (PARTITION BY as_of ORDER BY ratio NULLS FIRST) AS ratio_rank
FROM grid LEFT JOIN actual USING (as_of, mgr_id) LEFT JOIN estimated USING (as_of, mgr_id)"""

MONTHLY_LEADERBOARD_SQL = f"""
WITH {_SHARED_CTES},
actual AS (
    SELECT date_trunc('month', out_stamp)::DATE AS month, mgr_id, sum(minutes)::BIGINT AS minutes
    FROM worked GROUP BY ALL
),
estimated AS (
    SELECT date_trunc('month', out_stamp)::DATE AS month, mgr_id, sum(est_minutes)::DOUBLE AS est_minutes
    FROM credits GROUP BY ALL
)
SELECT *, minutes / est_minutes AS ratio, rank() OVER (PARTITION BY month ORDER BY ratio) AS place
FROM actual JOIN estimated USING (month, mgr_id)
WHERE minutes > 0 AND est_minutes > 0
QUALIFY place <= 10"""

PERIOD_GAP_MINUTES_SQL = f"""
WITH {_SHARED_CTES}
SELECT mgr_id, date_trunc('month', out_stamp)::DATE AS month, sum(w.minutes)::BIGINT AS minutes,
       sum(if(out_stamp > last_day(out_stamp)::TIMESTAMP, w.minutes, 0))::BIGINT AS month_gap_minutes,
       sum(if(dayname(out_stamp) = 'Saturday' AND out_stamp::TIME > TIME '14:30:00'
              OR dayname(out_stamp) = 'Sunday' AND out_stamp::TIME < TIME '14:30:00', w.minutes, 0))::BIGINT
           AS week_gap_minutes
FROM worked w JOIN reviewing USING (mgr_id) WHERE w.minutes IS NOT NULL GROUP BY ALL"""

# Queries for the scorecard's intermediate steps.


def _build_grouped_minutes_sql(group_keys: str) -> str:
    return f"""
WITH {_SHARED_CTES} SELECT {group_keys}, count(*) AS n_timecards, sum(minutes)::BIGINT AS minutes FROM worked GROUP BY ALL"""


ALL_TIMECARDS_SQL = "FROM timecards"

REVIEWER_ROSTER_SQL = f"WITH {_SHARED_CTES} FROM reviewing"

BLANK_COST_SHEET_SQL = f"""
SELECT mgr_id, first_name, last_name, error_cost, productivity_cost, total_cost, total_rank
FROM ({REVIEWER_SCORECARD_SQL})"""

QUALITY_ERROR_VIEW_SQL = (
    "SELECT user_loc_id AS mgr_id, job_date FROM job_export WHERE survey_id = 5731"
)

TIMECARD_MINUTES_SQL = f"WITH {_SHARED_CTES} FROM worked"

FUTURE_TIMECARDS_SQL = "SELECT *, TIMESTAMP '2000-11-15 14:30:00' AS as_of FROM timecards WHERE out_stamp > as_of"

LAST_WEEKS_TIMECARDS_SQL = "FROM timecards WHERE out_stamp BETWEEN '2000-11-05 14:30:00' AND '2000-11-11 14:30:00'"

TIMECARD_SHARES_SQL = f"""
WITH {_SHARED_CTES} SELECT *, {_format_per_period("if(out_stamp {within}, minutes, 0) AS minutes_{p}", but="ytd")} FROM worked"""

PERIOD_EXTENTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS period, TIMESTAMP '{start}' AS starts, nullif(TIMESTAMP '{end}', 'infinity') AS ends,
       count(*) AS n_timecards
FROM timecards WHERE out_stamp BETWEEN '{start}' AND '{end}'"""
    for name, (start, end) in (_WORK_PERIODS | _ERROR_PERIODS).items()
)

MINUTES_BY_MONTH_SQL = _build_grouped_minutes_sql(
    "year(out_stamp)::INT AS year, month(out_stamp)::INT AS month"
)

MINUTES_BY_YEAR_SQL = _build_grouped_minutes_sql(
    "mgr_id, date_trunc('year', out_stamp)::DATE AS year_start"
)

MINUTES_BY_MONTH_END_SQL = _build_grouped_minutes_sql(
    "last_day(out_stamp) AS last_day, out_stamp > last_day(out_stamp) AS is_lost"
)

MINUTES_BY_WEEKDAY_SQL = _build_grouped_minutes_sql(
    "(dayofweek(out_stamp) + 1)::INT AS weekday"
)

_WEEK_START = "time_bucket(INTERVAL 7 DAY, out_stamp, TIMESTAMP '2000-11-12 14:30:00')"

MINUTES_BY_WEEK_SQL = _build_grouped_minutes_sql(
    f"if(out_stamp <= {_WEEK_START} + INTERVAL 6 DAY, {_WEEK_START}, NULL) AS week_start"
)

ERROR_AGES_SQL = f"SELECT *, DATE '2000-11-15' - job_date::DATE AS days_ago FROM ({QUALITY_ERROR_VIEW_SQL})"

JOB_CLOSERS_SQL = f"WITH {_SHARED_CTES} FROM last_timecard"

CLOSED_EXPORT_ROWS_SQL = f"""
WITH {_SHARED_CTES}
SELECT job_id, survey_id, wave_id, job_status, mgr_id, out_stamp
FROM job_export JOIN last_timecard USING (job_id) JOIN reviewing USING (mgr_id)"""

COVERING_CARDS_SQL = """
SELECT e.job_id, e.survey_id, e.wave_id, e.job_status, c.card_id, c.est_minutes, c.release_flag FROM job_export e
JOIN rate_cards c ON c.survey_id = e.survey_id AND (c.wave_id = e.wave_id OR lower(rtrim(c.rollup_type, ' ')) = 's')"""

STATUS_SPELLINGS_SQL = """
SELECT job_status, count(*) AS n_rows,
       lower(rtrim(job_status, ' ')) IN ('finalized', 'client finalized', 'emailed', 'locked') AS finished
FROM job_export GROUP BY job_status"""

FINISHED_BY_RELEASE_SQL = f"""
SELECT status, release_flag, (s.finished OR status = 'hold b' AND release_flag = 1) IS TRUE AS finished,
       count(*) AS n_pairs
FROM (SELECT *, lower(rtrim(job_status, ' ')) AS status FROM ({COVERING_CARDS_SQL}))
LEFT JOIN ({STATUS_SPELLINGS_SQL}) s USING (job_status) GROUP BY 1, 2, 3"""

MANAGER_TOTAL_MINUTES_SQL = (
    f"WITH {_SHARED_CTES} SELECT mgr_id, minutes_ytd AS minutes FROM ({_MINUTES})"
)

MANAGER_PERIOD_MINUTES_SQL = (
    f"WITH {_SHARED_CTES} SELECT * EXCLUDE (minutes_ytd) FROM ({_MINUTES})"
)

_ALL_MANAGER_CREDITS = (
    f"(WITH {_SHARED_CTES} {_PRODUCTIVITY.replace('FROM credits', 'FROM closed')})"
)

MANAGER_FINISHED_JOBS_SQL = (
    f"SELECT mgr_id, {_format_per_period('finished_{p}')} FROM {_ALL_MANAGER_CREDITS}"
)

MANAGER_ESTIMATES_SQL = f"SELECT mgr_id, {_format_per_period('est_minutes_{p}')} FROM {_ALL_MANAGER_CREDITS}"

MANAGER_ERROR_COUNTS_SQL = f"SELECT * EXCLUDE (days_since_error) FROM ({_ERRORS})"

MANAGER_ERROR_RECENCY_SQL = f"SELECT mgr_id, days_since_error FROM ({_ERRORS})"

UNRANKED_SCORECARD_SQL = f"""
SELECT mgr_id, first_name, last_name, {_format_per_period("errors_{p}", _ERROR_PERIODS)}, days_since_error,
       {_format_per_period("finished_{p}")}, {_format_per_period("est_minutes_{p}")}, {_format_per_period("minutes_{p}")},
       {_format_per_period("variance_{p}")}, {_format_per_period("ratio_{p}")}
FROM ({REVIEWER_SCORECARD_SQL})"""

REVIEWER_VARIANCES_SQL = f"SELECT mgr_id, {_format_per_period('variance_{p}')} FROM ({REVIEWER_SCORECARD_SQL})"

REVIEWER_RATIOS_SQL = (
    f"SELECT mgr_id, {_format_per_period('ratio_{p}')} FROM ({REVIEWER_SCORECARD_SQL})"
)

REVIEWER_RATIO_RANKS_SQL = f"SELECT mgr_id, {_format_per_period('ratio_{p}')}, {_format_per_period('rank_{p}')} FROM ({REVIEWER_SCORECARD_SQL})"

REVIEWER_ERROR_RANKS_SQL = (
    f"SELECT mgr_id, errors_ytd, error_rank FROM ({REVIEWER_ERRORS_SQL})"
)
