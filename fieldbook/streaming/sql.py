"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from fieldbook.plans.jobs.sql import LOAD_NEW_JOBS_SQL
from fieldbook.plans.scorecard.sql import REVIEWER_JOB_CREDITS_SQL

STREAM_JOB_LOAD_SQL = f"""
SELECT job_id, card_id, approved_shopper_fee, max_approved_fee, approved_reimbursement, client_fee
FROM ({LOAD_NEW_JOBS_SQL}) WHERE job_id IS NOT NULL"""

STREAM_JOB_STATE_SQL = """
SELECT job_id, min(exported_at) OVER (PARTITION BY job_id) AS first_seen, exported_at AS last_seen,
       job_status, due_date, job_pay
FROM export_archive WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY exported_at DESC, job_status NULLS LAST, due_date NULLS LAST, job_pay NULLS LAST
) = 1"""

STREAM_REVIEWER_MINUTES_SQL = """
SELECT mgr_id, out_stamp::DATE AS day, count(*) AS n_timecards,
       sum(date_diff('minute', in_stamp, out_stamp))::BIGINT AS minutes
FROM (SELECT DISTINCT * FROM timecards) JOIN managers USING (mgr_id)
WHERE is_reviewer = 1 AND in_stamp IS NOT NULL AND out_stamp IS NOT NULL GROUP BY ALL"""

STREAM_REVIEWER_CREDITS_SQL = f"""
SELECT mgr_id, count(*) AS n_credits, count(*) FILTER (finished) AS n_finished, sum(est_minutes)::DOUBLE AS est_minutes
FROM ({REVIEWER_JOB_CREDITS_SQL}) GROUP BY mgr_id"""

STREAM_QUALITY_ERRORS_SQL = """
SELECT mgr_id, date_trunc('quarter', job_date)::DATE AS quarter_start, count(*) AS n_errors, max(job_date) AS last_error
FROM job_export JOIN managers ON mgr_id = user_loc_id
WHERE survey_id = 5731 AND job_date IS NOT NULL AND is_reviewer = 1 GROUP BY ALL"""

STREAM_WORK_SESSIONS_SQL = """
WITH distinct_cards AS (
    SELECT mgr_id, in_stamp, out_stamp, count(*) AS n FROM timecards
    WHERE mgr_id IS NOT NULL AND out_stamp >= in_stamp GROUP BY ALL
),
breaks AS (
    SELECT *, in_stamp > INTERVAL 30 MINUTE + max(out_stamp) OVER (
        PARTITION BY mgr_id ORDER BY in_stamp, out_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_new
    FROM distinct_cards
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY mgr_id ORDER BY in_stamp, out_stamp) AS session_no FROM breaks
)
SELECT mgr_id, min(in_stamp) AS session_start, max(out_stamp) AS session_end, sum(n)::BIGINT AS n_timecards
FROM numbered GROUP BY mgr_id, session_no"""

STREAM_IMPORT_MONITOR_SQL = """
WITH logged AS (
    SELECT run_id, file_name, min(logged_at) FILTER (stage = 'begin') AS began_at,
           max(logged_at) FILTER (stage = 'imported') AS imported_at, max(n_rows) FILTER (stage = 'imported') AS n_rows
    FROM load_audit WHERE file_name IS NOT NULL GROUP BY ALL
),
failed AS (SELECT run_id, file_name, count(*) AS n FROM load_errors WHERE file_name IS NOT NULL GROUP BY ALL)
SELECT run_id, file_name, began_at, imported_at, n_rows,
       date_diff('microsecond', began_at, imported_at) / 1e6 AS load_seconds, coalesce(n, 0) AS n_errors,
       CASE WHEN n > 0 THEN 'failed' WHEN imported_at IS NOT NULL THEN 'imported' ELSE 'unfinished' END AS state
FROM logged FULL JOIN failed USING (run_id, file_name)"""
