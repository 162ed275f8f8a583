"""DuckDB SQL implementations of the import monitoring reports."""

RUN_SUMMARY_SQL = """
WITH runs AS (
    SELECT run_id, max(logged_at) FILTER (stage = 'run_end') AS ended_at,
           coalesce(sum(n_rows) FILTER (stage = 'imported'), 0)::BIGINT AS rows_imported
    FROM (SELECT DISTINCT * FROM load_audit) GROUP BY run_id HAVING ended_at IS NOT NULL
),
items AS (
    SELECT run_id, concat(file_name, ': line: ', coalesce(row_index, 0), ' Source: ', source, ': ', message) AS item
    FROM load_errors
)
SELECT run_id, 'Import ' || strftime(ended_at, '%Y %m %d') AS subject, rows_imported, count(item) AS n_errors,
       coalesce('Import finished with errors: ' || chr(10) || chr(10) || string_agg(item || chr(10), '' ORDER BY item),
                'Import finished') AS body
FROM runs LEFT JOIN items USING (run_id) GROUP BY run_id, ended_at, rows_imported"""

RESTART_WORKLIST_SQL = """
SELECT run_id, file_name, arg_max(stage, seq) AS last_stage, arg_max(logged_at, seq) AS last_logged_at,
       CASE WHEN EXISTS (FROM load_errors e WHERE e.run_id = a.run_id AND e.file_name = a.file_name) THEN 'failed'
            WHEN bool_or(stage = 'imported') THEN 'copied' ELSE 'unfinished' END AS state
FROM load_audit a
WHERE file_name IS NOT NULL AND run_id NOT IN (SELECT run_id FROM load_audit WHERE stage = 'run_end')
GROUP BY run_id, file_name"""

IMPORT_ERROR_DIGEST_SQL = """
SELECT run_date, stage, source, message, count(*) AS n_errors, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT (run_id, file_name)) FILTER (file_name IS NOT NULL) AS n_loads
FROM load_errors
LEFT JOIN (SELECT run_id, min(logged_at)::DATE AS run_date FROM load_audit GROUP BY run_id) USING (run_id)
GROUP BY run_date, stage, source, message"""

FEED_HEALTH_SQL = """
WITH attempts AS (
    SELECT name, logged_at, row_number() OVER (PARTITION BY name ORDER BY logged_at, run_id, seq) AS turn,
           EXISTS (FROM load_audit i WHERE i.stage = 'imported' AND i.run_id = a.run_id AND i.file_name = a.file_name)
           AND NOT EXISTS (FROM load_errors e WHERE e.run_id = a.run_id AND e.file_name = a.file_name) AS worked
    FROM (SELECT DISTINCT * FROM load_audit WHERE stage = 'begin' AND name IS NOT NULL) a
),
streaks AS (SELECT *, turn - max(if(worked, turn, 0)) OVER (PARTITION BY name ORDER BY turn) AS streak FROM attempts)
SELECT name, count(*) AS n_attempts, count(*) FILTER (NOT worked) AS n_failed,
       max(logged_at) FILTER (worked) AS last_success, arg_max(streak, turn) AS current_streak,
       max(streak) AS longest_streak
FROM streaks GROUP BY name"""

FEED_VOLUME_ALERTS_SQL = """
SELECT run_id, seq, name, n_rows, median(n_rows) OVER recent AS usual_rows,
       CASE WHEN n_rows < usual_rows / 2 THEN 'low' WHEN n_rows > usual_rows * 2 THEN 'high' END AS direction
FROM (SELECT DISTINCT * FROM load_audit WHERE stage = 'imported' AND name IS NOT NULL AND n_rows IS NOT NULL)
WINDOW recent AS (PARTITION BY name ORDER BY logged_at, run_id, seq ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND direction IS NOT NULL"""

RUN_SUBJECTS_SQL = f"SELECT run_id, subject FROM ({RUN_SUMMARY_SQL})"

ERROR_LINES_SQL = """
SELECT run_id, concat(file_name, ': line: ', coalesce(row_index, 0), ' Source: ', source, ': ', message) AS line
FROM load_errors"""
