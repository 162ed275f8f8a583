"""DuckDB SQL equivalents of the timecard reports, with the default as-of timestamp hardcoded."""

LAST_TIMECARD_PER_JOB_SQL = """
SELECT job_id, mgr_id, out_stamp, count(*) OVER job AS n_timecards,
       count(*) FILTER (out_stamp IS NULL) OVER job AS n_open
FROM timecards
WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY out_stamp DESC NULLS LAST, mgr_id NULLS FIRST) = 1"""

TIMECARD_VALIDATION_SQL = """
SELECT *, concat_ws(',',
    CASE WHEN job_id IS NULL THEN 'no_job' END,
    CASE WHEN NOT EXISTS (FROM managers m WHERE m.mgr_id = t.mgr_id) THEN 'unknown_manager' END,
    CASE WHEN in_stamp IS NULL THEN 'no_start' END,
    CASE WHEN out_stamp IS NULL THEN 'open' END,
    CASE WHEN out_stamp < in_stamp THEN 'reversed' END,
    CASE WHEN out_stamp > in_stamp + INTERVAL 24 HOUR THEN 'too_long' END,
    CASE WHEN in_stamp > '2000-11-15 14:30:00' OR out_stamp > '2000-11-15 14:30:00' THEN 'future' END,
    CASE WHEN n_copies > 1 THEN 'repeated' END) AS faults
FROM (SELECT *, count(*) AS n_copies FROM timecards GROUP BY ALL) t
WHERE faults <> ''"""

NET_WORKED_TIME_SQL = """
WITH cut AS (
    SELECT mgr_id, date_trunc('second', in_stamp) AS opens, date_trunc('second', out_stamp) AS closes
    FROM timecards WHERE mgr_id IS NOT NULL AND closes > opens
),
pieces AS (
    SELECT mgr_id, day::DATE AS day, epoch(greatest(opens, day))::BIGINT AS first_second,
           epoch(least(closes, day + INTERVAL 1 DAY))::BIGINT AS end_second, row_number() OVER () AS piece
    FROM (SELECT *, unnest(range(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)) AS day FROM cut)
),
seen AS (
    SELECT *,
           max(end_second) OVER (PARTITION BY mgr_id, day ORDER BY first_second, piece
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
           (SELECT count(*) FROM pieces o WHERE o.mgr_id = p.mgr_id AND o.day = p.day
              AND o.first_second <= p.first_second AND p.first_second < o.end_second) AS n_open
    FROM pieces p
)
SELECT mgr_id, day, sum(end_second - first_second)::BIGINT AS booked_seconds,
       sum(greatest(0, end_second - greatest(first_second, covered_until)))::BIGINT AS net_seconds,
       max(n_open) AS peak_open
FROM seen GROUP BY ALL"""

REVIEW_HANDOFFS_SQL = """
WITH steps AS (
    SELECT *, lag(mgr_id) OVER job AS from_mgr_id, lag(out_stamp) OVER job AS left_at
    FROM (SELECT DISTINCT * FROM timecards WHERE COLUMNS(*) IS NOT NULL)
    WINDOW job AS (PARTITION BY job_id ORDER BY in_stamp, out_stamp, mgr_id)
)
SELECT from_mgr_id, mgr_id AS to_mgr_id, count(*) AS n_handoffs, count(DISTINCT job_id) AS n_jobs,
       avg(date_diff('minute', left_at, in_stamp)) AS mean_wait_minutes
FROM steps WHERE from_mgr_id <> mgr_id GROUP BY ALL"""

REVIEW_BACKLOG_SQL = """
WITH queue AS (
    SELECT min(report_date)::DATE AS arrived,
           (SELECT min(in_stamp)::DATE FROM timecards t WHERE t.job_id = e.job_id) AS started
    FROM job_export e
    WHERE survey_id IS DISTINCT FROM 5731 AND job_id IS NOT NULL AND report_date IS NOT NULL
    GROUP BY job_id
),
days AS (SELECT unnest(generate_series(min(arrived), DATE '2000-11-15', INTERVAL 1 DAY))::DATE AS day FROM queue)
SELECT day,
       (SELECT count(*) FROM queue WHERE arrived = day) AS n_arrived,
       (SELECT count(*) FROM queue WHERE started IS NOT NULL AND greatest(arrived, started) = day) AS n_picked_up,
       (SELECT count(*) FROM queue WHERE arrived <= day AND coalesce(started > day, true)) AS n_waiting
FROM days"""
