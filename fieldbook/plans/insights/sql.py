"""DuckDB SQL equivalents of the estimates that can be computed exactly."""

CARD_ESTIMATE_ACCURACY_SQL = """
WITH reviewed AS (
    SELECT job_id, sum(date_diff('minute', in_stamp, out_stamp))::BIGINT AS minutes
    FROM timecards WHERE out_stamp >= in_stamp GROUP BY job_id
),
covered AS (
    SELECT DISTINCT c.card_id, c.est_minutes, e.job_id FROM job_export e
    JOIN rate_cards c ON c.survey_id = e.survey_id AND (c.wave_id = e.wave_id OR lower(rtrim(c.rollup_type, ' ')) = 's')
)
SELECT card_id, count(*) AS n_jobs, est_minutes, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes,
       if(est_minutes = 0, 0, mean_minutes / est_minutes) AS ratio
FROM covered JOIN reviewed USING (job_id) GROUP BY card_id, est_minutes"""

_SPEED_ITERATION_TEMPLATE = """
levels_{this} AS MATERIALIZED (
    SELECT survey_id, sum(minutes) / sum(factor) AS level FROM used JOIN factors_{last} USING (mgr_id) GROUP BY ALL
),
factors_{this} AS MATERIALIZED (
    SELECT mgr_id, sum(minutes) / sum(level) AS factor FROM used JOIN levels_{this} USING (survey_id) GROUP BY ALL
)"""

REVIEWER_SPEED_FACTORS_SQL = f"""
WITH used AS MATERIALIZED (
    SELECT mgr_id, survey_id, date_diff('minute', in_stamp, out_stamp) AS minutes
    FROM timecards JOIN (SELECT job_id, min(survey_id) AS survey_id FROM job_export GROUP BY job_id) USING (job_id)
    WHERE minutes BETWEEN 1 AND 480 AND mgr_id IS NOT NULL AND survey_id IS NOT NULL
),
factors_0 AS (SELECT DISTINCT mgr_id, 1::DOUBLE AS factor FROM used),
{",".join(_SPEED_ITERATION_TEMPLATE.format(last=number, this=number + 1) for number in range(20))}
SELECT mgr_id, count(*) AS n_timecards, sum(minutes)::BIGINT AS minutes, factor
FROM used JOIN factors_20 USING (mgr_id) GROUP BY mgr_id, factor"""

SHOPPER_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE numbers AS (
    SELECT DISTINCT shopper_id, regexp_replace(unnest([phone1, phone2]), '[^0-9]', '', 'g') AS number
    FROM (FROM job_export UNION ALL BY NAME FROM loaded_jobs) WHERE shopper_id IS NOT NULL
),
links AS (
    SELECT shopper_id AS a, min(shopper_id) OVER (PARTITION BY number) AS b
    FROM numbers WHERE length(number) = 10 AND number <> repeat(number[1], 10)
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT shopper_id, shopper_id AS origin FROM numbers WHERE shopper_id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = shopper_id WHERE b > origin
)
SELECT shopper_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY shopper_id"""
