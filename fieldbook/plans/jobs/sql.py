"""DuckDB SQL equivalents of the job load and job reports, with the default lookback cutoff hardcoded."""

from fieldbook.sources.schemas import EXPORT_COLUMNS, JOB_COLUMNS

_LOOKBACK_CUTOFF = "TIMESTAMP '2000-08-13 00:00:00'"

_FEE_COLUMNS = "c.approved_shopper_fee, c.max_approved_fee, c.reimbursement AS approved_reimbursement, c.fee AS client_fee"


def _format_columns(template: str, columns) -> str:
    return ", ".join(template.format(column) for column in columns)


def _matches(table: str) -> str:
    """Build SQL that pairs each wave in ``table`` with its candidate cards by evaluating the rules on each card."""
    return f"""
SELECT * FROM (
    SELECT w.*, c.card_id,
           (c.client_id = w.client_id AND c.survey_id = w.survey_id) IS TRUE AS is_own,
           is_own AND coalesce(c.wave_id, -1) = coalesce(w.wave_id, -1) AS by_wave,
           is_own AND c.n_siblings = 1 AS by_only_card,
           is_own AND EXISTS (FROM match_overrides o WHERE o.scope = 'wave' AND o.card_id = c.card_id
               AND o.client_id = w.client_id AND o.survey_id = w.survey_id AND o.wave_id = w.wave_id)
               AS by_wave_override,
           EXISTS (FROM match_overrides o WHERE o.scope = 'client' AND o.card_id = c.card_id
               AND o.client_id = w.client_id) AS by_client_override
    FROM (SELECT DISTINCT client_id, survey_id, wave_id FROM {table}) w
    JOIN (SELECT client_id, card_id FROM rate_cards UNION SELECT client_id, card_id FROM match_overrides) tried
        ON tried.client_id = w.client_id
    JOIN (SELECT *, count(*) OVER (PARTITION BY client_id, survey_id) AS n_siblings FROM rate_cards) c
        ON c.card_id = tried.card_id
) WHERE by_wave OR by_only_card OR by_wave_override OR by_client_override"""


_WAVE_JOIN_CONDITION = " AND ".join(
    f"m.{key} IS NOT DISTINCT FROM j.{key}"
    for key in ("client_id", "survey_id", "wave_id")
)


def _build_best_card_sql(table: str) -> str:
    return f"""
SELECT j.*, (SELECT min(m.card_id) FROM ({_matches(table)}) m WHERE {_WAVE_JOIN_CONDITION}) AS best_card FROM {table} j"""


def _build_job_rows_sql(table: str, within: str = "") -> str:
    """Build SQL that selects the priced, deduplicated row the load would store for each job in ``table``."""
    return f"""
SELECT {within} j.job_id, c.card_id,
       j.* EXCLUDE ({within} job_id, best_card)
           REPLACE (phone1[:20] AS phone1, phone2[:20] AS phone2, shopper_state[:30] AS shopper_state),
       {_FEE_COLUMNS}
FROM ({_build_best_card_sql(table)}) j LEFT JOIN rate_cards c ON c.card_id = j.best_card
QUALIFY row_number() OVER (
    PARTITION BY {within} j.job_id ORDER BY best_card NULLS FIRST, {_format_columns("j.{} NULLS FIRST", EXPORT_COLUMNS)}) = 1"""


def _build_latest_reports_sql(table: str, columns) -> str:
    return f"""
SELECT *, count(*) OVER (PARTITION BY job_id) AS n_copies FROM {table} WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY report_date DESC NULLS LAST, {_format_columns("{} NULLS LAST", columns)}) = 1"""


LOAD_NEW_JOBS_SQL = f"""
FROM ({_build_job_rows_sql("job_export")}) ANTI JOIN (FROM loaded_jobs WHERE due_date > {_LOOKBACK_CUTOFF}) USING (job_id)"""

JOB_LOAD_EXACTLY_ONCE_SQL = f"""
FROM ({_build_job_rows_sql("job_export")}) ANTI JOIN loaded_jobs USING (job_id) WHERE job_id IS NOT NULL"""

JOB_LOAD_RERUN_SQL = f"""
WITH added AS ({LOAD_NEW_JOBS_SQL}),
counts AS (
    SELECT job_id,
           (SELECT count(*) FROM loaded_jobs s WHERE s.job_id IS NOT DISTINCT FROM e.job_id) AS stored_before,
           (SELECT count(*) FROM added a WHERE a.job_id IS NOT DISTINCT FROM e.job_id) AS by_first,
           (SELECT count(*) FROM added a WHERE a.job_id IS NOT DISTINCT FROM e.job_id
               AND (a.job_id IS NULL OR a.due_date IS NULL OR a.due_date <= {_LOOKBACK_CUTOFF})) AS by_second
    FROM (SELECT DISTINCT job_id FROM job_export) e
)
SELECT job_id, stored_before, stored_before + by_first AS stored_after_first,
       stored_before + by_first + by_second AS stored_after_second
FROM counts"""

JOB_LOAD_BACKFILL_SQL = f"""
WITH RECURSIVE offers AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY exported_at) AS turn
    FROM ({_build_job_rows_sql("export_archive", "exported_at,")})
),
replay AS (
    SELECT job_id, turn, true AS appended, due_date AS stored_due FROM offers WHERE turn = 1
    UNION ALL
    SELECT o.job_id, o.turn, (r.stored_due > (o.exported_at::DATE - 94)::TIMESTAMP) IS NOT TRUE AS gets_in,
           if(gets_in, greatest(r.stored_due, o.due_date), r.stored_due)
    FROM replay r JOIN offers o ON o.job_id = r.job_id AND o.turn = r.turn + 1
)
SELECT o.* EXCLUDE (turn) FROM offers o LEFT JOIN replay r ON r.job_id = o.job_id AND r.turn = o.turn
WHERE o.job_id IS NULL OR r.appended"""

CARD_MATCH_CANDIDATES_SQL = f"""
SELECT j.*, m.card_id,
       {_format_columns("m.{0} IS TRUE AS {0}", ("by_wave", "by_only_card", "by_wave_override", "by_client_override"))}
FROM (SELECT DISTINCT job_id, client_id, survey_id, wave_id FROM job_export) j
LEFT JOIN ({_matches("job_export")}) m ON {_WAVE_JOIN_CONDITION}"""

RATE_CARD_GAPS_SQL = f"""
SELECT client_id, survey_id, wave_id, count(*) AS n_rows, count(DISTINCT job_id) AS n_jobs, min(due_date) AS first_due,
       CASE WHEN client_id IS NULL OR survey_id IS NULL THEN 'missing_key'
            WHEN EXISTS (FROM rate_cards c WHERE c.client_id = g.client_id AND c.survey_id = g.survey_id) THEN 'no_wave'
            ELSE 'no_card' END AS reason
FROM ({_build_best_card_sql("job_export")}) g WHERE best_card IS NULL GROUP BY client_id, survey_id, wave_id"""

SHADOWED_RATE_CARDS_SQL = """
SELECT card_id, first(card_id) OVER wave AS winner_card_id, count(*) OVER wave AS n_cards,
       fees IS DISTINCT FROM first(fees) OVER wave AS fees_differ
FROM (SELECT *, [approved_shopper_fee, max_approved_fee, reimbursement, fee] AS fees FROM rate_cards)
WHERE client_id IS NOT NULL AND survey_id IS NOT NULL
WINDOW wave AS (PARTITION BY client_id, survey_id, coalesce(wave_id, -1) ORDER BY card_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY card_id <> winner_card_id"""

OVERRIDE_AUDIT_SQL = f"""
WITH rules AS (
    SELECT DISTINCT o.*,
           CASE WHEN c.card_id IS NULL THEN 'no_card'
                WHEN o.scope = 'wave' AND (c.client_id = o.client_id AND c.survey_id = o.survey_id) IS NOT TRUE
                    THEN 'foreign_card'
                ELSE 'active' END AS state
    FROM match_overrides o LEFT JOIN rate_cards c ON c.card_id = o.card_id WHERE o.scope IN ('wave', 'client')
)
SELECT r.*, count(j.client_id) AS n_rows, count(*) FILTER (state = 'active' AND j.best_card = r.card_id) AS n_won
FROM rules r LEFT JOIN ({_build_best_card_sql("job_export")}) j
    ON j.client_id = r.client_id AND (r.scope = 'client' OR j.survey_id = r.survey_id AND j.wave_id = r.wave_id)
GROUP BY ALL"""

FEE_DRIFT_SQL = """
SELECT j.card_id, c.card_id IS NOT NULL AS card_exists, count(*) AS n_rows,
       count(*) FILTER (c.card_id IS NULL
           OR [j.approved_shopper_fee, j.max_approved_fee, j.approved_reimbursement, j.client_fee]
              IS DISTINCT FROM [c.approved_shopper_fee, c.max_approved_fee, c.reimbursement, c.fee]) AS n_stale,
       sum(c.fee::DECIMAL(38, 2) - j.client_fee) AS client_fee_gap
FROM loaded_jobs j LEFT JOIN rate_cards c ON c.card_id = j.card_id
WHERE j.card_id IS NOT NULL GROUP BY ALL HAVING n_stale > 0"""

LOAD_GUARD_PREVIEW_SQL = f"""
SELECT client_id, count(DISTINCT job_id) FILTER (n_recent IS NULL) AS n_new,
       count(DISTINCT job_id) FILTER (n_recent > 0) AS n_held,
       count(DISTINCT job_id) FILTER (n_recent = 0) AS n_reloaded,
       count(*) FILTER (job_id IS NULL) AS n_without_id
FROM job_export
LEFT JOIN (SELECT job_id, count(*) FILTER (due_date > {_LOOKBACK_CUTOFF}) AS n_recent FROM loaded_jobs GROUP BY job_id)
    USING (job_id)
GROUP BY client_id"""

EXPORT_DUPLICATE_CONFLICTS_SQL = f"""
SELECT job_id, count(*) AS n_rows, count(DISTINCT e) AS n_versions,
       concat_ws(',', {_format_columns("CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END", EXPORT_COLUMNS)}) AS differing
FROM job_export e WHERE job_id IS NOT NULL GROUP BY job_id HAVING n_rows > 1"""

TRUNCATED_CONTACTS_SQL = " UNION ALL ".join(
    f"SELECT job_id, '{name}' AS field, {name}[:{width}] AS kept, {name}[{width + 1}:] AS lost "
    f"FROM job_export WHERE length({name}) > {width}"
    for name, width in (("phone1", 20), ("phone2", 20), ("shopper_state", 30))
)

EXPORT_RECONCILIATION_SQL = f"""
WITH exported AS (SELECT job_id, count(*) AS n FROM job_export GROUP BY job_id),
kept AS (SELECT job_id, count(*) AS n, max(due_date) AS last_due FROM loaded_jobs GROUP BY job_id),
agreeing AS (
    SELECT job_id, lower(rtrim(job_status, ' ')), due_date, job_pay FROM job_export
    INTERSECT SELECT job_id, lower(rtrim(job_status, ' ')), due_date, job_pay FROM loaded_jobs
)
SELECT job_id, CASE WHEN s.n IS NULL THEN 'not_loaded' WHEN e.n IS NULL THEN 'vanished' ELSE 'stale' END AS state,
       coalesce(e.n, 0) AS n_exported, coalesce(s.n, 0) AS n_stored
FROM exported e FULL JOIN kept s USING (job_id)
WHERE (e.n IS NOT NULL OR s.last_due > {_LOOKBACK_CUTOFF})
  AND job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM agreeing WHERE job_id IS NOT NULL)"""

REPRICE_UNMATCHED_JOBS_SQL = f"""
SELECT j.job_id, j.client_id, j.survey_id, j.wave_id, c.card_id, {_FEE_COLUMNS}
FROM ({_build_best_card_sql("loaded_jobs")}) j JOIN rate_cards c ON c.card_id = j.best_card WHERE j.card_id IS NULL"""

JOBS_UPSERT_SQL = f"""
WITH news AS ({_build_latest_reports_sql("job_export", EXPORT_COLUMNS)})
SELECT job_id, s.card_id, n.job_status, n.report_date, n.job_date, n.due_date, s.client_fee,
       if((s.job_status, s.report_date, s.job_date, s.due_date)
          IS DISTINCT FROM (n.job_status, n.report_date, n.job_date, n.due_date), 'updated', 'unchanged') AS change
FROM loaded_jobs s JOIN news n USING (job_id)
UNION ALL
SELECT job_id, card_id, job_status, report_date, job_date, due_date, client_fee, 'unchanged'
FROM loaded_jobs ANTI JOIN news USING (job_id)
UNION ALL
SELECT job_id, NULL, job_status, report_date, job_date, due_date, NULL, 'inserted'
FROM news ANTI JOIN loaded_jobs USING (job_id)"""

JOBS_DEDUPLICATE_SQL = _build_latest_reports_sql("loaded_jobs", JOB_COLUMNS)

OVERPAID_JOBS_SQL = """
SELECT DISTINCT job_id, card_id, client_id, scheduler_mgr_id,
       greatest(0, coalesce(job_pay, 0)::DECIMAL(38, 2) + coalesce(bonus_pay, 0) - max_approved_fee) AS pay_excess,
       greatest(0, coalesce(job_exp, 0)::DECIMAL(38, 2) - approved_reimbursement) AS expense_excess
FROM loaded_jobs WHERE pay_excess > 0 OR expense_excess > 0"""

CLIENT_MARGINS_SQL = f"""
WITH finished AS (
    SELECT client_id, date_trunc('month', job_date)::DATE AS month, client_fee,
           coalesce(list_sum([job_pay, bonus_pay, job_exp, sp_exp]), 0) AS owed
    FROM ({JOBS_DEDUPLICATE_SQL})
    WHERE lower(rtrim(job_status, ' ')) IN ('finalized', 'client finalized', 'emailed', 'locked')
)
SELECT CASE grouping(client_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'client' ELSE 'all' END AS level,
       client_id, month, count(*) AS n_jobs, count(*) - count(client_fee) AS n_unpriced,
       coalesce(sum(client_fee), 0) AS billed, sum(owed) AS cost, billed - cost AS margin
FROM finished GROUP BY ROLLUP (client_id, month) HAVING n_jobs > 0"""

EXPORT_CHANGE_FEED_SQL = f"""
WITH exports AS (
    SELECT exported_at, lead(exported_at) OVER (ORDER BY exported_at) AS next_at
    FROM (SELECT DISTINCT exported_at FROM export_archive)
),
listed AS (
    SELECT exported_at, job_id, list_sort(list(DISTINCT ({_format_columns("{}", EXPORT_COLUMNS)}))) AS versions
    FROM export_archive WHERE job_id IS NOT NULL GROUP BY ALL
),
previous AS (
    SELECT next_at AS exported_at, job_id, versions FROM listed JOIN exports USING (exported_at)
    WHERE next_at IS NOT NULL
)
SELECT exported_at, job_id,
       CASE WHEN p.versions IS NULL THEN 'added' WHEN l.versions IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM listed l FULL JOIN previous p USING (exported_at, job_id) WHERE l.versions IS DISTINCT FROM p.versions"""

JOB_STATUS_HISTORY_SQL = """
WITH sightings AS (
    SELECT job_id, exported_at, min(lower(rtrim(job_status, ' '))) AS status
    FROM export_archive WHERE job_id IS NOT NULL AND job_status IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY exported_at)
              - row_number() OVER (PARTITION BY job_id, status ORDER BY exported_at) AS stretch
    FROM sightings
)
SELECT job_id, status, min(exported_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from) AS valid_to, count(*) AS n_exports
FROM numbered GROUP BY job_id, status, stretch"""

# Individual steps of the job load.

CARD_FEES_SQL = f"SELECT card_id, {_FEE_COLUMNS} FROM rate_cards c"

CARD_WAVES_SQL = (
    "SELECT card_id, wave_id, coalesce(wave_id, -1) AS compared_wave FROM rate_cards"
)

SINGLE_CARD_SURVEYS_SQL = """
SELECT client_id, survey_id, card_id FROM rate_cards QUALIFY count(*) OVER (PARTITION BY client_id, survey_id) = 1"""

OFFERED_CARDS_SQL = f"""
SELECT j.job_id, j.client_id, j.survey_id, j.wave_id, m.card_id
FROM job_export j LEFT JOIN ({_matches("job_export")}) m ON {_WAVE_JOIN_CONDITION}"""

OFFERED_BY_WAVE_SQL = f"{OFFERED_CARDS_SQL} WHERE by_wave"

OFFERED_AS_ONLY_CARD_SQL = f"{OFFERED_CARDS_SQL} WHERE by_only_card"

OFFERED_BY_WAVE_OVERRIDE_SQL = f"{OFFERED_CARDS_SQL} WHERE by_wave_override"

OFFERED_BY_CLIENT_OVERRIDE_SQL = f"{OFFERED_CARDS_SQL} WHERE by_client_override"

FIRST_JOB_LOAD_SQL = _build_job_rows_sql("job_export")

CHOSEN_CARDS_SQL = (
    f"SELECT job_id, client_id, survey_id, wave_id, card_id FROM ({FIRST_JOB_LOAD_SQL})"
)

UNGUARDED_ROWS_SQL = f"FROM job_export ANTI JOIN (FROM loaded_jobs WHERE due_date > {_LOOKBACK_CUTOFF}) USING (job_id)"

STORED_CONTACTS_SQL = """
SELECT job_id, phone1[:20] AS phone1, phone2[:20] AS phone2, shopper_state[:30] AS shopper_state FROM job_export"""

JOBS_DUE_PER_DAY_SQL = f"""
SELECT due_date::DATE AS due_day, count(*) AS n_rows, count(*) FILTER (due_date > {_LOOKBACK_CUTOFF}) AS n_guarding
FROM loaded_jobs GROUP BY due_day"""
