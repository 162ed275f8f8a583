"""Plain DuckDB SQL for the import jobs that do not need to parse files."""

_ENTRIES = "(SELECT *, concat(if(is_remote, remote_path, file_path), file_name) AS source_path FROM import_manifest)"

MANIFEST_SOURCES_SQL = rf"""
SELECT import_id, source_path, if(lower(file_type) IN ('xlsx', 'xls'), 'workbook', 'csv') AS reader,
       regexp_replace(regexp_split_to_array(file_name, '[/\\]')[-1], '\.[^.]*$', '') AS stem,
       coalesce(sql_before, '') <> '' AS has_pre_sql, coalesce(sql_after, '') <> '' AS has_post_sql,
       source_path IN (SELECT path FROM landing_files) AS source_exists,
       EXISTS (FROM target_columns WHERE table_name = target_table) AS target_exists
FROM {_ENTRIES}"""

LANDING_INVENTORY_SQL = f"""
SELECT path, octet_length(content) AS n_bytes, (SELECT count(*) FROM {_ENTRIES} WHERE source_path = path) AS n_entries,
       nullif(first(path) OVER (PARTITION BY content ORDER BY modified_at, path), path) AS copy_of
FROM landing_files"""

REMOTE_FILE_FETCH_SQL = f"""
SELECT import_id, concat(file_path, file_name) AS local_path, if(path IS NULL, 'missing', 'fetched') AS status,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM {_ENTRIES} LEFT JOIN landing_files ON path = source_path WHERE is_remote"""

EXPORT_DATABASE_APPEND_SQL = "SELECT * FROM job_export"

TIMECARD_DATABASE_APPEND_SQL = "SELECT * FROM timecards"

_RESOLVED_ENTRIES = f"import_manifest JOIN ({MANIFEST_SOURCES_SQL}) USING (import_id)"

PLANNED_LOADS_SQL = f"SELECT import_id, name, is_remote, source_path, reader, target_table FROM {_RESOLVED_ENTRIES}"

DECLARED_FILE_TYPES_SQL = f"""
SELECT lower(file_type) AS file_type, reader, count(*) AS n_entries FROM {_RESOLVED_ENTRIES} GROUP BY 1, 2"""

DELIVERED_STEMS_SQL = (
    f"SELECT stem, count(*) AS n_entries FROM {_RESOLVED_ENTRIES} GROUP BY stem"
)

HOOK_USAGE_SQL = f"SELECT target_table, has_pre_sql, has_post_sql, count(*) AS n_entries FROM {_RESOLVED_ENTRIES} GROUP BY ALL"

SPECIMEN_ROW_SQL = "FROM rate_cards ORDER BY card_id LIMIT 1"
