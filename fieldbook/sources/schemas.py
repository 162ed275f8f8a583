"""Source table schemas. Each table is stored in the data folder as ``<name>.parquet``."""

from __future__ import annotations

MONEY = "decimal(18,2)"

EXPORT_COLUMNS = {
    "job_id": "bigint",
    "client_id": "bigint",
    "survey_id": "bigint",
    "wave_id": "bigint",
    "report_date": "timestamp_ntz",
    "job_date": "timestamp_ntz",
    "due_date": "timestamp_ntz",
    "job_status": "string",
    "shopper_fname": "string",
    "shopper_lname": "string",
    "status_label": "string",
    "job_pay": MONEY,
    "bonus_pay": MONEY,
    "job_exp": MONEY,
    "sp_exp": MONEY,
    "scheduler_mgr_id": "bigint",
    "user_loc_id": "bigint",
    "shopper_id": "bigint",
    "phone1": "string",
    "phone2": "string",
    "shopper_state": "string",
    "shopper_zip": "string",
    "loc_zip": "string",
}

# Maps each fee column of a stored job to the rate card column it is copied from.
FEE_SOURCES = {
    "approved_shopper_fee": "approved_shopper_fee",
    "max_approved_fee": "max_approved_fee",
    "approved_reimbursement": "reimbursement",
    "client_fee": "fee",
}

JOB_COLUMNS = (
    {"job_id": "bigint", "card_id": "bigint"}
    | EXPORT_COLUMNS
    | dict.fromkeys(FEE_SOURCES, MONEY)
)

COLUMNS = {
    "job_export": EXPORT_COLUMNS,
    "export_archive": {"exported_at": "timestamp_ntz"} | EXPORT_COLUMNS,
    "loaded_jobs": JOB_COLUMNS,
    "timecards": {
        "job_id": "bigint",
        "mgr_id": "bigint",
        "in_stamp": "timestamp_ntz",
        "out_stamp": "timestamp_ntz",
    },
    "managers": {
        "mgr_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "is_reviewer": "int",
    },
    "rate_cards": {
        "card_id": "bigint",
        "client_id": "bigint",
        "survey_id": "bigint",
        "wave_id": "bigint",
        "approved_shopper_fee": MONEY,
        "max_approved_fee": MONEY,
        "reimbursement": MONEY,
        "fee": MONEY,
        "est_minutes": "decimal(9,2)",
        "release_flag": "int",
        "rollup_type": "string",
    },
    "match_overrides": {
        "scope": "string",
        "client_id": "bigint",
        "survey_id": "bigint",
        "wave_id": "bigint",
        "card_id": "bigint",
    },
    "import_manifest": {
        "import_id": "bigint",
        "name": "string",
        "file_name": "string",
        "file_path": "string",
        "file_type": "string",
        "is_remote": "boolean",
        "remote_path": "string",
        "target_table": "string",
        "sql_before": "string",
        "sql_after": "string",
    },
    "landing_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "corrected_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "target_columns": {
        "table_name": "string",
        "ordinal": "int",
        "column_name": "string",
        "data_type": "string",
        "max_length": "int",
        "is_nullable": "boolean",
        "default_value": "string",
    },
    "load_audit": {
        "run_id": "string",
        "seq": "bigint",
        "logged_at": "timestamp_ntz",
        "name": "string",
        "file_name": "string",
        "stage": "string",
        "n_rows": "bigint",
    },
    "load_errors": {
        "run_id": "string",
        "file_name": "string",
        "stage": "string",
        "row_index": "bigint",
        "source": "string",
        "message": "string",
        "raw_record": "string",
    },
}


def get_schema_ddl(name: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
