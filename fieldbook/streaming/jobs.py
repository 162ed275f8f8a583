"""Incremental job pricing and state tracking from a stream of exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import lookup, drop_nulls
from fieldbook.plans.jobs.load import UNIDENTIFIED_EXPORT_TABLE, is_recently_due
from fieldbook.plans.jobs.matching import WAVE_KEY, build_price_list, with_prices
from fieldbook.runtime import checkpoint, materialize, run_concurrently
from fieldbook.settings import AS_OF, LOOKBACK_DAYS
from fieldbook.sources.tables import current_tables
from fieldbook.sources.warehouse import Transaction, Warehouse
from fieldbook.streaming.inputs import replay
from fieldbook.streaming.live_tables import LiveTable, StreamJob, make_append_only_table

STATE_COLUMNS = ("job_status", "due_date", "job_pay")


def _deduplicate_by_lowest_card_id(priced: DataFrame) -> DataFrame:
    return first_per_key(priced, ["job_id"], [F.asc_nulls_first("card_id")])


def _merge_job_states(states: DataFrame) -> DataFrame:
    # Subtracting last_seen from a fixed timestamp sorts the latest export first. Structs sort nulls
    # first, so the IS NULL flags make ties prefer non-null values.
    tie_breakers = ", ".join(f"{column} IS NULL, {column}" for column in STATE_COLUMNS)
    latest = F.expr(
        f"min(struct(TIMESTAMP_NTZ '2000-01-01' - last_seen, {tie_breakers}))"
    )
    return states.groupBy("job_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[latest[column].alias(column) for column in STATE_COLUMNS],
    )


NEW_JOBS = LiveTable("new_jobs", _deduplicate_by_lowest_card_id)
QUARANTINED_EXPORTS = make_append_only_table(UNIDENTIFIED_EXPORT_TABLE)
JOB_STATES = LiveTable("job_states", _merge_job_states)


def price_new_jobs(
    export_stream: DataFrame,
    stored: DataFrame,
    rate_cards: DataFrame,
    overrides: DataFrame,
    as_of: datetime,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> StreamJob:
    """Maintain the rate card and fees of each streamed job, excluding jobs in ``stored`` with a recent due date.

    As in the batch load, jobs are deduplicated by lowest card ID with nulls first, so a later row can
    change the price. Rows with a null job ID go to a quarantine table.
    """
    existing_ids_df = materialize(
        stored.where(is_recently_due(as_of, lookback_days)).select("job_id").distinct(),
        "held",
    )
    prices_df = materialize(build_price_list(rate_cards, overrides), "prices")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        priced_df = with_prices(
            drop_nulls(batch_df, "job_id").drop("whole_row"), prices_df
        )
        run_concurrently(
            txn.spark,
            lambda: NEW_JOBS.upsert(
                txn,
                lookup(priced_df, existing_ids_df, ["job_id"], "left_anti").drop(
                    *WAVE_KEY
                ),
            ),
            lambda: QUARANTINED_EXPORTS.add(
                txn, batch_df.where("job_id IS NULL").select("whole_row.*")
            ),
        )

    projected_df = export_stream.selectExpr(
        "job_id", *WAVE_KEY, "if(job_id IS NULL, struct(*), NULL) AS whole_row"
    )
    return StreamJob(projected_df, NEW_JOBS, apply_batch)


def track_job_states(archive_stream: DataFrame) -> StreamJob:
    """Track each job's first and last export timestamps, and its state in its latest export."""
    states_df = drop_nulls(archive_stream, "job_id").selectExpr(
        "job_id",
        "exported_at AS first_seen",
        "exported_at AS last_seen",
        *STATE_COLUMNS,
    )
    return StreamJob(states_df, JOB_STATES)


def stream_job_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay the export through :func:`price_new_jobs` and return the table of new jobs."""
    warehouse = warehouse or Warehouse.scratch(spark)
    static_dfs = current_tables(
        warehouse, data_dir, "loaded_jobs", "rate_cards", "match_overrides"
    )
    return price_new_jobs(
        replay(warehouse, data_dir, "job_export"), *static_dfs, as_of
    ).catch_up(warehouse)


def stream_job_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the archive through :func:`track_job_states` and return the job states."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return track_job_states(replay(warehouse, data_dir, "export_archive")).catch_up(
        warehouse
    )
