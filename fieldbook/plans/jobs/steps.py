"""Individual steps of the job load, for debugging how a job was matched, priced and stored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_day
from fieldbook.plans.jobs import load, matching
from fieldbook.plans.jobs.matching import WAVE_KEY
from fieldbook.settings import AS_OF, CONTACT_WIDTHS
from fieldbook.sources.tables import read_table, read_tables
from fieldbook.sources.warehouse import Warehouse


def card_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees that each rate card assigns to a stored job."""
    return matching.build_card_prices(read_table(spark, data_dir, "rate_cards")).select(
        matching.CARD_AND_FEE_COLUMNS
    )


def card_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw wave id and the normalized value used for matching."""
    rate_cards = read_table(spark, data_dir, "rate_cards")
    return rate_cards.selectExpr(
        "card_id", "wave_id", f"{matching.WAVE_MATCH_EXPR} AS compared_wave"
    )


def single_card_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client and survey pairs with exactly one card, which applies to all their waves."""
    surveys = matching.get_single_card_surveys(
        read_table(spark, data_dir, "rate_cards")
    )
    return surveys.select("client_id", "survey_id", "price.card_id")


def _get_candidates(spark: SparkSession, data_dir: str, *rules: str) -> DataFrame:
    job_export, rate_cards, overrides = read_tables(spark, data_dir, *load.LOAD_TABLES)
    candidate_prices = matching.build_candidate_prices(rate_cards, overrides).where(
        F.col("rule").isin(*rules)
    )
    return matching.with_candidates(
        job_export.select("job_id", *WAVE_KEY), candidate_prices
    ).drop(*matching.MATCH_RULES)


def candidate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's candidate cards from all rules, or a null ``card_id`` if none match."""
    return _get_candidates(spark, data_dir, *matching.MATCH_RULES)


def candidates_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that match a card on client, survey and wave."""
    return _get_candidates(spark, data_dir, "by_wave").where("card_id IS NOT NULL")


def candidates_by_only_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows whose client and survey have exactly one card."""
    return _get_candidates(spark, data_dir, "by_only_card").where("card_id IS NOT NULL")


def candidates_by_wave_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that match a card through a wave override."""
    return _get_candidates(spark, data_dir, "by_wave_override").where(
        "card_id IS NOT NULL"
    )


def candidates_by_client_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that match a card through a client override."""
    return _get_candidates(spark, data_dir, "by_client_override").where(
        "card_id IS NOT NULL"
    )


def _build_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    job_export = read_table(spark, data_dir, "job_export")
    prices = matching.read_price_list(spark, data_dir)
    return load.deduplicate_priced_jobs(matching.with_prices(job_export, prices))


def chosen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wave and card that would be stored for each exported job."""
    return _build_job_rows(spark, data_dir).select("job_id", *WAVE_KEY, "card_id")


def loadable_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the export rows whose ``job_id`` is not already stored within the lookback window."""
    return load.exclude_recently_due_jobs(
        *read_tables(spark, data_dir, "job_export", "loaded_jobs"), as_of
    )


def jobs_due_per_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count stored rows per due day, in total and within the duplicate check's lookback window."""
    jobs_by_day = read_table(spark, data_dir, "loaded_jobs").groupBy(
        truncate_to_day("due_date").alias("due_day")
    )
    return jobs_by_day.agg(
        F.count("*").alias("n_rows"),
        F.count_if(load.is_recently_due(as_of)).alias("n_guarding"),
    )


def stored_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's phone numbers and state, truncated to the job table's column widths."""
    return load.truncate_contact_columns(
        read_table(spark, data_dir, "job_export")
    ).select("job_id", *CONTACT_WIDTHS)


def initial_job_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and load every exported job into an empty scratch table, and return the loaded rows."""
    with Warehouse.scratch(spark).change() as txn:
        txn.create(load.JOB_TABLE, read_table(spark, data_dir, load.JOB_TABLE).schema)
        return load.JOBS.append(txn, _build_job_rows(spark, data_dir))
