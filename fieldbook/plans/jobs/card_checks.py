"""Data quality checks for maintainers of rate cards and overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.measures import any_differs, or_zero
from fieldbook.operators.joins import semi_join, lookup, union_all, drop_nulls
from fieldbook.plans.jobs.load import LOAD_TABLES
from fieldbook.plans.jobs.matching import (
    WAVE_MATCH_EXPR,
    WAVE_KEY,
    build_price_list,
    with_prices,
)
from fieldbook.sources.schemas import FEE_SOURCES
from fieldbook.sources.tables import read_table, read_tables

# Join keys for matching export rows to overrides, by override scope.
OVERRIDE_KEYS = {"wave": WAVE_KEY, "client": ["client_id"]}


def rate_card_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waves whose exported jobs would be loaded without fees, with the reason for each."""
    job_export, rate_cards, overrides = read_tables(spark, data_dir, *LOAD_TABLES)
    waves = job_export.groupBy(*WAVE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.min("due_date").alias("first_due"),
    )
    unmatched_waves = with_prices(waves, build_price_list(rate_cards, overrides)).where(
        "card_id IS NULL"
    )
    survey_keys = ["client_id", "survey_id"]
    reason = (
        F.when(F.isnull("client_id") | F.isnull("survey_id"), "missing_key")
        .when(F.isnull("count"), "no_card")
        .otherwise("no_wave")
    )
    return lookup(
        unmatched_waves, rate_cards.groupBy(*survey_keys).count(), survey_keys
    ).select(*waves.columns, reason.alias("reason"))


def shadowed_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate cards shadowed by a card with a lower ID for the same wave, flagging fee differences."""
    rate_cards = read_table(spark, data_dir, "rate_cards")
    fee_columns = FEE_SOURCES.values()
    cards = drop_nulls(rate_cards, "client_id", "survey_id").withColumn(
        "wave_id", F.expr(WAVE_MATCH_EXPR)
    )
    multi_card_waves = (
        cards.groupBy(*WAVE_KEY)
        .agg(
            F.min(F.struct("card_id", *fee_columns)).alias("winner"),
            F.count("*").alias("n_cards"),
        )
        .where("n_cards > 1")
    )
    return (
        lookup(cards, multi_card_waves, WAVE_KEY, "inner")
        .where("card_id <> winner.card_id")
        .select(
            "card_id",
            F.col("winner.card_id").alias("winner_card_id"),
            "n_cards",
            any_differs((fee, f"winner.{fee}") for fee in fee_columns).alias(
                "fees_differ"
            ),
        )
    )


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each override can apply, how many export rows it matches and how many use its card."""
    job_export, rate_cards, overrides = read_tables(spark, data_dir, *LOAD_TABLES)
    waves = semi_join(job_export, overrides, ["client_id"]).groupBy(*WAVE_KEY).count()
    priced_waves = with_prices(
        waves, build_price_list(rate_cards, overrides)
    ).withColumnRenamed("card_id", "winner")
    cards = rate_cards.select(
        "card_id", F.struct("client_id", "survey_id").alias("card")
    )
    state = (
        F.when(F.isnull("card"), "no_card")
        .when(
            F.expr(
                "scope = 'client' OR card.client_id = client_id AND card.survey_id = survey_id"
            ),
            "active",
        )
        .otherwise("foreign_card")
    )
    referenced_cards = semi_join(cards, overrides, ["card_id"])
    override_states = (
        overrides.distinct()
        .join(referenced_cards, "card_id", "left")
        .withColumn("state", state)
    )
    override_matches = union_all(
        override_states.where(F.col("scope") == scope).join(
            priced_waves.groupBy(*keys, "winner").agg(F.sum("count").alias("n")),
            keys,
            "left",
        )
        for scope, keys in OVERRIDE_KEYS.items()
    )
    return override_matches.groupBy(*overrides.columns, "state").agg(
        or_zero(F.sum("n")).alias("n_rows"),
        F.expr("sum(if(state = 'active' AND winner = card_id, n, 0))").alias("n_won"),
    )


def fee_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate cards changed or deleted since their jobs were loaded, with the billing difference."""
    loaded_jobs, rate_cards = read_tables(spark, data_dir, "loaded_jobs", "rate_cards")
    loaded_fees = (
        drop_nulls(loaded_jobs, "card_id")
        .groupBy("card_id", *FEE_SOURCES)
        .agg(F.count("*").alias("n"))
    )
    cards = rate_cards.select("card_id", F.struct(*FEE_SOURCES.values()).alias("card"))
    is_stale = F.isnull("card") | any_differs(
        (fee, f"card.{source}") for fee, source in FEE_SOURCES.items()
    )
    return (
        lookup(loaded_fees, cards, ["card_id"])
        .groupBy("card_id", F.col("card").isNotNull().alias("card_exists"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_stale, F.col("n"))).alias("n_stale"),
            F.expr("sum((card.fee - client_fee) * n)")
            .cast("decimal(38,2)")
            .alias("client_fee_gap"),
        )
        .where("n_stale > 0")
    )
