"""Match jobs to the rate cards that price them.

Four rules produce candidate cards for a job. They have equal priority: the lowest card id is selected.

``by_wave``
    The card has the job's client, survey and wave. A null wave and -1 are treated as equal.
``by_only_card``
    The card is the only one for the job's client and survey, regardless of its wave.
``by_wave_override``
    An override assigns the card to the job's wave, and the card has the job's client and survey.
``by_client_override``
    An override assigns the card to the job's client, regardless of the card's own keys.

The rules share no equality predicate, so combining them in one join condition would compare every job
with every card. Instead, each rule is encoded as a join key, which allows a single equi-join. The join
runs on the distinct waves rather than on individual jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import lookup, union_all
from fieldbook.settings import NO_WAVE
from fieldbook.sources.schemas import FEE_SOURCES
from fieldbook.sources.tables import current_tables, read_tables
from fieldbook.sources.warehouse import Warehouse

WAVE_KEY = ["client_id", "survey_id", "wave_id"]
WAVE_MATCH_EXPR = f"coalesce(wave_id, {NO_WAVE})"
CARD_AND_FEE_COLUMNS = [f"price.{name}" for name in ("card_id", *FEE_SOURCES)]

# Each rule's join key expressions for client, survey and wave. Ignored fields are 0 on both sides.
MATCH_RULES = {
    "by_wave": ("client_id", "survey_id", WAVE_MATCH_EXPR),
    "by_only_card": ("client_id", "survey_id", "0L"),
    "by_wave_override": ("client_id", "survey_id", "wave_id"),
    "by_client_override": ("client_id", "0L", "0L"),
}

_MATCH_KEY = ["rule", "rule_client", "rule_survey", "rule_wave"]


def _build_match_key(rule: str) -> list[str]:
    return [
        f"{expr} AS {name}"
        for name, expr in zip(_MATCH_KEY, (f"'{rule}'", *MATCH_RULES[rule]))
    ]


def build_card_prices(rate_cards: DataFrame) -> DataFrame:
    """Return each card's keys and a ``price`` struct of its id, keys and fees, using job table column names.

    Structs compare field by field and the id comes first, so the minimum ``price`` has the lowest card id.
    Source data may contain duplicate card ids; those are ordered by their keys and then by their fees.
    """
    fees_sql = ", ".join(f"{source} AS {fee}" for fee, source in FEE_SOURCES.items())
    return rate_cards.selectExpr(
        "card_id",
        *WAVE_KEY,
        f"struct(card_id, {', '.join(WAVE_KEY)}, {fees_sql}) AS price",
    )


def get_single_card_surveys(rate_cards: DataFrame) -> DataFrame:
    """Return the client and survey pairs that have exactly one card, with that card's ``price``."""
    cards_by_survey = build_card_prices(rate_cards).groupBy("client_id", "survey_id")
    return (
        cards_by_survey.agg(F.min("price").alias("price"), F.count("*").alias("n"))
        .where("n = 1")
        .drop("n")
    )


def build_candidate_prices(rate_cards: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return every candidate ``price`` for each ``rule``, with the join key used to match it to jobs."""
    cards = build_card_prices(rate_cards)
    wave_override_keys = ["card_id", "client_id", "survey_id"]
    candidates_by_rule = {
        "by_wave": cards,
        "by_only_card": get_single_card_surveys(rate_cards),
        "by_wave_override": overrides.where("scope = 'wave'").join(
            cards.drop("wave_id"), wave_override_keys
        ),
        "by_client_override": overrides.where("scope = 'client'").join(
            cards.drop(*WAVE_KEY), "card_id"
        ),
    }
    return union_all(
        df.selectExpr(*_build_match_key(rule), "price")
        for rule, df in candidates_by_rule.items()
    )


def build_price_list(rate_cards: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build the pricing lookup table, keeping the candidate with the lowest card id per join key."""
    return (
        build_candidate_prices(rate_cards, overrides)
        .groupBy(*_MATCH_KEY)
        .agg(F.min("price").alias("price"))
    )


def read_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_price_list(
        *read_tables(spark, data_dir, "rate_cards", "match_overrides")
    )


def read_current_price_list(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Build the price list from the warehouse's cards and overrides, falling back to ``data_dir`` for missing tables."""
    return build_price_list(
        *current_tables(warehouse, data_dir, "rate_cards", "match_overrides")
    )


def _match_candidates_to_waves(
    jobs: DataFrame, candidate_prices: DataFrame
) -> DataFrame:
    keys_sql = ", ".join(
        f"struct({', '.join(_build_match_key(rule))})" for rule in MATCH_RULES
    )
    waves = jobs.select(*WAVE_KEY).distinct()
    return lookup(
        waves.selectExpr("*", f"inline(array({keys_sql}))"),
        candidate_prices,
        _MATCH_KEY,
        "inner",
    )


def with_candidates(jobs: DataFrame, candidate_prices: DataFrame) -> DataFrame:
    """Join each row to its candidate cards, with a flag per rule. Unmatched rows appear once with a null ``card_id``."""
    rule_flags = [F.expr(f"bool_or(rule = '{rule}') AS {rule}") for rule in MATCH_RULES]
    candidates = (
        _match_candidates_to_waves(jobs, candidate_prices)
        .groupBy(*WAVE_KEY, "price.card_id")
        .agg(*rule_flags)
    )
    return lookup(jobs, candidates, WAVE_KEY, nulls_match=True).fillna(
        False, list(MATCH_RULES)
    )


def with_prices(jobs: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``card_id`` and fees from the output of :func:`build_price_list`. They are null for unmatched rows."""
    best_matches = (
        _match_candidates_to_waves(jobs, prices)
        .groupBy(*WAVE_KEY)
        .agg(F.min("price").alias("price"))
    )
    return lookup(
        jobs,
        best_matches.select(*WAVE_KEY, *CARD_AND_FEE_COLUMNS),
        WAVE_KEY,
        nulls_match=True,
    )


def card_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate card for each exported job, with the rules that matched it."""
    job_export, rate_cards, overrides = read_tables(
        spark, data_dir, "job_export", "rate_cards", "match_overrides"
    )
    return with_candidates(
        job_export.select("job_id", *WAVE_KEY).distinct(),
        build_candidate_prices(rate_cards, overrides),
    )
