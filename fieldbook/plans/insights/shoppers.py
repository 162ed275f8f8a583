"""Count distinct shoppers and detect possible duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_month
from fieldbook.functions.measures import SKETCH_BITS
from fieldbook.operators.components import with_component
from fieldbook.operators.joins import lookup, union_all, drop_nulls
from fieldbook.plans.jobs.finance import rollup_by_client_and_month
from fieldbook.runtime import materialize
from fieldbook.sources.tables import read_tables

# Ten digits that are not all the same; anything else is a placeholder or cannot be compared.
PHONE_NUMBER_PATTERN = r"\A(?!(\d)\1{9})\d{10}\z"


def _read_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_nulls(
        union_all(read_tables(spark, data_dir, "job_export", "loaded_jobs")),
        "shopper_id",
    )


def distinct_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shopper counts per client and month, per client and overall.

    One theta sketch is built per client and month, and the subtotals are unions of those sketches.
    """
    monthly_sketches = (
        drop_nulls(_read_all_jobs(spark, data_dir), "client_id", "job_date")
        .groupBy("client_id", truncate_to_month("job_date").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("shopper_id", SKETCH_BITS).alias("sketch"),
        )
    )
    approx_shopper_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_BITS)
    )
    return rollup_by_client_and_month(
        monthly_sketches,
        F.sum("n").alias("n_rows"),
        approx_shopper_count.alias("shoppers"),
    )


def shopper_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that share phone numbers, labeled by their lowest shopper ID.

    Each account is linked only to the lowest shopper ID for each of its numbers. This gives the same
    components as linking all pairs, with just one edge per account and shared number.
    """
    contacts = _read_all_jobs(spark, data_dir).select(
        "shopper_id", F.explode(F.array("phone1", "phone2")).alias("phone")
    )
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone_numbers = contacts.distinct().select(
        "shopper_id", F.when(digits.rlike(PHONE_NUMBER_PATTERN), digits).alias("number")
    )
    phone_numbers = materialize(phone_numbers, "numbers")
    shared_numbers = (
        phone_numbers.groupBy("number")
        .agg(F.min("shopper_id").alias("lowest"), F.max("shopper_id").alias("highest"))
        .where("lowest < highest")
    )
    linked_accounts = lookup(
        drop_nulls(phone_numbers, "number"), shared_numbers, ["number"], "inner"
    )
    edges = linked_accounts.select("shopper_id", "lowest").distinct()
    accounts = with_component(
        phone_numbers.select("shopper_id").distinct(), "shopper_id", edges
    )
    groups = accounts.groupBy("component").agg(
        F.min("shopper_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(accounts, groups, ["component"], nulls_match=True).drop("component")
