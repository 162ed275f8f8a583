"""Validate timecards and quarantine those that would distort the scorecard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import stamp
from fieldbook.functions.text import concat_flag_names
from fieldbook.operators.joins import lookup
from fieldbook.runtime import materialize, run_concurrently
from fieldbook.settings import AS_OF
from fieldbook.sources.tables import read_tables
from fieldbook.sources.warehouse import Warehouse

CLEAN_TABLE = "timecards_clean"
QUARANTINE_TABLE = "timecards_quarantine"


def with_validation_errors(
    timecards: DataFrame, managers: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate timecards, adding ``n_copies`` and listing failed checks in ``faults`` (empty if valid)."""
    deduplicated = timecards.groupBy(*timecards.columns).agg(
        F.count("*").alias("n_copies")
    )
    error_conditions = {
        "no_job": F.isnull("job_id"),
        "unknown_manager": F.isnull("on_staff"),
        "no_start": F.isnull("in_stamp"),
        "open": F.isnull("out_stamp"),
        "reversed": F.expr("out_stamp < in_stamp"),
        "too_long": F.expr("out_stamp - in_stamp > INTERVAL 24 HOURS"),
        "future": F.greatest("in_stamp", "out_stamp") > stamp(as_of),
        "repeated": F.col("n_copies") > 1,
    }
    known_managers = managers.select("mgr_id", F.lit(True).alias("on_staff"))
    return lookup(deduplicated, known_managers, ["mgr_id"]).select(
        *deduplicated.columns, concat_flag_names(error_conditions).alias("faults")
    )


def timecard_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the clean and quarantine tables in one transaction, and return the quarantine table.

    A duplicated but otherwise valid timecard is reported in quarantine and also kept once in the clean table.
    """
    timecards, managers = read_tables(spark, data_dir, "timecards", "managers")
    validated = materialize(
        with_validation_errors(timecards, managers, as_of), "timecards"
    )
    clean_timecards = validated.where(F.col("faults").isin("", "repeated")).select(
        *timecards.columns
    )
    with (warehouse or Warehouse.scratch(spark)).change() as transaction:
        run_concurrently(
            spark,
            lambda: transaction.replace(CLEAN_TABLE, clean_timecards),
            lambda: transaction.replace(
                QUARANTINE_TABLE, validated.where(F.col("faults") != "")
            ),
        )
        return transaction.table(QUARANTINE_TABLE)
