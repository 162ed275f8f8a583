"""Time covered by each manager's timecards, with overlapping intervals counted once.

Both reports pre-aggregate by manager and time bucket. Window partition sizes are therefore bounded
by the time range, regardless of how many timecards a shared login has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.clock import SECONDS_PER_DAY, day_bucket_to_date, tick
from fieldbook.operators.joins import drop_nulls
from fieldbook.sources.tables import read_table

SESSION_GAP = "30 MINUTE"


def compute_daily_coverage(timecards: DataFrame) -> DataFrame:
    """Compute booked seconds, net covered seconds and peak concurrent timecards per manager and day."""
    daily_intervals = (
        drop_nulls(timecards, "mgr_id")
        .select(
            "mgr_id",
            tick("in_stamp", "1 SECOND").alias("opens"),
            tick("out_stamp", "1 SECOND").alias("closes"),
        )
        .where("closes > opens")
        .selectExpr(
            "*",
            f"explode(sequence(opens div {SECONDS_PER_DAY}, (closes - 1) div {SECONDS_PER_DAY})) AS day",
        )
    )
    day_start = F.col("day") * SECONDS_PER_DAY
    start_event = F.struct(
        F.greatest("opens", day_start).alias("second"), F.lit(1).alias("step")
    )
    end_event = F.struct(
        F.least("closes", day_start + SECONDS_PER_DAY).alias("second"),
        F.lit(-1).alias("step"),
    )
    deltas = (
        daily_intervals.select(
            "mgr_id", "day", F.inline(F.array(start_event, end_event))
        )
        .groupBy("mgr_id", "day", "second")
        .agg(F.sum("step").alias("step"))
    )
    sweep_window = Window.partitionBy("mgr_id", "day").orderBy("second")
    segments = deltas.withColumns(
        {
            "n_open": F.sum("step").over(
                sweep_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "seconds": F.lead("second").over(sweep_window) - F.col("second"),
        }
    )
    return (
        segments.where("n_open > 0")
        .groupBy("mgr_id", "day")
        .agg(
            F.sum(F.col("seconds") * F.col("n_open")).alias("booked_seconds"),
            F.sum("seconds").alias("net_seconds"),
            F.max("n_open").alias("peak_open"),
        )
        .withColumn("day", day_bucket_to_date(F.col("day")))
    )


def net_worked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manager's daily booked and net worked time to expose double booking."""
    return compute_daily_coverage(read_table(spark, data_dir, "timecards"))


def timecards_to_sessions(timecards: DataFrame) -> DataFrame:
    """Convert each closed timecard with a manager and a non-negative duration into its own session."""
    return timecards.where("mgr_id IS NOT NULL AND out_stamp >= in_stamp").selectExpr(
        "mgr_id",
        "in_stamp AS session_start",
        "out_stamp AS session_end",
        "1L AS n_timecards",
    )


def merge_sessions(sessions: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Merge each manager's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_timecards").alias("n_timecards"),
    ]
    manager_window = Window.partitionBy("mgr_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        manager_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("mgr_id", tick("session_start", gap).alias("tick"))
        .agg(*session_aggs)
        .withColumn(
            "after_break",
            F.col("session_start") - max_previous_end > F.expr(f"INTERVAL {gap}"),
        )
        .withColumn(
            "session_no",
            F.count_if("after_break").over(
                manager_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("mgr_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
