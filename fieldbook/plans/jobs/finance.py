"""Financial reports on the job table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.clock import truncate_to_month
from fieldbook.functions.measures import has_finished_status, or_zero
from fieldbook.plans.jobs.maintenance import get_latest_reports
from fieldbook.sources.tables import read_table

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Amounts owed to the shopper, which sum to the cost of a job.
SHOPPER_COST_COLUMNS = ("job_pay", "bonus_pay", "job_exp", "sp_exp")


def rollup_by_client_and_month(df: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate per client and month, per client and overall. ``level`` distinguishes subtotals from null keys."""
    level = (
        F.when(F.grouping("client_id") == 1, "all")
        .when(F.grouping("month") == 1, "client")
        .otherwise("month")
    )
    report = df.rollup("client_id", "month").agg(*aggregations, level.alias("level"))
    return report.select("level", *report.columns[:-1])


def _amount_over_cap(amount: Column, cap_column: str) -> Column:
    return F.greatest(amount - F.col(cap_column), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def overpaid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded jobs whose pay or expenses exceed their rate card's caps. A null cap means no limit."""
    return (
        read_table(spark, data_dir, "loaded_jobs")
        .select(
            "job_id",
            "card_id",
            "client_id",
            "scheduler_mgr_id",
            _amount_over_cap(
                or_zero("job_pay") + or_zero("bonus_pay"), "max_approved_fee"
            ).alias("pay_excess"),
            _amount_over_cap(or_zero("job_exp"), "approved_reimbursement").alias(
                "expense_excess"
            ),
        )
        .where("pay_excess > 0 OR expense_excess > 0")
        .distinct()
    )


def client_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed fees, shopper cost and margin for finished jobs, using only each job's latest report."""
    finished_jobs = get_latest_reports(
        read_table(spark, data_dir, "loaded_jobs")
    ).where(has_finished_status())
    billed = or_zero("client_fee")
    cost = sum(map(or_zero, SHOPPER_COST_COLUMNS))
    amounts = {"billed": billed, "cost": cost, "margin": billed - cost}
    return rollup_by_client_and_month(
        finished_jobs.withColumn("month", truncate_to_month("job_date")),
        F.count("*").alias("n_jobs"),
        F.count_if(F.isnull("client_fee")).alias("n_unpriced"),
        *[
            F.sum(amount).cast(MONEY_TOTAL_TYPE).alias(name)
            for name, amount in amounts.items()
        ],
    )
