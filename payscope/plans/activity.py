"""Jobs on how the activity of buyers, sellers and companies changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import activity
from payscope.plans.context import companies, stored_current_payments, stored_job_table, write_job_table
from payscope.sources.tables import PAYMENTS

SUMMARIES = "daily_activity"


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mergeable summary per day; returns active buyers and typical amounts of the last 30 days for every day."""
    summaries = activity.daily_summaries(stored_current_payments(spark, data_dir))
    return activity.rolling_activity(write_job_table(spark, data_dir, SUMMARIES, summaries, [PAYMENTS]))


def activity_between(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Active buyers and typical amounts from date ``first`` to ``last``, both included, from the stored daily summaries.

    No payments are read. The summaries are those that ``rolling_activity``
    stored last; without any this is an error. A missing date is no limit.
    """
    summaries = stored_job_table(spark, data_dir, SUMMARIES)
    if summaries is None:
        raise LookupError(f"no daily summaries are stored for {data_dir}; run rolling_activity first")
    if first is not None:
        summaries = summaries.where(F.col("transaction_date") >= F.lit(first).cast("date"))
    if last is not None:
        summaries = summaries.where(F.col("transaction_date") <= F.lit(last).cast("date"))
    return activity.merged_activity(summaries)


def seller_activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which each seller's number of payments shifted to a new level: accounts that wake up, surge or stop."""
    return activity.activity_levels(stored_current_payments(spark, data_dir))


def monthly_company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each company's behaviour month by month, with its fraud flag, for model training; returns the stored rows."""
    features = activity.monthly_company_features(stored_current_payments(spark, data_dir), companies(spark, data_dir))
    return write_job_table(spark, data_dir, "monthly_company_features", features)
