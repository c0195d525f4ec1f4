"""Jobs for fraud rules, flagged parties and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import rules
from payscope.plans.context import companies, payments
from payscope.plans.features import stored_frequency_metrics
from payscope.sources.tables import register_views


def suspicious_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs ranked by suspicious payments, published as the ``suspicious_pairs`` view."""
    result = rules.suspicious_pairs(stored_frequency_metrics(spark, data_dir))
    result.createOrReplaceTempView("suspicious_pairs")
    return result


def flagged_user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a flagged side, published as the ``flagged_user_transactions`` view."""
    result = rules.flagged_user_transactions(payments(spark, data_dir), companies(spark, data_dir))
    result.createOrReplaceTempView("flagged_user_transactions")
    return result


def flagged_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair with a flagged side: counts, amounts, time span and flags."""
    return rules.flagged_connections(payments(spark, data_dir), companies(spark, data_dir))


def flagged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies flagged as fraud or blacklisted."""
    return rules.flagged_companies(companies(spark, data_dir))


def pair_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments outside their pair's rounded interquartile fences."""
    return rules.pair_amount_outliers(payments(spark, data_dir))


def pair_relationship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's frequency, rounded maximum and upper fence, and rows above the fence."""
    return (rules.pair_relationship_report(payments(spark, data_dir))
            .orderBy(F.col("frequency").desc(), F.col("max_amount").desc_nulls_last(),
                     "buyer_id", "seller_id"))


def off_hours_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy (date, hour) buckets outside business hours."""
    return rules.off_hours_buckets(payments(spark, data_dir))


def off_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average busy-bucket count per off-hour range."""
    return rules.off_hours_profile(rules.off_hours_buckets(payments(spark, data_dir)))


def monthly_fraud_report(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """One-row fraud report for ``month`` (yyyy-MM)."""
    return rules.monthly_fraud_report(stored_frequency_metrics(spark, data_dir),
                                      companies(spark, data_dir), month)


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly fraud report for every month that has payments."""
    return rules.fraud_report_by_month(stored_frequency_metrics(spark, data_dir),
                                       companies(spark, data_dir)).orderBy("report_month")


def publish_fraud_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register cleaned tables and both fraud views for SQL users; report their row counts."""
    from payscope.plans.features import clean_companies, clean_transactions

    tx = clean_transactions(spark, data_dir)
    co = clean_companies(spark, data_dir)
    views = {
        "transactions": tx,
        "companies": co,
        "suspicious_pairs": rules.suspicious_pairs(stored_frequency_metrics(spark, data_dir)),
        "flagged_user_transactions": rules.flagged_user_transactions(tx, co),
    }
    register_views(spark, views)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
