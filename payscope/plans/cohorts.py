"""Jobs for buyer cohorts, reactivation after idle periods, the dashboard cube and buyer risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import cohorts, features
from payscope.plans.context import companies, payments, promotion_payments
from payscope.plans.features import stored_frequency_metrics


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active buyers and retention per first-payment month and months since."""
    return cohorts.cohort_activity(payments(spark, data_dir))


def dormant_reactivation(spark: SparkSession, data_dir: str, idle_days: int = 30) -> DataFrame:
    """Payments that end a buyer's idle period of at least ``idle_days`` days."""
    return cohorts.dormant_reactivation(payments(spark, data_dir), companies(spark, data_dir), idle_days)


def fraud_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, amount and promotion rows by month, method and fraud involvement, with all subtotals."""
    return cohorts.fraud_dashboard_cube(payments(spark, data_dir), companies(spark, data_dir))


def buyer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk row per buyer; the frequency metrics are written once and read back."""
    return cohorts.buyer_risk_summary(stored_frequency_metrics(spark, data_dir), companies(spark, data_dir),
                                      features.promotion_exploitation(promotion_payments(spark, data_dir)))


def fraud_company_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned fraud score in [0, 1] for every company, trained on the known fraud flags."""
    from payscope.operators.classifier import fraud_scores

    return fraud_scores(payments(spark, data_dir), companies(spark, data_dir))
