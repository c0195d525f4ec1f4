"""Jobs that screen payments and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import alerts, promotions
from payscope.plans.context import companies, promotion_payments, stored_current_payments


def rule_based_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a high amount outside business hours, a rapid repeat within their pair, or promotion misuse."""
    return alerts.rule_based_alerts(stored_current_payments(spark, data_dir),
                                    promotions.promo_misuse_short_period(promotion_payments(spark, data_dir)))


def company_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with incomplete identity checks, those with the most alerts first."""
    return alerts.company_review_queue(rule_based_alerts(spark, data_dir), companies(spark, data_dir))
