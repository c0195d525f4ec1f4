"""Jobs for audits, distributions and promotion reports over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import audits, promotions, stats
from payscope.operators.cleaning import clean_transactions
from payscope.plans.context import companies, payments
from payscope.sources.tables import COMPANIES, PAYMENTS, read_table


def top_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above the exact 99th percentile of amounts."""
    return audits.above_quantile(payments(spark, data_dir), "transaction_amount", 0.99)


def frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with more than 100 payments."""
    return audits.frequent_buyers(payments(spark, data_dir))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs with more than 100 payments."""
    return audits.frequent_pairs(payments(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest ordered pairs."""
    return audits.top_pairs(payments(spark, data_dir))


def unregistered_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers missing from the company table, with payment counts."""
    return audits.unregistered_parties(payments(spark, data_dir), read_table(spark, data_dir, COMPANIES), "seller_id")


def unregistered_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers missing from the company table, with payment counts."""
    return audits.unregistered_parties(payments(spark, data_dir), read_table(spark, data_dir, COMPANIES), "buyer_id")


def fraud_not_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-flagged companies that are not blacklisted."""
    return audits.fraud_not_blacklisted(companies(spark, data_dir))


def fraud_not_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-flagged companies whose account is not frozen."""
    return audits.fraud_not_frozen(companies(spark, data_dir))


def unverified_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with nothing verified and KYC and KYB not yet validated."""
    return audits.unverified_companies(companies(spark, data_dir))


def unverified_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments touching unverified buyers and sellers."""
    return audits.unverified_exposure(payments(spark, data_dir), companies(spark, data_dir))


def self_transactions_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-payment count per buyer."""
    return audits.self_transactions_by_buyer(payments(spark, data_dir))


def top_self_transactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 buyers with the most self-payments."""
    return audits.top_self_transactors(payments(spark, data_dir))


def self_transaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-payments overall, without and with promotion."""
    return audits.self_transaction_share(payments(spark, data_dir))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of amounts."""
    return stats.amount_summary(payments(spark, data_dir))


def amount_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest amounts with their row counts."""
    return stats.extreme_counts(payments(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per amount bin."""
    return stats.amount_histogram(payments(spark, data_dir))


def pair_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per frequency bin."""
    return stats.pair_frequency_histogram(payments(spark, data_dir))


def heavy_pair_self_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self pairs among pairs with more than 100 payments."""
    return stats.heavy_pair_self_share(payments(spark, data_dir))


def self_share_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-payment share per amount bin."""
    return stats.self_share_by_amount(payments(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and payment count per day."""
    return stats.daily_volume(payments(spark, data_dir))


def day_drilldown(spark: SparkSession, data_dir: str, day: str = "2023-08-21") -> DataFrame:
    """One day's payments, largest first."""
    # Copies agree in their creation time, so the day can be picked before copies are removed.
    rows = stats.created_on(read_table(spark, data_dir, PAYMENTS), day)
    return stats.day_drilldown(clean_transactions(rows), day)


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of amounts from exact quartiles."""
    return stats.box_summary(payments(spark, data_dir))


def peak_day_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of the highest-volume day with their amount rank."""
    return stats.peak_day_drilldown(payments(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles from a quantile sketch."""
    return stats.approx_percentiles(payments(spark, data_dir))


def approx_top_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above an approximate 99th percentile."""
    return stats.approx_above_quantile(payments(spark, data_dir))


def approx_amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles."""
    return stats.box_summary(payments(spark, data_dir), approximate=True)


def approx_daily_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return stats.approx_daily_distinct_buyers(payments(spark, data_dir))


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments that used a promotion."""
    return promotions.promo_share(payments(spark, data_dir))


def top_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used promotions."""
    return promotions.top_promotions(payments(spark, data_dir))


def promo_usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per number of promotion uses."""
    return promotions.promo_usage_distribution(payments(spark, data_dir))


def same_promo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-promotion combinations per use count."""
    return promotions.same_promo_distribution(payments(spark, data_dir))


def daily_promo_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion uses per day."""
    return promotions.daily_promo_usage(payments(spark, data_dir))


def repeated_promo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered uses of promotions used at least three times by one buyer."""
    return promotions.repeated_promo_rows(payments(spark, data_dir))


def repeated_promo_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """First use, last use and span of repeated buyer-promotion groups."""
    return promotions.repeated_promo_periods(payments(spark, data_dir))


def promo_misuse_short_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-seller-promotion groups with three uses within thirty days."""
    return promotions.promo_misuse_short_period(payments(spark, data_dir))


def promo_misuse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who used one promotion at least three times."""
    return promotions.promo_misuse_report(payments(spark, data_dir))
