"""Jobs on concentration, cashback, fees and settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import cleaning, exposure, promotions
from payscope.plans.context import companies, current_payments, payments, write_job_table
from payscope.sources.tables import PROMOTIONS, REQUEST_PAYMENTS, REQUESTS, read_table


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, the share of its volume that comes from its top buyer."""
    return exposure.seller_concentration(current_payments(spark, data_dir))


def promotion_cashback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashback paid per promotion, split into misused and ordinary uses."""
    return exposure.promotion_cashback_exposure(
        current_payments(spark, data_dir), cleaning.clean_promotions(read_table(spark, data_dir, PROMOTIONS)),
        promotions.promo_misuse_report(payments(spark, data_dir)))


def request_fee_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment requests with a fee far from the company's usual fees."""
    return exposure.request_fee_anomalies(cleaning.clean_requests(read_table(spark, data_dir, REQUESTS)))


def pair_relationships_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair relationship report with both parties' fraud and blacklist flags."""
    out = exposure.pair_relationships_with_flags(payments(spark, data_dir), companies(spark, data_dir))
    return out.orderBy(F.col("frequency").desc(), F.col("max_amount").desc_nulls_last(), "buyer_id", "seller_id")


def payment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of payment amounts and times for the whole table and for every day."""
    return exposure.payment_summaries(payments(spark, data_dir))


def request_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and fee share of every request; links that match nothing go to a table of their own."""
    requests = cleaning.clean_requests(read_table(spark, data_dir, REQUESTS))
    links, tx = read_table(spark, data_dir, REQUEST_PAYMENTS), current_payments(spark, data_dir)
    write_job_table(spark, data_dir, "unmatched_request_payments", exposure.unmatched_links(requests, links, tx))
    return exposure.request_settlement(requests, links, tx)
