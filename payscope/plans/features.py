"""Jobs that clean the tables and build the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import cleaning, features
from payscope.plans.context import companies, payments, stored_job_table, write_job_table
from payscope.sources.tables import COMPANIES, PAYMENTS, PROMOTIONS, REQUESTS, read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned payment table every report reads; returns the stored rows."""
    return write_job_table(spark, data_dir, "transactions_clean", payments(spark, data_dir))


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned company table; returns the stored rows."""
    return write_job_table(spark, data_dir, "companies_clean", companies(spark, data_dir))


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned promotion table; returns the stored rows."""
    cleaned = cleaning.clean_promotions(read_table(spark, data_dir, PROMOTIONS))
    return write_job_table(spark, data_dir, "promotions_clean", cleaned)


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned payment-request table; returns the stored rows."""
    cleaned = cleaning.clean_requests(read_table(spark, data_dir, REQUESTS))
    return write_job_table(spark, data_dir, "payment_requests_clean", cleaned)


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the four raw tables."""
    names = [PAYMENTS, COMPANIES, PROMOTIONS, REQUESTS]
    return cleaning.profile_columns({n: read_table(spark, data_dir, n) for n in names})


def promotions_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, name and cashback of raw promotion rows that have no id."""
    return cleaning.null_key_rows(read_table(spark, data_dir, PROMOTIONS), "dpt_promotion_id",
                                  ["promotion_code", "promotion_name", "transaction_promo_cashback_amount"])


def company_type_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw company type groups, null included."""
    return cleaning.distinct_values(read_table(spark, data_dir, COMPANIES), "company_type_group")


def transaction_frequency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-payment gap and burst metrics table; returns the stored rows."""
    metrics = features.transaction_frequency_metrics(read_table(spark, data_dir, PAYMENTS))  # drops repeated rows itself
    return write_job_table(spark, data_dir, "transaction_frequency_metrics", metrics, [PAYMENTS])


def stored_frequency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table that reports share: the newest stored one, or a new one where there is none."""
    found = stored_job_table(spark, data_dir, "transaction_frequency_metrics", [PAYMENTS])
    return transaction_frequency_metrics(spark, data_dir) if found is None else found


def relationship_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 1-5 relationship score of every pair; returns the stored rows."""
    scores = features.relationship_score(payments(spark, data_dir))
    return write_job_table(spark, data_dir, "relationship_score", scores)


def promotion_exploitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the promotion-exploitation flag of every buyer; returns the stored rows."""
    flags = features.promotion_exploitation(payments(spark, data_dir))
    return write_job_table(spark, data_dir, "promotion_exploitation", flags)


def scaled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments with scaled log amount and scaled creation time; returns the stored rows."""
    scaled = features.scaled_transactions(payments(spark, data_dir))
    return write_job_table(spark, data_dir, "transaction_scaled", scaled)


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and kurtosis of pair counts, amounts and creation seconds."""
    return features.shape_moments(payments(spark, data_dir))


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments once, write the four feature tables from them and report their sizes.

    The cleaned payments are written first and every feature table reads the
    stored copy, so cleaning runs once. Each run writes new tables.
    """
    cleaned = write_job_table(spark, data_dir, "transactions_clean", payments(spark, data_dir))
    built = {
        "relationship_score": features.relationship_score(cleaned),
        "transaction_frequency_metrics": features.transaction_frequency_metrics(cleaned),
        "promotion_exploitation": features.promotion_exploitation(cleaned),
        "transaction_scaled": features.scaled_transactions(cleaned),
    }
    counts = None
    for name, df in built.items():
        stored = write_job_table(spark, data_dir, name, df, [PAYMENTS])
        row = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts
