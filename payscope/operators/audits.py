"""Integrity audits over cleaned payments and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import FROZEN, NOT_VALIDATED, is_promo, is_self, pct, self_flag, with_scalars
from payscope.operators.ordered import global_quantiles


def above_quantile(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Rows whose ``column`` is strictly above its exact, interpolated q-quantile.

    The threshold is computed first and enters the filter as a constant.
    """
    threshold = global_quantiles(df, column, {"_t": q}).select("_t")
    return with_scalars(df, threshold).where(F.col(column) > F.col("_t")).drop("_t")


def buyer_counts(tx: DataFrame) -> DataFrame:
    """Rows per non-null buyer."""
    return (tx.where(F.col("buyer_id").isNotNull())
            .groupBy("buyer_id").agg(F.count(F.lit(1)).alias("transaction_count")))


def frequent_buyers(tx: DataFrame, more_than: int = 100) -> DataFrame:
    """Buyers with more than ``more_than`` rows."""
    return buyer_counts(tx).where(F.col("transaction_count") > more_than)


def pair_counts(tx: DataFrame) -> DataFrame:
    """Rows per ordered (buyer, seller) pair, both non-null, with the self flag."""
    return (tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())
            .groupBy("buyer_id", "seller_id").agg(F.count(F.lit(1)).alias("frequency"))
            .withColumn("is_self_transaction", self_flag()))


def frequent_pairs(tx: DataFrame, more_than: int = 100) -> DataFrame:
    """Ordered pairs with more than ``more_than`` rows."""
    return pair_counts(tx).where(F.col("frequency") > more_than)


def top_pairs(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pairs; ties go to the smaller buyer, then seller."""
    return pair_counts(tx).orderBy(F.col("frequency").desc(), "buyer_id", "seller_id").limit(k)


def unregistered_parties(tx: DataFrame, companies: DataFrame, role: str = "seller_id") -> DataFrame:
    """Ids in ``role`` that match no company_id, with their row counts.

    Counting happens before the anti join, so a hot id is reduced map-side and
    only one row per id meets the company table.
    """
    counts = (tx.where(F.col(role).isNotNull())
              .groupBy(role).agg(F.count(F.lit(1)).alias("transaction_count")))
    known = companies.select(F.col("company_id").alias(role)).where(F.col(role).isNotNull())
    return counts.join(known, role, "left_anti")


def fraud_not_blacklisted(companies: DataFrame) -> DataFrame:
    """Company rows flagged as fraud and not blacklisted."""
    return companies.where((F.col("user_fraud_flag") == 1) & (F.col("blacklist_account_flag") == 0))


def fraud_not_frozen(companies: DataFrame) -> DataFrame:
    """Fraud-flagged company rows whose KYC status is not exactly 'frozen'; null qualifies."""
    return companies.where((F.col("user_fraud_flag") == 1)
                           & ~F.col("company_kyc_status_name").eqNullSafe(F.lit(FROZEN)))


def unverified_companies(companies: DataFrame) -> DataFrame:
    """No verified phone or e-mail, not a test account, KYC and KYB not yet validated."""
    return companies.where(
        (F.col("company_phone_verified_flag") == 0) & (F.col("company_email_verified_flag") == 0)
        & (F.col("testing_account_flag") == 0)
        & (F.col("company_kyc_status_name") == F.lit(NOT_VALIDATED))
        & (F.col("company_kyb_status_name") == F.lit(NOT_VALIDATED)))


def unverified_exposure(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Payment matches with unverified buyers and sellers, and all payments.

    Matches follow plain join multiplicity (a company with two unverified rows
    counts twice). Payments are first counted per party, so the largest sellers
    never send their rows through the join.
    """
    unverified = (unverified_companies(companies).groupBy("company_id")
                  .agg(F.count(F.lit(1)).alias("_copies")))

    def matches(role: str) -> DataFrame:
        per_party = tx.groupBy(F.col(role).alias("company_id")).agg(F.count(F.lit(1)).alias("_rows"))
        return per_party.join(unverified, "company_id").agg(
            F.coalesce(F.sum(F.col("_rows") * F.col("_copies")), F.lit(0)).cast("bigint").alias(f"_{role}"))

    total = tx.agg(F.count(F.lit(1)).alias("total_transactions"))
    return (with_scalars(with_scalars(total, matches("buyer_id")), matches("seller_id"))
            .select(F.col("_buyer_id").alias("buyer_transactions"),
                    F.col("_seller_id").alias("seller_transactions"), "total_transactions"))


def self_transactions_by_buyer(tx: DataFrame) -> DataFrame:
    """Self-payment rows per buyer."""
    return (tx.where(is_self()).groupBy("buyer_id")
            .agg(F.count(F.lit(1)).alias("self_transaction_count")))


def top_self_transactors(tx: DataFrame, k: int = 25) -> DataFrame:
    """The k buyers with the most self-payments; ties go to the smaller id."""
    return (self_transactions_by_buyer(tx)
            .orderBy(F.col("self_transaction_count").desc(), "buyer_id").limit(k))


def self_transaction_share(tx: DataFrame) -> DataFrame:
    """Self-payments overall, without and with promotion, as counts and shares of all rows."""
    s, p = is_self(), is_promo()
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(s).alias("self_transactions"),
        F.count_if(s & ~p).alias("self_no_promo"),
        F.count_if(s & p).alias("self_promo"),
        F.count_distinct(F.when(s & p, F.col("buyer_id"))).alias("self_promo_buyers"))
    return agg.select(
        "total_transactions", "self_transactions",
        pct("self_transactions", "total_transactions").alias("self_pct"),
        "self_no_promo", pct("self_no_promo", "total_transactions").alias("self_no_promo_pct"),
        "self_promo", pct("self_promo", "total_transactions").alias("self_promo_pct"),
        "self_promo_buyers")
