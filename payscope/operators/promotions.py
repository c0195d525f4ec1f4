"""Promotion usage and abuse: shares, top promotions, distributions, repeated use, misuse reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import (MICROS_PER_DAY, with_scalars, calendar_days_between, is_promo, micros_between, pct,
                                        whole_days_between)
from payscope.operators.ordered import GROUP_SIZE, SEQ, join_groups, sequence_within

# Reason text of the promotion misuse report (Indonesian: "repeated promotion
# use above the threshold"), kept verbatim for downstream consumers.
MISUSE_REASON = "Penggunaan promosi berulang melebihi ambang batas"

BUYER_PROMO = ["buyer_id", "dpt_promotion_id"]


def promo_rows(tx: DataFrame) -> DataFrame:
    """Rows that used a promotion."""
    return tx.where(is_promo())


def promo_share(tx: DataFrame) -> DataFrame:
    """All rows, promotion rows and their percentage."""
    return (tx.agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if(is_promo()).alias("promo_transactions"))
            .select("total_transactions", "promo_transactions",
                    pct("promo_transactions", "total_transactions").alias("promo_pct")))


def top_promotions(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k most used promotion ids; ties go to the smaller id in binary order."""
    return (promo_rows(tx).groupBy("dpt_promotion_id").agg(F.count(F.lit(1)).alias("usage_count"))
            .orderBy(F.col("usage_count").desc(), "dpt_promotion_id").limit(k))


def _distribution(counts: DataFrame, value: str, out_value: str, out_count: str) -> DataFrame:
    dist = counts.groupBy(F.col(value).alias(out_value)).agg(F.count(F.lit(1)).alias(out_count))
    total = counts.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(dist, total).select(out_value, out_count, pct(out_count, "_total").alias("pct"))


def promo_usage_distribution(tx: DataFrame) -> DataFrame:
    """Buyers per number of promotion rows, with shares of promotion-using buyers."""
    per_buyer = (promo_rows(tx).where(F.col("buyer_id").isNotNull())
                 .groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_u")))
    return _distribution(per_buyer, "_u", "promo_usage", "buyer_count")


def same_promo_distribution(tx: DataFrame) -> DataFrame:
    """Buyer-promotion combinations per use count, with shares of all combinations."""
    per_combo = (promo_rows(tx).where(F.col("buyer_id").isNotNull())
                 .groupBy(*BUYER_PROMO).agg(F.count(F.lit(1)).alias("_c")))
    return _distribution(per_combo, "_c", "promo_transaction_count", "pair_count")


def daily_promo_usage(tx: DataFrame) -> DataFrame:
    """Promotion rows per calendar date of creation."""
    return (promo_rows(tx).groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("promo_count")))


def _repeated_groups(tx: DataFrame, min_count: int) -> DataFrame:
    return (promo_rows(tx).where(F.col("buyer_id").isNotNull())
            .groupBy(*BUYER_PROMO)
            .agg(F.count(F.lit(1)).alias("use_count"),
                 F.min("transaction_created_datetime").alias("first_transaction_time"),
                 F.max("transaction_created_datetime").alias("last_transaction_time"))
            .where(F.col("use_count") >= min_count))


def repeated_promo_rows(tx: DataFrame, min_count: int = 3) -> DataFrame:
    """Every use in a buyer-promotion group with at least ``min_count`` uses, numbered.

    Numbering follows created time, then payment id, then update time; uses of
    other promotions in between do not break a group. The span is whole
    elapsed days from the group's first to last use.
    """
    rows = promo_rows(tx).where(F.col("buyer_id").isNotNull()).select(
        "dpt_id", "transaction_updated_datetime", "buyer_id", "seller_id", "dpt_promotion_id",
        "transaction_created_datetime")
    order = ["transaction_created_datetime", "dpt_id", "transaction_updated_datetime"]
    numbered = sequence_within(rows, BUYER_PROMO, order).where(F.col(GROUP_SIZE) >= min_count)
    spans = _repeated_groups(tx, min_count).select(*BUYER_PROMO, "first_transaction_time", "last_transaction_time")
    return (join_groups(numbered, spans, BUYER_PROMO, counted=rows)
            .select("dpt_id", "transaction_updated_datetime", "buyer_id", "seller_id", "dpt_promotion_id",
                    "transaction_created_datetime", F.col(SEQ).alias("consecutive_promo_count"),
                    F.col(GROUP_SIZE).alias("max_consecutive_count"),
                    whole_days_between("first_transaction_time", "last_transaction_time")
                    .alias("transaction_duration_days")))


def repeated_promo_periods(tx: DataFrame, min_count: int = 3) -> DataFrame:
    """Per buyer-promotion group with at least ``min_count`` uses: first, last and span in days."""
    g = _repeated_groups(tx, min_count)
    days = micros_between("first_transaction_time", "last_transaction_time") / F.lit(float(MICROS_PER_DAY))
    g = g.withColumn("time_diff_days", days)
    label = F.concat(F.col("buyer_id").cast("string"), F.lit(" (Period: "),
                     F.format_string("%.1f", F.bround("time_diff_days", 1)), F.lit(" days)"))
    return g.select(*BUYER_PROMO, "use_count", "first_transaction_time", "last_transaction_time",
                    "time_diff_days", label.alias("legend_label"))


def promo_misuse_short_period(tx: DataFrame, min_count: int = 3, max_days: int = 30) -> DataFrame:
    """Buyer-seller-promotion groups with at least ``min_count`` uses within ``max_days`` whole days.

    The span runs from first to last use; it is not a sliding window. Null
    parties form group values of their own.
    """
    g = (promo_rows(tx).groupBy("buyer_id", "seller_id", "dpt_promotion_id")
         .agg(F.count(F.lit(1)).alias("count_promotion_usage"),
              F.min("transaction_created_datetime").alias("first_use"),
              F.max("transaction_created_datetime").alias("last_use"))
         .withColumn("duration_days", whole_days_between("first_use", "last_use")))
    return g.where((F.col("count_promotion_usage") >= min_count) & (F.col("duration_days") <= max_days))


def promo_misuse_report(tx: DataFrame, min_count: int = 3) -> DataFrame:
    """Buyer-promotion groups with at least ``min_count`` uses, calendar-day span and the reason text."""
    g = (promo_rows(tx).groupBy(*BUYER_PROMO)
         .agg(F.count(F.lit(1)).alias("consecutive_count"),
              F.min("transaction_created_datetime").alias("_first"),
              F.max("transaction_created_datetime").alias("_last"))
         .where(F.col("consecutive_count") >= min_count))
    return (g.select(*BUYER_PROMO, "consecutive_count",
                     calendar_days_between("_first", "_last").alias("transaction_duration_days"),
                     F.lit(MISUSE_REASON).alias("misuse_reason"))
            .orderBy(F.col("consecutive_count").desc(), "transaction_duration_days", *BUYER_PROMO))
