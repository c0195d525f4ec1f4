"""Buyer lifecycle and risk roll-ups: cohorts, reactivation after idle periods, dashboard cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import (MICROS_PER_DAY, is_promo, micros_between, month_text, pct,
                                        whole_days_between)
from payscope.operators.features import HISTORY_ORDER, is_suspicious
from payscope.operators.ordered import sequence_within
from payscope.operators.rules import is_flagged


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_activity(tx: DataFrame) -> DataFrame:
    """Active buyers and retention by first-payment month and months since.

    Payments are first reduced to distinct (buyer, month) rows, so a busy buyer
    costs one row per active month before any join.
    """
    active = (tx.where(F.col("buyer_id").isNotNull())
              .groupBy("buyer_id", _month_index(F.col("transaction_created_datetime")).alias("_mi"))
              .agg(F.min("transaction_created_datetime").alias("_first")))
    cohort = active.groupBy("buyer_id").agg(F.min("_mi").alias("_cohort_mi"),
                                            F.min("_first").alias("_cohort_first"))
    j = active.join(cohort, "buyer_id").withColumns({
        "cohort_month": month_text("_cohort_first"),
        "months_since": (F.col("_mi") - F.col("_cohort_mi")).cast("int"),
    })
    sizes = cohort.groupBy(month_text("_cohort_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return (j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_buyers", "cohort_size",
                    pct("active_buyers", "cohort_size").alias("retention_pct")))


def company_flags(companies: DataFrame) -> DataFrame:
    """Per company id: the maximum fraud and blacklist flag over its rows."""
    return (companies.where(F.col("company_id").isNotNull()).groupBy("company_id")
            .agg(F.max("user_fraud_flag").alias("user_fraud_flag"),
                 F.max("blacklist_account_flag").alias("blacklist_account_flag")))


def dormant_reactivation(tx: DataFrame, companies: DataFrame, idle_days: int = 30) -> DataFrame:
    """Payments that end a buyer's idle period of at least ``idle_days`` x 24 hours.

    The previous payment comes from ``sequence_within`` per buyer; party
    flags are the maxima over each company's rows, null when unregistered.
    """
    rows = tx.where(F.col("buyer_id").isNotNull()).select(
        "dpt_id", "transaction_updated_datetime", "buyer_id", "seller_id", "transaction_created_datetime")
    seq = sequence_within(rows, ["buyer_id"], HISTORY_ORDER,
                          carry=["transaction_created_datetime"], carry_prefix="_prev_")
    prev = F.col("_prev_transaction_created_datetime")
    back = seq.where(prev.isNotNull()
                     & (micros_between(prev, "transaction_created_datetime") >= F.lit(idle_days * MICROS_PER_DAY)))
    flags = company_flags(companies)
    out = back.withColumnRenamed("_prev_transaction_created_datetime", "previous_created")
    for role in ("buyer", "seller"):
        side = flags.select(F.col("company_id").alias(f"{role}_id"),
                            F.col("user_fraud_flag").alias(f"{role}_fraud_flag"),
                            F.col("blacklist_account_flag").alias(f"{role}_blacklist_flag"))
        out = out.join(side, f"{role}_id", "left")
    return out.select("dpt_id", "transaction_updated_datetime", "buyer_id", "seller_id",
                      "transaction_created_datetime", "previous_created",
                      whole_days_between("previous_created", "transaction_created_datetime").alias("idle_days"),
                      "buyer_fraud_flag", "buyer_blacklist_flag", "seller_fraud_flag", "seller_blacklist_flag")


def fraud_company_ids(companies: DataFrame) -> DataFrame:
    """Distinct ids with at least one row flagged as fraud."""
    return companies.where(F.col("user_fraud_flag") == 1).select("company_id").distinct()


def fraud_dashboard_cube(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Count, amount and promotion rows by month, payment method and fraud involvement, all subtotals.

    ``grouping_level`` is Spark's grouping id: 4 when month is totalled, 2 for
    method, 1 for the fraud marker. Each payment counts once: fraud ids are
    de-duplicated before the joins.
    """
    fraud = fraud_company_ids(companies)
    j = (tx.join(fraud.select(F.col("company_id").alias("buyer_id"), F.lit(1).alias("_bf")), "buyer_id", "left")
         .join(fraud.select(F.col("company_id").alias("seller_id"), F.lit(1).alias("_sf")), "seller_id", "left"))
    j = j.withColumns({
        "month": month_text("transaction_created_datetime"),
        "is_fraud": F.when(F.col("_bf").isNotNull() | F.col("_sf").isNotNull(), 1).otherwise(0),
    })
    return (j.cube("month", "payment_method_name", "is_fraud")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("transaction_amount").alias("total_amount"),
                 F.count_if(is_promo()).alias("promo_transactions"))
            .select("grouping_level", "month", "payment_method_name", "is_fraud",
                    "transaction_count", "total_amount", "promo_transactions"))


def buyer_risk_summary(metrics: DataFrame, companies: DataFrame, exploitation: DataFrame) -> DataFrame:
    """One risk row per buyer: volume, self-payments, suspicious rows, promotion exploitation,
    flagged counterparties and its own fraud flag.

    ``metrics`` has one row per payment with a buyer. It is reduced to one row
    per buyer and seller first, from which all counts follow. A buyer missing
    in ``exploitation`` exploits no promotion."""
    pairs = metrics.groupBy("buyer_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_suspicious()).alias("_suspicious"))
    flagged = companies.where(is_flagged()).select(F.col("company_id").alias("seller_id"), F.lit(1).alias("_flagged")).distinct()
    itself = F.coalesce(F.col("seller_id") == F.col("buyer_id"), F.lit(False))
    base = pairs.join(flagged, "seller_id", "left").groupBy("buyer_id").agg(
        F.sum("_n").alias("transaction_count"), F.sum(F.when(itself, F.col("_n")).otherwise(0)).alias("self_transaction_count"),
        F.sum("_suspicious").alias("suspicious_row_count"), F.count_if(F.col("_flagged").isNotNull() & ~itself).alias("flagged_seller_count"))
    own = company_flags(companies).select(F.col("company_id").alias("buyer_id"), "user_fraud_flag")
    expl = exploitation.select(F.col("company_id").alias("buyer_id"), "is_promotion_exploitation")
    out = base.join(expl, "buyer_id", "left").join(own, "buyer_id", "left")
    return out.select("buyer_id", "transaction_count", "self_transaction_count",
                      "suspicious_row_count",
                      F.coalesce("is_promotion_exploitation", F.lit(0)).cast("int").alias("is_promotion_exploitation"),
                      "flagged_seller_count",
                      "user_fraud_flag")
