"""Fraud rules and reports: pair fences, off-hours activity, flagged parties, monthly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import (month_text, round_half_even, round_half_up, self_flag,
                                        whole_days_between)
from payscope.operators.features import is_suspicious
from payscope.operators.ordered import group_quantiles, join_groups

PAIR = ["buyer_id", "seller_id"]
PARTY_FLAGS = ["buyer_fraud_flag", "buyer_blacklist_flag", "seller_fraud_flag", "seller_blacklist_flag"]


def pair_quartile_fences(tx: DataFrame, k: float = 1.5) -> DataFrame:
    """Per ordered pair with a non-null amount: Q1, Q3 and the unrounded fences."""
    q = group_quantiles(tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()),
                        PAIR, "transaction_amount", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"_low": F.col("q1") - F.lit(k) * iqr, "_high": F.col("q3") + F.lit(k) * iqr})


def pair_amount_outliers(tx: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows outside their pair's rounded fences max(0, round(Q1 - k IQR)) .. round(Q3 + k IQR).

    Fences are rounded half to even; there is no minimum pair size.
    """
    fences = pair_quartile_fences(tx, k).select(
        *PAIR,
        F.greatest(F.lit(0.0), round_half_even("_low")).alias("lower_bound"),
        round_half_even("_high").alias("upper_bound"))
    rows = tx.where(F.col("transaction_amount").isNotNull())
    return (join_groups(rows, fences, PAIR)
            .where((F.col("transaction_amount") < F.col("lower_bound"))
                   | (F.col("transaction_amount") > F.col("upper_bound")))
            .select("dpt_id", "transaction_updated_datetime", *PAIR, "transaction_amount",
                    "lower_bound", "upper_bound"))


def pair_relationship_report(tx: DataFrame, k: float = 1.5) -> DataFrame:
    """Every ordered pair: self flag, frequency, rounded maximum, rounded upper fence, rows above it.

    Rows above are counted against the unrounded fence.
    """
    rows = tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())
    fences = pair_quartile_fences(rows, k).select(*PAIR, "_high")
    joined = join_groups(rows, fences, PAIR, "left")
    out = joined.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max("transaction_amount").alias("_max"),
        F.max("_high").alias("_high"),
        F.count_if(F.col("transaction_amount") > F.col("_high")).alias("count_above_upperbound"))
    return out.select(
        *PAIR, self_flag().alias("is_self_transaction"), "frequency",
        round_half_even("_max").alias("max_amount"), round_half_even("_high").alias("upper_bound"),
        "count_above_upperbound")


def hour_range_label(hour: Column) -> Column:
    """'HH:00 - HH:00' for an hour and the next; 23 gives '23:00 - 00:00'."""
    return F.format_string("%02d:00 - %02d:00", hour, F.pmod(hour + 1, F.lit(24)))


def off_hours_buckets(tx: DataFrame, business_hours: tuple[int, int] = (9, 16), min_count: int = 12) -> DataFrame:
    """Platform-wide rows per (date, clock hour) outside business hours, kept when busy."""
    start, end = business_hours
    hour = F.hour("transaction_created_datetime")
    return (tx.where((hour < start) | (hour > end))
            .groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("transaction_count"))
            .where(F.col("transaction_count") >= min_count)
            .select("transaction_date", "hour", hour_range_label(F.col("hour")).alias("time_range"),
                    "transaction_count"))


def off_hours_profile(buckets: DataFrame) -> DataFrame:
    """Mean busy-bucket count per hour range, rounded half up (exact-numeric rounding)."""
    return (buckets.groupBy("time_range")
            .agg(F.sum("transaction_count").alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select("time_range",
                    round_half_up(F.col("_s").cast("decimal(38,0)") / F.col("_n")).cast("bigint")
                    .alias("avg_transaction_count")))


def is_flagged(fraud: str = "user_fraud_flag", blacklist: str = "blacklist_account_flag") -> Column:
    """Fraud or blacklisted; a null flag does not count."""
    return F.coalesce((F.col(fraud) == 1) | (F.col(blacklist) == 1), F.lit(False))


def flagged_companies(companies: DataFrame) -> DataFrame:
    """Id and both flags of companies flagged as fraud or blacklisted."""
    return companies.where(is_flagged()).select("company_id", "user_fraud_flag", "blacklist_account_flag")


def attach_party_flags(tx: DataFrame, companies: DataFrame, flags: tuple[str, ...] = (
        "user_fraud_flag", "blacklist_account_flag")) -> DataFrame:
    """Left-join company flags for buyer and seller.

    Plain join semantics: a company with several rows multiplies the payment;
    an unmatched side gets null flags. AQE chooses broadcast or sort-merge and
    splits a hot seller's partition.
    """
    short = {"user_fraud_flag": "fraud_flag", "blacklist_account_flag": "blacklist_flag"}
    out = tx
    for role in ("buyer", "seller"):
        side = companies.select(F.col("company_id").alias(f"{role}_id"),
                                *[F.col(f).alias(f"{role}_{short.get(f, f)}") for f in flags]) \
            .where(F.col(f"{role}_id").isNotNull())
        out = out.join(side, f"{role}_id", "left")
    return out


def any_party_flagged() -> Column:
    return F.coalesce(F.greatest(*[F.col(c) for c in PARTY_FLAGS]) == 1, F.lit(False))


def flagged_user_transactions(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Payments where either side is flagged, with both parties' flags and the self flag."""
    j = attach_party_flags(tx, companies).where(any_party_flagged())
    return j.select("dpt_id", "buyer_id", "seller_id", "transaction_amount", "payment_method_name",
                    "payment_provider_name", "transaction_created_datetime", "dpt_promotion_id",
                    "transaction_updated_datetime", *PARTY_FLAGS, self_flag().alias("is_self_transaction"))


def flagged_connections(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Per pair with a flagged side: counts, amount, first and last time, span and max flags.

    Payments are summed per pair before the flags are joined, so a busy seller
    brings one row per buyer. A company with several rows still counts its
    payments once for each.
    """
    pairs = tx.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("transaction_amount").alias("total_amount"),
        F.min("transaction_created_datetime").alias("first_transaction"),
        F.max("transaction_created_datetime").alias("last_transaction"))
    return (attach_party_flags(pairs, companies).where(any_party_flagged()).groupBy(*PAIR).agg(
        F.sum("total_transactions").alias("total_transactions"), F.sum("total_amount").alias("total_amount"),
        F.min("first_transaction").alias("first_transaction"), F.max("last_transaction").alias("last_transaction"),
        *[F.max(c).alias(c) for c in PARTY_FLAGS])
        .select(*PAIR, self_flag().alias("is_self_transaction"), "total_transactions", "total_amount",
                "first_transaction", "last_transaction",
                whole_days_between("first_transaction", "last_transaction").alias("duration_days"),
                *PARTY_FLAGS))


def suspicious_pairs(metrics: DataFrame) -> DataFrame:
    """Pairs ranked by suspicious rows, with their total amount rounded half to even."""
    return (metrics.where(is_suspicious()).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("suspicious_transaction_freq"),
                 round_half_even(F.sum("transaction_amount")).alias("total_transaction_amount"))
            .orderBy(F.col("suspicious_transaction_freq").desc(), *PAIR))


def month_bounds(month: str) -> tuple[Column, Column]:
    """[start, next start) of a yyyy-MM month as zone-less times, so filters push down."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return start, start + F.expr("INTERVAL 1 MONTH")


REPORT_COLUMNS = ["report_month", "fraud_transaction_amounts", "fraud_users", "fraud_transactions",
                  "suspicious_buyer_seller_pairs"]


def fraud_report_by_month(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly fraud report for every month present in ``metrics``.

    A fraud row has either party's fraud flag set (the blacklist is ignored).
    Suspicious pairs are pairs with a suspicious row that month that are not
    fraud pairs. Pairs are counted only when both sides are known.
    """
    # One row per month and pair goes into the joins, however many payments it has.
    monthly = (metrics.groupBy(month_text("transaction_created_datetime").alias("report_month"), *PAIR)
               .agg(F.sum("transaction_amount").alias("transaction_amount"),
                    F.max(F.coalesce(is_suspicious(), F.lit(False))).alias("_susp")))
    j = (attach_party_flags(monthly, companies, ("user_fraud_flag",))
         .withColumn("_fraud", F.coalesce((F.col("buyer_fraud_flag") == 1)
                                          | (F.col("seller_fraud_flag") == 1), F.lit(False))))
    fraud = j.groupBy("report_month").agg(
        round_half_even(F.sum(F.when(F.col("_fraud"), F.col("transaction_amount")))).cast("bigint")
        .alias("fraud_transaction_amounts"),
        (F.count_distinct(F.when(F.col("_fraud"), F.col("buyer_id")))
         + F.count_distinct(F.when(F.col("_fraud"), F.col("seller_id")))).alias("fraud_users"))
    pairs = (j.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())
             .groupBy("report_month", *PAIR)
             .agg(F.max(F.col("_fraud").cast("int")).alias("_f"), F.max(F.col("_susp").cast("int")).alias("_s"))
             .groupBy("report_month")
             .agg(F.count_if(F.col("_f") == 1).alias("fraud_transactions"),
                  F.count_if((F.col("_s") == 1) & (F.col("_f") == 0)).alias("suspicious_buyer_seller_pairs")))
    return (fraud.join(pairs, "report_month", "left")
            .select("report_month", "fraud_transaction_amounts", F.col("fraud_users").cast("bigint"),
                    F.coalesce("fraud_transactions", F.lit(0)).cast("bigint").alias("fraud_transactions"),
                    F.coalesce("suspicious_buyer_seller_pairs", F.lit(0)).cast("bigint")
                    .alias("suspicious_buyer_seller_pairs")))


def monthly_fraud_report(metrics: DataFrame, companies: DataFrame, month: str = "2024-03") -> DataFrame:
    """One report row for a yyyy-MM month; an empty month gives null, 0, 0, 0."""
    start, end = month_bounds(month)
    in_month = metrics.where((F.col("transaction_created_datetime") >= start)
                             & (F.col("transaction_created_datetime") < end))
    report = fraud_report_by_month(in_month, companies)
    base = metrics.sparkSession.range(1).select(F.lit(month).alias("report_month"))
    return (base.join(report, "report_month", "left")
            .select("report_month", "fraud_transaction_amounts",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in REPORT_COLUMNS[2:]]))
