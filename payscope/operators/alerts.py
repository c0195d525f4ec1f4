"""Screening single payments: rule patterns, unusual payment rates, and the queue of companies to check again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import MICROS_PER_SECOND, is_promo, seconds_between, with_scalars
from payscope.operators.ordered import SEQ, global_quantiles, join_groups, recent_counts, sequence_within
from payscope.sources.tables import step_table

HOUR = 3600 * MICROS_PER_SECOND
VALIDATED = "SUDAH_VALIDASI"
ALERT_COLUMNS = ["dpt_id", "buyer_id", "seller_id", "transaction_amount", "transaction_created_datetime", "dpt_promotion_id"]


def rule_based_alerts(tx: DataFrame, misuse: DataFrame, quantile: float = 0.99, business_hours: tuple[int, int] = (9, 16),
                      repeats: int = 3, span: int = HOUR) -> DataFrame:
    """Payments that show a fraud pattern, with a 0/1 column per pattern and ``pattern_count``.

    ``high_value_off_hours``: an amount above the ``quantile`` of all amounts,
    outside business hours. ``rapid_repeat``: at least ``repeats`` payments of
    the same buyer to the same seller within ``span``, this one the latest.
    ``promo_misuse``: buyer, seller and promotion are a row of ``misuse``, null
    parties included. ``tx`` holds each payment once.
    """
    limit = global_quantiles(tx, "transaction_amount", {"_limit": quantile}).select("_limit")
    hour = F.hour("transaction_created_datetime")
    off_hours = (hour < business_hours[0]) | (hour > business_hours[1])
    known = F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()
    counted = recent_counts(tx.select(*ALERT_COLUMNS), ["buyer_id", "seller_id"], "transaction_created_datetime", span, "_recent")
    rows = with_scalars(counted, limit).select(
        *ALERT_COLUMNS,
        F.coalesce((F.col("transaction_amount") > F.col("_limit")) & off_hours, F.lit(False)).cast("int").alias("high_value_off_hours"),
        (known & (F.col("_recent") >= repeats)).cast("int").alias("rapid_repeat"))
    # Inside a struct null equals null. Only promotion uses can be misuse, so few rows reach the join.
    group = F.struct("buyer_id", "seller_id", "dpt_promotion_id").alias("_group")
    shown = rows.where((F.col("high_value_off_hours") + F.col("rapid_repeat") > 0) | is_promo()).select("*", group)
    marked = join_groups(shown, misuse.select(group, F.lit(1).alias("_misuse")), ["_group"], "left", counted=tx.select(group))
    patterns = ["high_value_off_hours", "rapid_repeat", "promo_misuse"]
    out = marked.withColumn("promo_misuse", F.coalesce("_misuse", F.lit(0)))
    out = out.withColumn("pattern_count", sum((F.col(p) for p in patterns), F.lit(0)))
    return out.where(F.col("pattern_count") > 0).select(*ALERT_COLUMNS, *patterns, "pattern_count")


def velocity_alerts(tx: DataFrame, factor: float = 10.0, min_recent: int = 3, min_history: int = 5) -> DataFrame:
    """Payments with which a buyer pays more than ``factor`` times as often within an hour as usual.

    The usual rate is the number of the buyer's payments up to an hour before,
    over the hours since its first payment. Payments without a buyer are left
    out. ``tx`` holds each payment once.
    """
    rows = tx.where(F.col("buyer_id").isNotNull()).select("dpt_id", "buyer_id", "transaction_created_datetime")
    counted = recent_counts(rows, ["buyer_id"], "transaction_created_datetime", HOUR, "payments_last_hour", "_history", "_first")
    hours = seconds_between("_first", "transaction_created_datetime") / F.lit(3600.0)
    return (counted.where((F.col("_history") >= min_history) & (F.col("payments_last_hour") >= min_recent))
            .withColumn("usual_hourly_rate", F.col("_history") / hours)
            .where(F.col("payments_last_hour") > F.lit(factor) * F.col("usual_hourly_rate"))
            .select("dpt_id", "buyer_id", "transaction_created_datetime", "payments_last_hour", "usual_hourly_rate"))


def company_review_queue(alerts: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies with incomplete identity checks and alerts, the most alerts first, ties by id.

    A company counts when any of its rows lacks a KYC or KYB validation and
    none marks a test account. An alert counts once for each party.
    """
    def validated(name: str) -> F.Column:
        return F.coalesce(F.upper(F.btrim(name)) == VALIDATED, F.lit(False))

    complete = validated("company_kyc_status_name") & validated("company_kyb_status_name")
    flagged = F.coalesce(F.greatest("user_fraud_flag", "blacklist_account_flag") == 1, F.lit(False))
    checks = companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max((~complete).cast("int")).alias("_open"), F.max(F.coalesce("testing_account_flag", F.lit(0))).alias("_test"),
        F.max(flagged.cast("int")).alias("is_flagged"))
    parties = F.explode(F.array_distinct(F.array("buyer_id", "seller_id"))).alias("company_id")
    per_company = (alerts.select(parties, "transaction_amount").where(F.col("company_id").isNotNull()).groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("transaction_amount").alias("alert_amount")))
    queue = (per_company.join(checks.where((F.col("_open") == 1) & (F.col("_test") != 1)), "company_id")
             .select("company_id", "alert_count", "alert_amount", "is_flagged", F.lit(0).alias("_all"), (-F.col("alert_count")).alias("_order")))
    # Numbering reads its input several times; one row per company is stored, so that the alerts are found once.
    return sequence_within(step_table(queue), ["_all"], ["_order", "company_id"]).select(
        F.col(SEQ).cast("long").alias("queue_position"), "company_id", "alert_count", "alert_amount", "is_flagged")
