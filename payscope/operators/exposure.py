"""Where money concentrates or leaks: sellers fed by one buyer, misused cashback, odd fees, unsettled requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import epoch_start, is_promo, micros_between, pct
from payscope.operators.ordered import group_quantiles, join_groups
from payscope.operators.rules import PAIR, pair_relationship_report

AMOUNT = "transaction_amount"
TIMES = ("transaction_created_datetime", "transaction_updated_datetime")


def seller_concentration(tx: DataFrame) -> DataFrame:
    """Per seller its payments, buyers, volume and the buyer with the greatest volume.

    Payments are first summed per pair, so a seller with very many payments
    brings only one row per buyer. Ties go to the smaller buyer id.
    """
    pairs = tx.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "buyer_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("volume"))
    top = F.max(F.when(F.col("buyer_id").isNotNull(), F.struct("volume", (-F.col("buyer_id")).alias("order"))))
    out = pairs.groupBy("seller_id").agg(
        F.sum("n").alias("transaction_count"), F.count("buyer_id").alias("buyer_count"),
        F.sum("volume").alias("total_amount"), top.alias("top"))
    buyer, total = -F.col("top.order"), F.col("total_amount")
    return out.select("seller_id", "transaction_count", "buyer_count", "total_amount", buyer.alias("top_buyer_id"),
                      F.col("top.volume").alias("top_buyer_amount"),
                      F.when(total > 0, pct("top.volume", total)).alias("top_buyer_share_pct"),
                      F.coalesce(buyer == F.col("seller_id"), F.lit(False)).cast("int").alias("is_self_transaction"))


def promotion_cashback_exposure(tx: DataFrame, promotions: DataFrame, misuse: DataFrame) -> DataFrame:
    """Per promotion and misuse flag: payments, buyers and the cashback they cost.

    ``misuse`` names buyers and promotions that were misused together. Each
    payment pays its promotion's greatest listed cashback once.
    """
    uses = tx.where(is_promo()).groupBy("buyer_id", "dpt_promotion_id").agg(F.count(F.lit(1)).alias("n"))
    bad = misuse.select(F.col("buyer_id").alias("b"), F.col("dpt_promotion_id").alias("p"), F.lit(1).alias("is_misuse")).distinct()
    marked = uses.join(bad, F.col("buyer_id").eqNullSafe(F.col("b")) & (F.col("dpt_promotion_id") == F.col("p")), "left")
    out = marked.groupBy("dpt_promotion_id", F.coalesce("is_misuse", F.lit(0)).alias("is_misuse")).agg(
        F.sum("n").alias("payment_count"), F.count("buyer_id").alias("buyer_count"))
    paid = promotions.groupBy("dpt_promotion_id").agg(F.max("transaction_promo_cashback_amount").alias("cashback_per_use"))
    return out.join(paid, "dpt_promotion_id", "left").select(
        "dpt_promotion_id", "is_misuse", "payment_count", "buyer_count", "cashback_per_use",
        (F.col("payment_count") * F.col("cashback_per_use")).alias("cashback_amount"))


def request_fee_anomalies(requests: DataFrame, k: float = 1.5) -> DataFrame:
    """Requests whose fee lies outside Q1 - k IQR .. Q3 + k IQR of their company's fees."""
    rows = requests.where(F.col("company_id").isNotNull() & F.col("total_fee_amount").isNotNull())
    iqr = F.col("q3") - F.col("q1")
    fences = group_quantiles(rows, ["company_id"], "total_fee_amount", {"q1": 0.25, "q3": 0.75}).select(
        "company_id", (F.col("q1") - k * iqr).alias("lower_fence"), (F.col("q3") + k * iqr).alias("upper_fence"))
    fee = F.col("total_fee_amount")
    return (join_groups(rows, fences, ["company_id"]).where((fee < F.col("lower_fence")) | (fee > F.col("upper_fence")))
            .select("request_id", "company_id", "document_type", "total_fee_amount", "request_created_datetime",
                    "lower_fence", "upper_fence"))


def pair_relationships_with_flags(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """The pair relationship report with the greatest fraud and blacklist flag of either party."""
    flags = companies.groupBy("company_id").agg(F.max("user_fraud_flag").alias("fraud"),
                                                F.max("blacklist_account_flag").alias("blacklist"))
    out = pair_relationship_report(tx)
    for party in PAIR:
        side = party.removesuffix("_id")
        out = out.join(flags.select(F.col("company_id").alias(party), F.col("fraud").alias(f"{side}_fraud_flag"),
                                    F.col("blacklist").alias(f"{side}_blacklist_flag")), party, "left")
    return out.select(*PAIR, "is_self_transaction", "frequency", "max_amount", "upper_bound", "count_above_upperbound",
                      "buyer_fraud_flag", "buyer_blacklist_flag", "seller_fraud_flag", "seller_blacklist_flag")


def payment_summaries(tx: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of amounts and times, per day and overall.

    Times are seconds since 1970 on the wall clock. The overall rows have a
    null day and remain when there are no payments.
    """
    values = F.array(F.struct(F.lit(AMOUNT).alias("column_name"), F.col(AMOUNT).cast("double").alias("v")), *[
        F.struct(F.lit(c).alias("column_name"), (micros_between(epoch_start(), c) / 1e6).alias("v")) for c in TIMES])
    rows = tx.select(F.to_date("transaction_created_datetime").alias("day"), F.explode(values).alias("x")).select("day", "x.*")
    probs = {"q25": 0.25, "median": 0.5, "q75": 0.75}

    def summary(keys: list[str]) -> DataFrame:
        basic = rows.groupBy(*keys).agg(F.count("v").alias("value_count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                        F.min("v").alias("min"), F.max("v").alias("max"))
        return basic.join(group_quantiles(rows, keys, "v", probs).drop("n"), keys, "left")

    names = tx.sparkSession.createDataFrame([(AMOUNT,), *[(c,) for c in TIMES]], "column_name string")
    overall = names.join(summary(["column_name"]), "column_name", "left").withColumn("day", F.lit(None).cast("date"))
    out = summary(["day", "column_name"]).unionByName(overall)
    return out.select("day", "column_name", F.coalesce("value_count", F.lit(0).cast("long")).alias("value_count"), "mean",
                      F.when(F.col("column_name") == AMOUNT, F.col("std")).alias("std"), "min", "q25", "median", "q75", "max")


def request_settlement(requests: DataFrame, links: DataFrame, tx: DataFrame) -> DataFrame:
    """Per request the payments made for it, what they paid and the fee's share of that.

    ``links`` names each request's payments. Links are joined to payments
    first and summed per request and seller, so requests meet few rows.
    """
    paid = (links.distinct().join(tx.select("dpt_id", "seller_id", AMOUNT, TIMES[0]), "dpt_id")
            .groupBy("request_id", "seller_id").agg(F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("amount"),
                                                    F.min(TIMES[0]).alias("first")))
    by_request = paid.groupBy("request_id").agg(
        F.sum("n").alias("payment_count"), F.sum("amount").alias("paid_amount"), F.min("first").alias("first_paid"),
        F.collect_list(F.struct("seller_id", "n")).alias("sellers"))
    other = F.aggregate(F.filter("sellers", lambda s: s["seller_id"] != F.col("company_id")), F.lit(0).cast("long"),
                        lambda total, s: total + s["n"])
    return requests.join(by_request, "request_id", "left").select(
        "request_id", "company_id", "total_fee_amount", F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"),
        "paid_amount", "first_paid", F.when(F.col("paid_amount") > 0, pct("total_fee_amount", "paid_amount")).alias("fee_pct"),
        F.coalesce(other, F.lit(0).cast("long")).alias("other_seller_count"))


def unmatched_links(requests: DataFrame, links: DataFrame, tx: DataFrame) -> DataFrame:
    """Links whose request or payment is unknown, each once."""
    known = links.distinct().join(requests.select("request_id").distinct(), "request_id", "left_semi") \
        .join(tx.select("dpt_id"), "dpt_id", "left_semi")
    return links.distinct().exceptAll(known.select(*links.columns))
