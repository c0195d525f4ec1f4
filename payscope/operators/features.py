"""Behavioural features: gaps, bursts, unusual amounts, relationship scores, scaling, moments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import epoch_seconds, is_promo, round_half_even, seconds_between, with_scalars
from payscope.operators.audits import pair_counts
from payscope.operators.ordered import SLICE_ROWS, group_quantiles, join_groups, large_groups, previous_within, with_group_quantiles
from payscope.sources.tables import step_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

METRIC_COLUMNS = ["dpt_id", "transaction_updated_datetime", "buyer_id", "seller_id",
                  "transaction_created_datetime", "transaction_amount", "time_diff",
                  "burst_activity", "unusual_gap", "burst_amount"]


# Payments that a task orders at a time: a few ten MB, which fit into its memory.
ORDERED_ROWS = 100_000

# Total order of a party's payments.
HISTORY_ORDER = ["transaction_created_datetime", "dpt_id", "transaction_updated_datetime"]


def inter_arrival(tx: DataFrame) -> DataFrame:
    """Add ``time_diff``: seconds since the buyer's previous row, 0 for the first.

    Copies of one payment version count once. Rows without a buyer are
    dropped. Skew-safe: a hot buyer is split over many tasks.
    """
    rows = previous_within(tx.select(*METRIC_COLUMNS[:6]), ["buyer_id"], HISTORY_ORDER, "_previous")
    gap = seconds_between("_previous", "transaction_created_datetime")
    return rows.withColumn("time_diff", F.coalesce(gap, F.lit(0.0))).drop("_previous")


def buyer_quartiles(gaps: DataFrame) -> DataFrame:
    """Per buyer: its rows (``buyer_rows``), quartiles of ``time_diff`` (all rows) and of non-null amounts.

    Both measures go through one ranked pass keyed by (buyer, measure).
    """
    long = (gaps.select("buyer_id", F.lit("gap").alias("_m"), F.col("time_diff").alias("_v"))
            .unionByName(gaps.select("buyer_id", F.lit("amount").alias("_m"),
                                     F.col("transaction_amount").alias("_v"))))
    q = group_quantiles(long, ["buyer_id", "_m"], "_v", QUARTILES)
    pivot = [F.max(F.when(F.col("_m") == "gap", F.col("n"))).alias("buyer_rows")]
    for m in ("gap", "amount"):
        for k in QUARTILES:
            pivot.append(F.max(F.when(F.col("_m") == m, F.col(k))).alias(f"{m}_{k}"))
    return q.groupBy("buyer_id").agg(*pivot)


def _gaps_and_quartiles(tx: DataFrame, partitions: int) -> DataFrame:
    """``inter_arrival`` with the columns of ``buyer_quartiles``, for buyers whose payments fit into one task.

    All steps work on the payments of one buyer, so these are shuffled once.
    They are ordered three times, and full memory would write them to disk each
    time, so the caller names enough ``partitions`` to keep a task's share small.
    """
    tx = tx.repartition(partitions, "buyer_id")
    order, row = Window.partitionBy("buyer_id").orderBy(*HISTORY_ORDER), F.struct(*HISTORY_ORDER)
    rows = tx.select(*METRIC_COLUMNS[:6]).withColumn("_before", F.lag(row).over(order)).where(~F.col("_before").eqNullSafe(row))
    gap = seconds_between("_before.transaction_created_datetime", "transaction_created_datetime")
    gaps = rows.withColumn("time_diff", F.coalesce(gap, F.lit(0.0))).drop("_before")
    return with_group_quantiles(gaps, ["buyer_id"], {"time_diff": "gap", "transaction_amount": "amount"}, QUARTILES).withColumnRenamed("gap_n", "buyer_rows")


def transaction_frequency_metrics(tx: DataFrame, burst_ratio: float = 0.1, fence: float = 1.5,
                                  min_count: int = 5, task_rows: int = SLICE_ROWS, ordered_rows: int = ORDERED_ROWS) -> DataFrame:
    """Per payment: time_diff and the burst_activity, unusual_gap and burst_amount flags.

    Statistics cover the buyer's whole history, later rows included, and the
    first row's zero gap. All flags are 0 for buyers with fewer than
    ``min_count`` rows; a null amount never sets burst_amount. ``tx`` may hold
    copies of a payment version, which count once. Only buyers with more than
    ``task_rows`` payments are spread over several tasks, which shuffles their payments several times.
    A task orders about ``ordered_rows`` payments, or those of one buyer with more.
    """
    tx = tx.where(F.col("buyer_id").isNotNull())
    hot_ids = [r["buyer_id"] for r in large_groups(tx, ["buyer_id"], task_rows).collect()]  # at most a fixed number
    partitions = max(tx.sparkSession.sparkContext.defaultParallelism, math.ceil(tx.count() / ordered_rows))
    j = _gaps_and_quartiles(tx.where(~F.col("buyer_id").isin(hot_ids)) if hot_ids else tx, partitions)
    if hot_ids:
        gaps = step_table(inter_arrival(tx.where(F.col("buyer_id").isin(hot_ids))))  # read for the quartiles and again for the flags
        j = j.unionByName(join_groups(gaps, buyer_quartiles(gaps), ["buyer_id"], "left"), allowMissingColumns=True)
    enough = F.col("buyer_rows") >= min_count
    td, amt = F.col("time_diff"), F.col("transaction_amount")
    gap_iqr = F.col("gap_q3") - F.col("gap_q1")
    amt_iqr = F.col("amount_q3") - F.col("amount_q1")
    burst = enough & (td > 0) & (td < F.lit(burst_ratio) * F.col("gap_median"))
    unusual = enough & (td > F.col("gap_median") + F.lit(fence) * gap_iqr)
    amount_out = enough & ((amt < F.col("amount_median") - F.lit(fence) * amt_iqr)
                           | (amt > F.col("amount_median") + F.lit(fence) * amt_iqr))

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    return j.select(*METRIC_COLUMNS[:7], flag(burst).alias("burst_activity"),
                    flag(unusual).alias("unusual_gap"), flag(amount_out).alias("burst_amount"))


def is_suspicious() -> F.Column:
    """A metrics row with an unusual amount together with a burst or an unusual gap."""
    return (F.col("burst_amount") == 1) & ((F.col("burst_activity") == 1) | (F.col("unusual_gap") == 1))


def relationship_score(tx: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Score each ordered pair from ``lo`` to ``hi`` by min-max scaled log1p of its count."""
    pairs = pair_counts(tx).withColumn("_l", F.log1p(F.col("frequency").cast("double")))
    bounds = pairs.agg(F.min("_l").alias("_lmin"), F.max("_l").alias("_lmax"))
    low, high = F.col("_lmin"), F.col("_lmax")
    scaled = F.lit(float(lo)) + F.lit(float(hi - lo)) * (F.col("_l") - low) / (high - low)
    score = F.when(high == low, F.lit(lo)).otherwise(round_half_even(scaled).cast("int"))
    return (with_scalars(pairs, bounds)
            .select("buyer_id", "seller_id", score.cast("int").alias("relationship_score")))


def promotion_exploitation(tx: DataFrame, more_than: int = 3) -> DataFrame:
    """Every buyer, as company_id, with 1 when one promotion was used more than ``more_than`` times."""
    per_promo = (tx.where(F.col("buyer_id").isNotNull())
                 .groupBy("buyer_id", "dpt_promotion_id").agg(F.count(F.lit(1)).alias("_uses")))
    flag = F.max(F.when(is_promo() & (F.col("_uses") > more_than), F.lit(1)).otherwise(F.lit(0)))
    return (per_promo.groupBy("buyer_id").agg(flag.cast("int").alias("is_promotion_exploitation"))
            .withColumnRenamed("buyer_id", "company_id"))


def _min_max_scaled(value: F.Column, lo: str, hi: str) -> F.Column:
    rng = F.col(hi) - F.col(lo)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.0)) \
        .otherwise((value - F.col(lo)) / rng)


def scaled_transactions(tx: DataFrame) -> DataFrame:
    """Add min-max scaled log1p amount and scaled creation second to every row.

    The log amount is defined for amounts above -1; other rows get null. A zero
    range scales to 0. Minimum and maximum are one global aggregate, added as constants.
    """
    log_amount = F.when(F.col("transaction_amount") > -1, F.log1p("transaction_amount"))
    with_raw = tx.withColumns({"_a": log_amount, "_s": epoch_seconds("transaction_created_datetime")})
    bounds = with_raw.agg(F.min("_a").alias("_amin"), F.max("_a").alias("_amax"),
                          F.min("_s").alias("_smin"), F.max("_s").alias("_smax"))
    return (with_scalars(with_raw, bounds)
            .withColumns({
                "normalized_transaction_amount": _min_max_scaled(F.col("_a"), "_amin", "_amax"),
                "normalized_transaction_time": _min_max_scaled(F.col("_s").cast("double"), "_smin", "_smax"),
            })
            .drop("_a", "_s", "_amin", "_amax", "_smin", "_smax"))


def shape_moments(tx: DataFrame) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of pair counts, amounts and creation seconds."""
    pairs = pair_counts(tx).select(F.lit("pair_count").alias("measure"),
                                   F.col("frequency").cast("double").alias("_v"))
    amounts = tx.select(F.lit("transaction_amount").alias("measure"),
                        F.col("transaction_amount").alias("_v"))
    times = tx.select(F.lit("created_epoch_seconds").alias("measure"),
                      epoch_seconds("transaction_created_datetime").cast("double").alias("_v"))
    found = moments_by(pairs.unionByName(amounts).unionByName(times), "measure", "_v")
    names = tx.sparkSession.createDataFrame(
        [("pair_count",), ("transaction_amount",), ("created_epoch_seconds",)], "measure string")
    return (names.join(found, "measure", "left")
            .select("measure", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "skewness", "kurtosis"))


def moments_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n, sample skewness G1 and sample excess kurtosis G2 of non-null values."""
    v = F.col(value)
    m = (df.where(v.isNotNull()).groupBy(key)
         .agg(F.count(v).alias("n"), F.avg(v).alias("_mean"),
              F.min(v).alias("_min"), F.max(v).alias("_max")))
    centred = df.where(v.isNotNull()).join(F.broadcast(m), key)
    d = v - F.col("_mean")
    agg = centred.groupBy(key, "n", "_min", "_max").agg(
        F.avg(d * d).alias("_m2"), F.avg(d * d * d).alias("_m3"), F.avg(d * d * d * d).alias("_m4"))
    n = F.col("n").cast("double")
    g1 = F.col("_m3") / F.pow(F.col("_m2"), 1.5)
    g2 = F.col("_m4") / (F.col("_m2") * F.col("_m2")) - F.lit(3.0)
    flat = F.col("_min") == F.col("_max")
    skew = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(flat, F.lit(0.0)) \
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(F.col("n") < 4, F.lit(None).cast("double")).when(flat, F.lit(0.0)) \
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select(F.col(key).alias("measure"), F.col("n").cast("bigint"),
                      skew.alias("skewness"), kurt.alias("kurtosis"))
