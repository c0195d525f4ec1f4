"""Distributions and trends: summaries, extremes, histograms, daily volume, drill-downs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import (AMOUNT_BIN_EDGES, PAIR_FREQUENCY_EDGES, is_self, pct,
                                        right_closed_bin, with_scalars)
from payscope.operators.audits import pair_counts
from payscope.operators.ordered import global_quantiles, join_groups, value_ranks

AMOUNT = "transaction_amount"
# Accuracy of the approximate quantile sketch: rank error at most n / 10000,
# inside the 0.001 * n allowed for the approximate reports.
APPROX_ACCURACY = 10000


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row tables side by side; an empty right gives nulls."""
    found = right.take(1)
    values = found[0] if found else [None] * len(right.columns)
    return left.withColumns({f.name: F.lit(v).cast(f.dataType) for f, v in zip(right.schema.fields, values)})


def amount_summary(tx: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of non-null amounts."""
    basic = tx.agg(F.count(AMOUNT).alias("count"), F.avg(AMOUNT).alias("mean"),
                   F.stddev_samp(AMOUNT).alias("std"), F.min(AMOUNT).alias("min"), F.max(AMOUNT).alias("max"))
    q = global_quantiles(tx, AMOUNT, {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return _one_row_join(basic, q).select("count", "mean", "std", "min", "q25", "median", "q75", "max")


def extreme_counts(tx: DataFrame, column: str = AMOUNT) -> DataFrame:
    """Smallest and largest value and the number of rows holding each."""
    bounds = tx.agg(F.min(column).alias("min_amount"), F.max(column).alias("max_amount"))
    return (with_scalars(tx, bounds)
            .agg(F.first("min_amount", ignorenulls=True).alias("_mn"), F.first("max_amount", ignorenulls=True).alias("_mx"),
                 F.count_if(F.col(column) == F.col("min_amount")).alias("rows_at_min"),
                 F.count_if(F.col(column) == F.col("max_amount")).alias("rows_at_max"))
            .select(F.col("_mn").alias("min_amount"), "rows_at_min", F.col("_mx").alias("max_amount"), "rows_at_max"))


def _bins(spark, edges, with_zero: bool, dtype: str) -> DataFrame:
    rows = [(0, 0.0, 0.0)] if with_zero else []
    rows += [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))]
    return (spark.createDataFrame(rows, "bin_index int, lower_bound double, upper_bound double")
            .select("bin_index", F.col("lower_bound").cast(dtype), F.col("upper_bound").cast(dtype)))


def amount_histogram(tx: DataFrame) -> DataFrame:
    """Rows in the zero bin and nine (lo, hi] amount bins, with shares of all rows."""
    binned = tx.select(right_closed_bin(AMOUNT, AMOUNT_BIN_EDGES, zero_bin=True).alias("bin_index"))
    counts = binned.groupBy("bin_index").agg(F.count(F.lit(1)).alias("_c"))
    total = tx.agg(F.count(F.lit(1)).alias("_total"))
    bins = _bins(tx.sparkSession, AMOUNT_BIN_EDGES, True, "double")
    return (with_scalars(bins.join(F.broadcast(counts), "bin_index", "left"), total)
            .select("bin_index", "lower_bound", "upper_bound",
                    F.coalesce("_c", F.lit(0)).cast("bigint").alias("transaction_count"),
                    pct(F.coalesce("_c", F.lit(0)), "_total").alias("pct")))


def pair_frequency_histogram(tx: DataFrame) -> DataFrame:
    """Ordered pairs per (lo, hi] frequency bin, with shares of all pairs."""
    pairs = pair_counts(tx)
    counts = (pairs.select(right_closed_bin("frequency", PAIR_FREQUENCY_EDGES).alias("bin_index"))
              .groupBy("bin_index").agg(F.count(F.lit(1)).alias("_c")))
    total = pairs.agg(F.count(F.lit(1)).alias("_total"))
    bins = _bins(tx.sparkSession, PAIR_FREQUENCY_EDGES, False, "bigint")
    return (with_scalars(bins.join(F.broadcast(counts), "bin_index", "left"), total)
            .select("bin_index", "lower_bound", "upper_bound",
                    F.coalesce("_c", F.lit(0)).cast("bigint").alias("pair_count"),
                    pct(F.coalesce("_c", F.lit(0)), "_total").alias("pct")))


def heavy_pair_self_share(tx: DataFrame, more_than: int = 100) -> DataFrame:
    """Among pairs with more than ``more_than`` rows: how many are self pairs."""
    heavy = pair_counts(tx).where(F.col("frequency") > more_than)
    return (heavy.agg(F.count(F.lit(1)).alias("heavy_pairs"),
                      F.count_if(F.col("is_self_transaction") == 1).alias("self_pairs"))
            .select("heavy_pairs", "self_pairs", pct("self_pairs", "heavy_pairs").alias("self_pct")))


def self_share_by_amount(tx: DataFrame) -> DataFrame:
    """Per amount bin: rows, self-payments and their share within the bin (0 when empty)."""
    binned = tx.select(right_closed_bin(AMOUNT, AMOUNT_BIN_EDGES, zero_bin=True).alias("bin_index"),
                       is_self().alias("_self"))
    counts = binned.groupBy("bin_index").agg(F.count(F.lit(1)).alias("_c"), F.count_if("_self").alias("_s"))
    bins = _bins(tx.sparkSession, AMOUNT_BIN_EDGES, True, "double").select("bin_index")
    c, s = F.coalesce("_c", F.lit(0)), F.coalesce("_s", F.lit(0))
    return (bins.join(F.broadcast(counts), "bin_index", "left")
            .select("bin_index", c.cast("bigint").alias("transaction_count"), s.cast("bigint").alias("self_transactions"),
                    F.coalesce(pct(s, c), F.lit(0.0)).alias("self_pct")))


def daily_volume(tx: DataFrame) -> DataFrame:
    """Total amount and row count per calendar date of creation."""
    return (tx.groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"))
            .agg(F.sum(AMOUNT).alias("total_transaction_amount"),
                 F.count(F.lit(1)).alias("transaction_count")))


def day_range(day: str | dt.date) -> tuple[Column, Column]:
    """[midnight, next midnight) of a date as zone-less times, so the filter pushes down."""
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())
    end = start + dt.timedelta(days=1)
    return (F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"),
            F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))


def created_on(tx: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows created on one day."""
    start, end = day_range(day)
    created = F.col("transaction_created_datetime")
    return tx.where((created >= start) & (created < end))


def day_drilldown(tx: DataFrame, day: str = "2023-08-21") -> DataFrame:
    """One day's rows, largest amounts first, nulls last."""
    return (created_on(tx, day)
            .orderBy(F.col(AMOUNT).desc_nulls_last(), "dpt_id", "transaction_updated_datetime"))


def peak_day_drilldown(tx: DataFrame) -> DataFrame:
    """Rows of the day with the largest total amount, with their amount rank that day.

    amount_rank = 1 + rows that day with a strictly larger amount.
    """
    day = F.to_date("transaction_created_datetime")
    peak = (daily_volume(tx).where(F.col("total_transaction_amount").isNotNull())
            .orderBy(F.col("total_transaction_amount").desc(), "transaction_date").limit(1)
            .select(F.col("transaction_date").alias("peak_date")))
    rows = tx.withColumn("peak_date", day).join(F.broadcast(peak), "peak_date")
    ranks = value_ranks(rows, AMOUNT, "amount_rank")
    return join_groups(rows, ranks, [AMOUNT], "left").select(*tx.columns, "peak_date", "amount_rank")


def box_summary(tx: DataFrame, column: str = AMOUNT, k: float = 1.5, approximate: bool = False) -> DataFrame:
    """Quartiles, whisker ends within k IQR, count outside them and n; one row, also without values.

    With ``approximate`` the quartiles come from a mergeable quantile sketch;
    the rest is exact given those quartiles.
    """
    values = tx.where(F.col(column).isNotNull())
    if approximate:
        q = values.agg(F.percentile_approx(column, [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q")) \
            .select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    else:
        q = global_quantiles(values, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(k) * F.col("iqr")
    hi = F.col("q3") + F.lit(k) * F.col("iqr")
    v = F.col(column)
    stats = with_scalars(values, q).agg(
        *[F.max(c).alias(c) for c in ("q1", "median", "q3", "iqr")],
        F.min(F.when(v >= lo, v)).alias("lower_whisker"), F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outlier_count"), F.count(F.lit(1)).alias("n"))
    return stats.select("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count", "n")


APPROX_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_percentiles(tx: DataFrame, column: str = AMOUNT, probs: list[float] = APPROX_PERCENTILES) -> DataFrame:
    """Approximate quantiles from Spark's mergeable sketch: one row per probability."""
    q = tx.agg(F.percentile_approx(column, probs, APPROX_ACCURACY).alias("_q"))
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.get(F.col("_q"), F.lit(i)).alias("v"))
                      for i, p in enumerate(probs)])
    return (q.select(F.explode(pairs).alias("_pv"))
            .select(F.col("_pv.p").alias("percentile"), F.col("_pv.v").alias("amount_value")))


def approx_above_quantile(tx: DataFrame, column: str = AMOUNT, q: float = 0.99) -> DataFrame:
    """Rows strictly above an approximate q-quantile from the sketch."""
    t = tx.agg(F.percentile_approx(column, q, APPROX_ACCURACY).alias("_t"))
    return with_scalars(tx, t).where(F.col(column) > F.col("_t")).drop("_t")


def approx_daily_distinct_buyers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per day from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return (tx.where(F.col("buyer_id").isNotNull())
            .groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"))
            .agg(F.approx_count_distinct("buyer_id", rsd).alias("distinct_buyers")))
