"""Activity over time: mergeable daily summaries, shifts in a seller's payment level, and monthly features per company."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import is_promo, month_text
from payscope.session import share_package

# Distinct counts: standard error 0.8%. Quantiles: rank error about 0.1% of the rows, none up to this many rows.
DISTINCT_BITS = 14
QUANTILE_ITEMS = 4096
SELLERS_AT_ONCE = 2000


def daily_summaries(tx: DataFrame) -> DataFrame:
    """One row per date with payments: their number and sketches of buyers and amounts, which can be merged with other dates'."""
    return (tx.groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.count("transaction_amount").alias("amount_count"),
                 F.hll_sketch_agg("buyer_id", DISTINCT_BITS).alias("buyers"),
                 F.kll_sketch_agg_double("transaction_amount", QUANTILE_ITEMS).alias("amounts"))
            .where(F.col("transaction_date").isNotNull()))


def merged_activity(summaries: DataFrame, *keys: str) -> DataFrame:
    """Payments, active buyers, median and 99th percentile amount of all summaries with the same ``keys``, or of all."""
    merged = summaries.groupBy(*keys).agg(
        F.coalesce(F.sum("payment_count"), F.lit(0)).alias("payment_count"), F.sum("amount_count").alias("_n"),
        F.hll_union_agg("buyers").alias("_buyers"), F.kll_merge_agg_double("amounts").alias("_amounts"))

    def amount_at(p: float) -> F.Column:
        return F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_amounts", F.lit(p)))

    return merged.select(*keys, "payment_count", F.hll_sketch_estimate("_buyers").alias("active_buyers"),
                         amount_at(0.5).alias("median_amount"), amount_at(0.99).alias("p99_amount"))


def rolling_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every summarised date, the activity of that date and the ``days`` - 1 dates before it."""
    covers = F.explode(F.sequence("transaction_date", F.date_add("transaction_date", days - 1)))
    spread = summaries.withColumn("transaction_date", covers)
    return merged_activity(spread.join(summaries.select("transaction_date"), "transaction_date", "left_semi"), "transaction_date")


def level_ends(counts: np.ndarray, penalty: float) -> np.ndarray:
    """For every row and week, where the run that starts there ends in the best split of the weeks from there on.

    A split is worth the sum of S * ln(S / w) over its runs (S payments in w
    weeks), less ``penalty`` for each shift. Working from the last week back,
    the best split from a week on is one run and the best split after it. Of
    equal splits the one with the earliest shifts is kept.
    """
    sellers, weeks = counts.shape
    until = np.concatenate([np.zeros((sellers, 1)), np.cumsum(counts, axis=1, dtype=float)], axis=1)
    # Measuring rates against the seller's mean adds the same to every split and keeps the numbers small.
    mean = np.maximum(until[:, -1:], 1) / weeks
    slack = 1e-9 + 1e-13 * until[:, -1:]
    best = np.zeros((sellers, weeks + 1))
    best[:, weeks] = penalty
    ends = np.empty((sellers, weeks), dtype=np.int64)
    for start in range(weeks - 1, -1, -1):
        paid = until[:, start + 1:] - until[:, start:start + 1]
        rate = paid / (np.arange(1, weeks - start + 1) * mean)
        worth = paid * np.log(np.where(paid > 0, rate, 1.0)) + best[:, start + 1:] - penalty
        top = worth.max(axis=1, keepdims=True)
        ends[:, start] = start + 1 + np.argmax(worth >= top - slack, axis=1)
        best[:, start] = top[:, 0]
    return ends


def _levels(sellers: pd.DataFrame, weeks: int, penalty: float) -> pd.DataFrame:
    counts = np.zeros((len(sellers), weeks), dtype=np.int64)
    rows = np.repeat(np.arange(len(sellers)), sellers["weeks"].map(len))
    counts[rows, np.concatenate(sellers["weeks"].to_list())] = np.concatenate(sellers["counts"].to_list())
    ends, ids = level_ends(counts, penalty), sellers["seller_id"].to_numpy()
    row, start, before = np.arange(len(sellers)), (counts > 0).argmax(axis=1), np.full(len(sellers), np.nan)
    until = np.concatenate([np.zeros((len(sellers), 1), dtype=np.int64), counts.cumsum(axis=1)], axis=1)
    found = []
    while len(row):
        end = ends[row, start]
        paid = until[row, end] - until[row, start]
        rate = paid / (end - start)
        found.append(pd.DataFrame({"seller_id": ids[row], "start": start, "week_count": end - start, "payment_count": paid,
                                   "weekly_rate": rate, "previous_rate": pd.array(before, dtype="Float64")}))
        more = end < weeks
        row, start, before = row[more], end[more], rate[more]
    return pd.concat(found)


def activity_levels(tx: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Runs of weeks in which a seller's number of payments stays at one level (``level_ends``), one row per run.

    Weeks start at the earliest date; a last week that is not over is left
    out. Payments are counted per seller and week first, so a seller of any
    size is one short row of weekly counts when its levels are searched.
    """
    date = F.to_date("transaction_created_datetime")
    sold = tx.where(F.col("seller_id").isNotNull())
    first, last = sold.agg(F.min(date), F.max(date)).first()
    weeks = ((last - first).days + 1) // 7 if first else 0
    first = first or dt.date(1970, 1, 1)
    week = F.floor(F.datediff(date, F.lit(first)) / 7).cast("int")
    weekly = (sold.groupBy("seller_id", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).where(F.col("week") < weeks)
              .groupBy("seller_id").agg(F.collect_list(F.struct("week", "n")).alias("w"))
              .select("seller_id", F.col("w.week").alias("weeks"), F.col("w.n").alias("counts")))
    share_package(tx.sparkSession)

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SELLERS_AT_ONCE):
                yield _levels(batch.iloc[at:at + SELLERS_AT_ONCE], weeks, penalty)

    runs = weekly.mapInPandas(levels, "seller_id long, start int, week_count long, payment_count long, weekly_rate double, previous_rate double")
    return runs.select("seller_id", F.date_add(F.lit(first), F.col("start") * 7).alias("run_start"),
                       "week_count", "payment_count", "weekly_rate", "previous_rate")


def monthly_company_features(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Payments, amounts, promotions and partners per company and month, with the company's fraud flag.

    A company has a row for every month from its first payment to the latest
    month of the table. A row uses payments up to its own month only, so a
    model trained on early months never sees later ones. Payments are summed
    per pair and month before anything is joined or counted per company.
    """
    month = F.trunc("transaction_created_datetime", "month")
    pairs = tx.groupBy("buyer_id", "seller_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("amount"), F.count_if(is_promo()).alias("promo"))
    last = tx.agg(F.max(month)).first()[0]
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    names = ["payments_made", "payments_received", "amount_made", "amount_received", "promo_payments", "new_partners"]

    def row(company: str, *values) -> F.Column:
        return F.struct(F.col(company).alias("company_id"), "month", *[v.alias(name) for v, name in zip(values, names)])

    n, amount, promo = F.col("n"), F.col("amount"), F.col("promo")
    paid = pairs.select(F.explode(F.array(row("buyer_id", n, none, amount, nothing, promo, none),
                                          row("seller_id", none, n, nothing, amount, none, none))).alias("r")).select("r.*")
    known = pairs.where(F.col("buyer_id") != F.col("seller_id"))
    met = known.groupBy(F.least("buyer_id", "seller_id").alias("a"), F.greatest("buyer_id", "seller_id").alias("b")).agg(F.min("month").alias("month"))
    partners = met.select(F.explode(F.array(*[row(c, none, none, nothing, nothing, none, none + 1) for c in "ab"])).alias("r")).select("r.*")
    active = paid.unionByName(partners).where(F.col("company_id").isNotNull()).groupBy("company_id", "month").agg(*[F.sum(c).alias(c) for c in names])

    # The months up to the company's next active one have no payments; a company has one row per month in these windows.
    by_month = Window.partitionBy("company_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last))
    filled = active.withColumns({"partners_to_date": F.sum("new_partners").over(by_month), "_until": until}).withColumn(
        "_month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
    flags = companies.groupBy("company_id").agg(F.max("user_fraud_flag").cast("int").alias("user_fraud_flag"))
    return filled.join(flags, "company_id", "left").select(
        "company_id", month_text("_month").alias("month"),
        *[F.when(F.col("_month") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in names], "partners_to_date", "user_fraud_flag")
