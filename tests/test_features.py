"""Frequency metrics of buyers of any size."""

from __future__ import annotations

from pyspark.sql import functions as F

from payscope.operators.features import transaction_frequency_metrics

from compare import assert_same_rows


def _payments(spark):
    # Buyer 0 has half of the payments; amounts may be null, times repeat and every fifth row comes twice.
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("dpt_id"), F.when(F.col("id") % 2 > 0, F.col("id") % 90).otherwise(0).alias("buyer_id"),
        F.when(F.col("id") % 101 > 0, F.lit(7)).alias("seller_id"),
        F.when(F.col("id") % 11 > 0, F.pow(F.xxhash64("id") % 50, F.lit(2)) / 7).alias("transaction_amount"),
        F.timestamp_add("SECOND", F.pmod(F.xxhash64("id"), F.lit(997)) * 37, F.lit("2024-01-01").cast("timestamp_ntz")).alias("transaction_created_datetime"))
    rows = rows.withColumn("transaction_updated_datetime", F.col("transaction_created_datetime"))
    return rows.unionByName(rows.where("CAST(dpt_id AS int) % 5 = 0"))


def test_metrics_are_the_same_when_large_buyers_are_spread(spark):
    tx = _payments(spark)
    got = transaction_frequency_metrics(tx).toPandas()
    assert len(got) == 3000 and all(got[c].sum() > 0 for c in ("burst_activity", "unusual_gap", "burst_amount"))
    for task_rows in (1000, 1):
        assert_same_rows(transaction_frequency_metrics(tx, task_rows=task_rows), got)


def test_payments_are_shuffled_once(spark):
    plan = transaction_frequency_metrics(_payments(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_tasks_order_few_payments_at_a_time(spark):
    found = transaction_frequency_metrics(_payments(spark).where("buyer_id > 0"), ordered_rows=50)
    rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 1500 and max(rows) < 300
