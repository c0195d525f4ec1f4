"""The risk summary follows from the metrics alone."""

from __future__ import annotations

from payscope.operators.cohorts import buyer_risk_summary


def test_counts_per_buyer(spark):
    # Buyer, seller, burst_activity, unusual_gap, burst_amount.
    metrics = spark.createDataFrame([(1, 1, 1, 0, 1), (1, 2, 0, 1, 1), (1, 2, 0, 0, 1), (1, 3, 0, 0, 0), (1, None, 1, 0, 0), (2, 2, 0, 0, 0)],
                                    "buyer_id long, seller_id long, burst_activity int, unusual_gap int, burst_amount int")
    companies = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, 0, 1), (2, 1, 1), (3, 0, 0)], "company_id long, user_fraud_flag int, blacklist_account_flag int")
    exploitation = spark.createDataFrame([(1, 1)], "company_id long, is_promotion_exploitation int")
    got = sorted(tuple(r) for r in buyer_risk_summary(metrics, companies, exploitation).collect())
    assert got == [(1, 5, 1, 2, 1, 1, 1), (2, 1, 1, 0, 0, 0, 1)]
