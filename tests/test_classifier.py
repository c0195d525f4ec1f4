"""Fraud scores: one per company, in [0, 1], and a held-out AUC of at least 0.8."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payscope.operators.classifier import fraud_scores, held_out
from payscope.plans.context import companies, payments


def test_scores_and_held_out_auc(spark, sf001):
    tx, co = payments(spark, sf001), companies(spark, sf001)
    scores = fraud_scores(tx, co).cache()
    assert scores.count() == co.select("company_id").where("company_id is not null").distinct().count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0

    labels = co.groupBy("company_id").agg(F.max("user_fraud_flag").cast("double").alias("label"))
    active = tx.groupBy(F.col("buyer_id").alias("company_id")).count().where("count >= 5")
    held = (scores.join(labels, "company_id").join(active, "company_id", "left_semi")
            .where(F.col("label").isNotNull() & held_out(F.col("company_id"))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(held)
    assert auc >= 0.8
