"""Fraud scoring of companies from payment behaviour with Spark ML.

Features are built with grouped aggregations per company (as buyer and as
seller) and the company's own verification fields; the fraud and blacklist
flags are never features. The label of a company is the maximum fraud flag
over its rows. A gradient-boosted tree model is trained on labelled companies
outside the held-out set and scores every company.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import is_promo, is_self
from payscope.sources.tables import step_table

NUMERIC_FEATURES = [
    "buy_count", "buy_amount_log", "buy_mean_log", "buy_max_log", "buy_self_share", "buy_promo_share",
    "buy_distinct_sellers", "buy_active_days", "buy_night_share", "buy_zero_amount_count",
    "sell_count", "sell_amount_log", "sell_distinct_buyers",
    "phone_verified", "email_verified", "testing_account", "registered_year",
]
CATEGORICAL_FEATURES = ["company_kyc_status_name", "company_kyb_status_name", "company_type_group"]


def held_out(company_id: Column, modulus: int = 5) -> Column:
    """Companies whose labels are kept out of training."""
    return F.pmod(company_id, F.lit(modulus)) == 0


def _log(c: Column) -> Column:
    return F.log1p(F.greatest(c, F.lit(0.0)))


def company_features(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per distinct company id: payment behaviour, verification fields and ``label``."""
    hour = F.hour("transaction_created_datetime")
    amount = F.col("transaction_amount")
    buy = (tx.where(F.col("buyer_id").isNotNull()).groupBy(F.col("buyer_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("buy_count"),
        _log(F.sum(amount)).alias("buy_amount_log"),
        _log(F.avg(amount)).alias("buy_mean_log"),
        _log(F.max(amount)).alias("buy_max_log"),
        F.avg(is_self().cast("double")).alias("buy_self_share"),
        F.avg(is_promo().cast("double")).alias("buy_promo_share"),
        F.count_distinct("seller_id").alias("buy_distinct_sellers"),
        F.count_distinct(F.to_date("transaction_created_datetime")).alias("buy_active_days"),
        F.avg(((hour < 6) | (hour > 22)).cast("double")).alias("buy_night_share"),
        F.count_if(amount == 0).alias("buy_zero_amount_count")))
    sell = (tx.where(F.col("seller_id").isNotNull()).groupBy(F.col("seller_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("sell_count"),
        _log(F.sum(amount)).alias("sell_amount_log"),
        F.count_distinct("buyer_id").alias("sell_distinct_buyers")))
    own = (companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max("user_fraud_flag").cast("double").alias("label"),
        F.max("company_phone_verified_flag").cast("double").alias("phone_verified"),
        F.max("company_email_verified_flag").cast("double").alias("email_verified"),
        F.max("testing_account_flag").cast("double").alias("testing_account"),
        F.year(F.min("company_registered_datetime")).cast("double").alias("registered_year"),
        *[F.min(c).alias(c) for c in CATEGORICAL_FEATURES]))
    out = own.join(buy, "company_id", "left").join(sell, "company_id", "left")
    return out.fillna(0.0, subset=NUMERIC_FEATURES).fillna("missing", subset=CATEGORICAL_FEATURES)


def fraud_scores(tx: DataFrame, companies: DataFrame, seed: int = 7) -> DataFrame:
    """``company_id`` and ``fraud_score`` in [0, 1] for every distinct company id.

    Training uses labelled companies that are not held out; the model is
    small (a few hundred trees' worth of splits) and scoring is a distributed
    map over the feature rows.
    """
    feats = step_table(company_features(tx, companies))  # read in every round of training
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_idx" for c in CATEGORICAL_FEATURES],
                                outputCol="features")
    train = feats.where(F.col("label").isNotNull() & ~held_out(F.col("company_id")))
    coded = Pipeline(stages=indexers).fit(train)
    most_values = max(len(stage.labels) for stage in coded.stages) + 1  # trees need a bin for each, and one for the rest
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=25, maxDepth=5, stepSize=0.2,
                        subsamplingRate=0.8, maxBins=max(64, most_values), seed=seed)
    model = Pipeline(stages=[coded, assembler, gbt]).fit(train)
    scored = model.transform(feats)
    result = scored.select("company_id", vector_to_array("probability")[1].alias("fraud_score"))
    return result
