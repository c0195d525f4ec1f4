"""The keyed store: batch split, batch order and re-applied batches do not change the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payscope.sources import keyed_store
from payscope.sources.tables import PAYMENTS, read_table

from compare import assert_same_rows

KEY, ORDER = ["dpt_id"], ["transaction_updated_datetime"]


def test_split_order_and_rerun(spark, sf0001, scratch_dir):
    rows = read_table(spark, sf0001, PAYMENTS)
    whole = keyed_store.latest_per_key(rows, KEY, ORDER)

    store = os.path.join(scratch_dir, "store")
    parts = rows.withColumn("_b", F.pmod(F.xxhash64("dpt_id", "transaction_updated_datetime"), F.lit(5)))
    for b in (3, 1, 4, 0, 2, 3):  # out of order, batch 3 twice
        keyed_store.apply_batch(parts.where(F.col("_b") == b).drop("_b"), store, KEY, ORDER, b)
    assert_same_rows(keyed_store.read_current(spark, store, KEY, ORDER), whole.toPandas())
    assert keyed_store.applied_batches(spark, store).count() == 5

    # An older version applied later never replaces the stored newer one.
    older = rows.withColumn("transaction_updated_datetime",
                            F.col("transaction_updated_datetime") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("transaction_amount", F.lit(-1.0))
    keyed_store.apply_batch(older, store, KEY, ORDER, 9)
    assert_same_rows(keyed_store.read_current(spark, store, KEY, ORDER), whole.toPandas())
