"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``most`` documents (``doc_id``, ``text``, ``label``) of each class 0 and 1, and the classes' full counts.

    A hash of the document id picks them, so the choice does not depend on how
    the tables are stored. Rows without a label or an id are left out; an id
    with several labels takes the largest.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, F.lit(min(1.0, most / n))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most about 2 * ``most`` pairs of numbers, so every task can hold them.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), counts
