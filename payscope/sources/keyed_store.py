"""A keyed table kept current by idempotent batch upserts (merge on read).

Each applied batch is stored as its own partition ``batch=<id>`` of the
store folder, already reduced to one row per key. Applying a batch again
overwrites only that partition with the same rows, so a re-run after a stop
changes nothing. Reading the store keeps, per key, the row with the greatest
order columns over all batches, so the result does not depend on how rows
were split into batches or in which order they were applied, and an older
row never replaces a newer one. A batch costs a write of its own size;
``compact`` folds all batches into one when the count of batches grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    A grouped ``max_by`` over a struct: map-side partial aggregation keeps a
    hot key to one row per task before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def apply_batch(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], batch_id: int) -> None:
    """Upsert ``df`` as batch ``batch_id``; running it twice leaves the store unchanged."""
    reduced = latest_per_key(df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")), keys, order)
    (reduced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def apply_batches(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], batch_col: str) -> None:
    """Upsert many batches in one job; ``batch_col`` (integer) names each row's batch."""
    reduced = latest_per_key(df, [*keys, batch_col], order).withColumnRenamed(batch_col, BATCH)
    (reduced.withColumn(BATCH, F.col(BATCH).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def applied_batches(spark: SparkSession, path: str) -> DataFrame:
    """The batches the store holds, with their row counts."""
    return spark.read.parquet(path).groupBy(BATCH).agg(F.count(F.lit(1)).alias("row_count"))


def read_current(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 schema: T.StructType | str | None = None) -> DataFrame:
    """The current rows: the latest version of every key over all applied batches."""
    reader = spark.read
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    stored = reader.parquet(path)
    columns = [c for c in stored.columns if c != BATCH]
    return latest_per_key(stored, keys, order).select(*columns)


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], into: str) -> DataFrame:
    """Write the current rows of the store at ``path`` as one batch of a new store at ``into``."""
    current = read_current(spark, path, keys, order)
    apply_batch(current, into, keys, order, 0)
    return spark.read.parquet(into)
