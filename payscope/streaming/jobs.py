"""Structured Streaming jobs over payment and export-line streams.

Every job keeps its progress in a checkpoint folder and writes sinks that a
restart cannot double: file sinks (exactly-once through their commit log) or
keyed stores upserted per micro-batch id, which are idempotent. No watermark
is set, so late rows are always counted; whole-row repeats are removed by
streaming de-duplication on (dpt_id, transaction_updated_datetime), which
the tables promise identifies a row, and that state lives in the state store
partitioned over the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.functions.columns import NO_PROMOTION, whole_days_between
from payscope.operators import alerts
from payscope.operators.cleaning import fill_defaults
from payscope.operators.ordered import join_groups
from payscope.operators.promotions import promo_rows
from payscope.operators.rules import flagged_user_transactions, hour_range_label
from payscope.sources import exports, files, keyed_store
from payscope.sources.tables import SCHEMAS

ROW_KEY = ["dpt_id", "transaction_updated_datetime"]


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under folder ``path`` (or the single file ``path``) as a stream, typed like the batch readers."""
    stored = spark.read.parquet(path).schema
    reader = spark.readStream.schema(stored)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    schema = SCHEMAS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# What the streams keep; given to readers, so that an empty store reads as an empty table.
DAILY_VOLUME_SCHEMA = "transaction_date date, total_transaction_amount double, transaction_count long"
OFF_HOURS_SCHEMA = "transaction_date date, hour int, transaction_count long"
PROMO_USAGE_SCHEMA = (
    "buyer_id long, seller_id long, dpt_promotion_id string, count_promotion_usage long, "
    "first_use timestamp_ntz, last_use timestamp_ntz")


def distinct_payments(stream: DataFrame) -> DataFrame:
    """Each payment row once, however often it arrives; null promotion ids become 'no promotion'."""
    return fill_defaults(stream.dropDuplicates(ROW_KEY), {"dpt_promotion_id": NO_PROMOTION})


def _run(stream: DataFrame, checkpoint: str, sink, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_payments(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the latest version of every dpt_id into the keyed store at ``store``."""
    rows = fill_defaults(stream, {"dpt_promotion_id": NO_PROMOTION})

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_store.apply_batch(batch, store, ["dpt_id"], ["transaction_updated_datetime"], batch_id)

    return _run(rows, checkpoint, sink, available_now, mode="append")


def _aggregate_into(agg: DataFrame, keys: list[str], store: str, checkpoint: str,
                    available_now: bool) -> StreamingQuery:
    """Stream changed aggregate rows into a keyed store; the newest batch wins per key."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_store.apply_batch(batch, store, keys, [keyed_store.BATCH], batch_id)

    return _run(agg, checkpoint, sink, available_now)


def daily_volume(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running amount total and row count per created date."""
    agg = (distinct_payments(stream)
           .groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"))
           .agg(F.sum("transaction_amount").alias("total_transaction_amount"),
                F.count(F.lit(1)).alias("transaction_count")))
    return _aggregate_into(agg, ["transaction_date"], store, checkpoint, available_now)


def off_hours_counts(stream: DataFrame, store: str, checkpoint: str, business_hours: tuple[int, int] = (9, 16),
                     available_now: bool = True) -> StreamingQuery:
    """Running row count per (date, clock hour) outside business hours."""
    start, end = business_hours
    hour = F.hour("transaction_created_datetime")
    agg = (distinct_payments(stream).where((hour < start) | (hour > end))
           .groupBy(F.to_date("transaction_created_datetime").alias("transaction_date"), hour.alias("hour"))
           .agg(F.count(F.lit(1)).alias("transaction_count")))
    return _aggregate_into(agg, ["transaction_date", "hour"], store, checkpoint, available_now)


def busy_off_hours(spark: SparkSession, store: str, min_count: int = 12) -> DataFrame:
    """Busy off-hour buckets from the counts the stream maintains."""
    counts = keyed_store.read_current(spark, store, ["transaction_date", "hour"], [keyed_store.BATCH],
                                      OFF_HOURS_SCHEMA)
    return (counts.where(F.col("transaction_count") >= min_count)
            .select("transaction_date", F.col("hour").cast("int").alias("hour"),
                    hour_range_label(F.col("hour")).alias("time_range"), "transaction_count"))


def promo_group_usage(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running use count, first and last use per buyer-seller-promotion group."""
    agg = (promo_rows(distinct_payments(stream)).groupBy("buyer_id", "seller_id", "dpt_promotion_id")
           .agg(F.count(F.lit(1)).alias("count_promotion_usage"),
                F.min("transaction_created_datetime").alias("first_use"),
                F.max("transaction_created_datetime").alias("last_use")))
    return _aggregate_into(agg, ["buyer_id", "seller_id", "dpt_promotion_id"], store, checkpoint, available_now)


def short_period_misuse(spark: SparkSession, store: str, min_count: int = 3, max_days: int = 30) -> DataFrame:
    """Groups with at least ``min_count`` uses within ``max_days`` whole days, from the maintained usage.

    The filter runs on read because a later use can move a group out of the
    window again.
    """
    usage = keyed_store.read_current(spark, store, ["buyer_id", "seller_id", "dpt_promotion_id"],
                                     [keyed_store.BATCH], PROMO_USAGE_SCHEMA)
    g = usage.withColumn("duration_days", whole_days_between("first_use", "last_use"))
    return g.where((F.col("count_promotion_usage") >= min_count) & (F.col("duration_days") <= max_days)).select(
        "buyer_id", "seller_id", "dpt_promotion_id", "count_promotion_usage", "first_use", "last_use",
        "duration_days")


def flagged_alerts(stream: DataFrame, companies: DataFrame, sink_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append one alert per distinct payment with a flagged side to Parquet files at ``sink_path``.

    ``companies`` is a static table joined to every micro-batch; the file
    sink's commit log keeps a restart from repeating alerts.
    """
    flagged = flagged_user_transactions(distinct_payments(stream), companies)
    writer = (flagged.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


VELOCITY_PAYMENTS_SCHEMA = (
    "dpt_id string, buyer_id long, transaction_created_datetime timestamp_ntz, transaction_updated_datetime timestamp_ntz")
VELOCITY_ALERTS_SCHEMA = (
    "dpt_id string, buyer_id long, transaction_created_datetime timestamp_ntz, payments_last_hour long, usual_hourly_rate double")


def velocity_alerts(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every buyer's velocity alerts true while payments arrive late, repeat or are corrected.

    A batch first goes into the keyed store of current payments. Buyers it
    touches, and buyers that stood on the payments it corrects, get their
    alerts computed anew from the store, which takes back alerts that are no
    longer true. All results of a batch lie under its number, so a batch that
    runs again after a stop replaces them. A batch reads four columns of the
    stored payments, so rare large batches cost less than many small ones.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, payments = batch.sparkSession, f"{store}/payments"
        rows = batch.select("dpt_id", "buyer_id", "transaction_created_datetime", "transaction_updated_datetime")
        keyed_store.apply_batch(rows, payments, ["dpt_id"], ["transaction_updated_datetime"], batch_id)
        versions = spark.read.schema(f"{VELOCITY_PAYMENTS_SCHEMA}, {keyed_store.BATCH} long").parquet(payments)
        arrived = versions.where(F.col(keyed_store.BATCH) == batch_id).select("dpt_id").distinct()
        touched = versions.join(arrived, "dpt_id", "left_semi").where(F.col("buyer_id").isNotNull()).select("buyer_id").distinct()
        keyed_store.apply_batch(touched, f"{store}/touched", ["buyer_id"], [keyed_store.BATCH], batch_id)
        touched = spark.read.schema(f"buyer_id long, {keyed_store.BATCH} long").parquet(f"{store}/touched")
        touched = touched.where(F.col(keyed_store.BATCH) == batch_id).select("buyer_id")
        current = keyed_store.read_current(spark, payments, ["dpt_id"], ["transaction_updated_datetime"], VELOCITY_PAYMENTS_SCHEMA)
        found = alerts.velocity_alerts(current.join(touched, "buyer_id", "left_semi"))
        found.write.mode("overwrite").parquet(f"{store}/alerts/{keyed_store.BATCH}={batch_id}")

    return _run(stream, checkpoint, sink, available_now, mode="append")


def current_velocity_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that hold now: those of the newest batch that touched their buyer."""
    newest = (spark.read.schema(f"buyer_id long, {keyed_store.BATCH} long").parquet(f"{store}/touched")
              .groupBy("buyer_id").agg(F.max(keyed_store.BATCH).alias(keyed_store.BATCH)))
    found = spark.read.schema(f"{VELOCITY_ALERTS_SCHEMA}, {keyed_store.BATCH} long").parquet(f"{store}/alerts")
    return join_groups(found, newest, ["buyer_id", keyed_store.BATCH]).select(
        "dpt_id", "buyer_id", "transaction_created_datetime", "payments_last_hour", "usual_hourly_rate")


INGESTED_VALID = [*exports.VALID_COLUMNS, "line"]


def export_ingest(lines: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Parse arriving export lines; valid rows and quarantined lines go to two file sinks.

    A file's header is its line 1, which may arrive after other lines, so the
    sinks hold headers and their repeats too; ``ingested_exports`` leaves them out.
    """
    parsed = exports.parse_export_lines(lines)
    out = []
    for name, df, path in (("valid", parsed.where(F.col("reason").isNull()).select(*INGESTED_VALID), valid_path),
                           ("quarantine", exports.quarantined_lines(parsed), quarantine_path)):
        writer = (df.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/{name}").option("path", path))
        writer = writer.trigger(availableNow=True) if available_now else writer
        out.append(writer.start())
    return out


def ingested_exports(spark: SparkSession, valid_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The valid rows and the quarantine that the stream has stored so far, without headers."""
    valid, bad = spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)
    return (exports.without_headers(valid, bad).select(*exports.VALID_COLUMNS),
            exports.without_headers(bad, valid).select(*exports.QUARANTINE_COLUMNS))
