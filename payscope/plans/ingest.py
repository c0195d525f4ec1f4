"""Jobs that ingest export lines and keep the current-payment table, in batch and as streams.

The streaming jobs read the table folder as a file stream, run until every
file present has been processed (``availableNow``), and return what their
sinks hold. Their checkpoints and sinks live under the job output folder, so
running a job again resumes from its checkpoint and finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import NO_PROMOTION
from payscope.operators import refresh
from payscope.operators.cleaning import fill_defaults
from payscope.plans.context import companies, job_table_path, stored_job_table, write_job_table
from payscope.sources import exports, keyed_store, published
from payscope.sources.tables import EXPORT_LINES, PAYMENT_SCHEMA, PAYMENTS, read_table, table_path
from payscope.streaming import jobs

CURRENT_KEY = ["dpt_id"]
CURRENT_ORDER = ["transaction_updated_datetime"]


def ingest_transaction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines once, write the valid payments and the quarantine; return the valid rows."""
    lines = read_table(spark, data_dir, EXPORT_LINES)
    parsed = write_job_table(spark, data_dir, "export_lines_parsed",
                             exports.parse_export_lines(lines, exports.file_headers(lines)))
    write_job_table(spark, data_dir, "export_quarantine", exports.quarantined_lines(parsed), [EXPORT_LINES])
    return write_job_table(spark, data_dir, "export_payments", exports.valid_rows(parsed))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the newest export ingest, which runs first where there is none."""
    stored = stored_job_table(spark, data_dir, "export_quarantine", [EXPORT_LINES])
    if stored is None:
        ingest_transaction_exports(spark, data_dir)
        stored = stored_job_table(spark, data_dir, "export_quarantine", [EXPORT_LINES])
    return stored


def daily_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into the stored payments and report every day's payments.

    Each step publishes its table when it is complete: the parsed lines, the
    quarantine, the valid rows, then the merged payments. After a stop the job
    starts again from the inputs, and readers keep the last published payments.
    """
    exported = ingest_transaction_exports(spark, data_dir)
    merged = refresh.merge_exports(read_table(spark, data_dir, PAYMENTS), exported)
    stored = write_job_table(spark, data_dir, "refreshed_payments", merged, [PAYMENTS, EXPORT_LINES])
    return refresh.daily_refresh_report(stored, companies(spark, data_dir))


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payments, one batch per month of update time, and read the current table.

    All monthly batches are written in one job, each to its own partition of a
    new store, which then takes the place of the earlier one. A run that stops
    before that changes nothing, and earlier results stay readable.
    """
    store = published.new_version(job_table_path(spark, data_dir, "current_transactions_store"))
    rows = fill_defaults(read_table(spark, data_dir, PAYMENTS), {"dpt_promotion_id": NO_PROMOTION})
    month = F.year("transaction_updated_datetime") * 100 + F.month("transaction_updated_datetime")
    keyed_store.apply_batches(rows.withColumn("_batch", month), store, CURRENT_KEY, CURRENT_ORDER, "_batch")
    published.publish(spark, store)
    return keyed_store.read_current(spark, store, CURRENT_KEY, CURRENT_ORDER, PAYMENT_SCHEMA)


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = job_table_path(spark, data_dir, f"streams/{name}")
    return f"{root}/sink", f"{root}/checkpoint"


def _payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_stream(spark, table_path(spark, data_dir, PAYMENTS), PAYMENTS)


def streaming_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-payment table kept by the payment stream."""
    sink, ckpt = _stream_paths(spark, data_dir, "current_transactions")
    jobs.current_payments(_payments_stream(spark, data_dir), sink, ckpt).awaitTermination()
    return keyed_store.read_current(spark, sink, CURRENT_KEY, CURRENT_ORDER, PAYMENT_SCHEMA)


def streaming_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payment rows parsed from the export-line stream; bad lines go to the quarantine sink."""
    root = job_table_path(spark, data_dir, "streams/export_ingest")
    lines = jobs.read_stream(spark, table_path(spark, data_dir, EXPORT_LINES), EXPORT_LINES)
    for q in jobs.export_ingest(lines, f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoint"):
        q.awaitTermination()
    return jobs.ingested_exports(spark, f"{root}/valid", f"{root}/quarantine")[0]


def streaming_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals maintained by the payment stream."""
    sink, ckpt = _stream_paths(spark, data_dir, "daily_volume")
    jobs.daily_volume(_payments_stream(spark, data_dir), sink, ckpt).awaitTermination()
    return keyed_store.read_current(spark, sink, ["transaction_date"], [keyed_store.BATCH],
                                    jobs.DAILY_VOLUME_SCHEMA)


def streaming_flagged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for payments with a flagged side, as the stream appended them."""
    sink, ckpt = _stream_paths(spark, data_dir, "flagged_alerts")
    jobs.flagged_alerts(_payments_stream(spark, data_dir), companies(spark, data_dir), sink, ckpt) \
        .awaitTermination()
    return spark.read.parquet(sink)


def streaming_off_hours_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy off-hour buckets maintained by the payment stream."""
    sink, ckpt = _stream_paths(spark, data_dir, "off_hours_buckets")
    jobs.off_hours_counts(_payments_stream(spark, data_dir), sink, ckpt).awaitTermination()
    return jobs.busy_off_hours(spark, sink)


def streaming_promo_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-period promotion misuse maintained by the payment stream."""
    sink, ckpt = _stream_paths(spark, data_dir, "promo_misuse")
    jobs.promo_group_usage(_payments_stream(spark, data_dir), sink, ckpt).awaitTermination()
    return jobs.short_period_misuse(spark, sink)


def buyer_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments made far above their buyer's usual hourly rate, kept true by the payment stream."""
    sink, ckpt = _stream_paths(spark, data_dir, "velocity_alerts")
    jobs.velocity_alerts(_payments_stream(spark, data_dir), sink, ckpt).awaitTermination()
    return jobs.current_velocity_alerts(spark, sink)
