"""Streams over payments split into several files give the batch results, also after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payscope.operators import cleaning, promotions, rules, stats
from payscope.plans import ingest
from payscope.sources import exports, keyed_store
from payscope.sources.tables import EXPORT_LINES, PAYMENTS, SCHEMAS, read_table
from payscope.streaming import jobs

from compare import assert_same_rows


def _split_copy(spark, data_dir, table, target, parts):
    """Write the table as ``parts`` files, out of time order, with some rows repeated."""
    df = read_table(spark, data_dir, table)
    repeated = df.unionByName(df.limit(50))
    repeated.orderBy(F.xxhash64(*df.columns)).repartition(parts).write.parquet(target)
    return target


def test_stream_aggregates_equal_batch(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    staged = _split_copy(spark, sf0001, PAYMENTS, os.path.join(scratch_dir, "staged"), 4)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    batch_tx = cleaning.clean_transactions(spark.read.parquet(staged).select(*read_table(spark, sf0001, PAYMENTS).columns))

    def run_all():
        stream = jobs.read_stream(spark, src, PAYMENTS, files_per_batch=1)
        for q in (jobs.daily_volume(stream, f"{scratch_dir}/dv", f"{scratch_dir}/dv_ck"),
                  jobs.off_hours_counts(stream, f"{scratch_dir}/oh", f"{scratch_dir}/oh_ck"),
                  jobs.promo_group_usage(stream, f"{scratch_dir}/pm", f"{scratch_dir}/pm_ck"),
                  jobs.current_payments(stream, f"{scratch_dir}/cur", f"{scratch_dir}/cur_ck")):
            q.awaitTermination()

    # Half of the files, a stop, then the rest: the restart resumes from the checkpoints.
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    run_all()
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    run_all()
    run_all()

    daily = keyed_store.read_current(spark, f"{scratch_dir}/dv", ["transaction_date"], [keyed_store.BATCH])
    assert_same_rows(daily, stats.daily_volume(batch_tx).toPandas())
    assert_same_rows(jobs.busy_off_hours(spark, f"{scratch_dir}/oh", min_count=1),
                     rules.off_hours_buckets(batch_tx, min_count=1).toPandas())
    assert_same_rows(jobs.short_period_misuse(spark, f"{scratch_dir}/pm", min_count=2),
                     promotions.promo_misuse_short_period(batch_tx, min_count=2).toPandas())
    current = keyed_store.read_current(spark, f"{scratch_dir}/cur", ingest.CURRENT_KEY, ingest.CURRENT_ORDER)
    assert_same_rows(current, ingest.current_transactions(spark, sf0001).toPandas())


def test_flagged_alerts_and_export_ingest_equal_batch(spark, sf0001, scratch_dir):
    staged = _split_copy(spark, sf0001, PAYMENTS, os.path.join(scratch_dir, "pay"), 3)
    stream = jobs.read_stream(spark, staged, PAYMENTS, files_per_batch=1)
    companies = cleaning.clean_companies(read_table(spark, sf0001, "companies"))
    jobs.flagged_alerts(stream, companies, f"{scratch_dir}/alerts", f"{scratch_dir}/alerts_ck").awaitTermination()
    jobs.flagged_alerts(stream, companies, f"{scratch_dir}/alerts", f"{scratch_dir}/alerts_ck").awaitTermination()
    batch_tx = cleaning.clean_transactions(read_table(spark, sf0001, PAYMENTS))
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/alerts"),
                     rules.flagged_user_transactions(batch_tx, companies).toPandas())

    lines_dir = os.path.join(scratch_dir, "lines")
    # Made-up files with headers of their own, one of which would be a valid record.
    record = "p1,1,2,5,card,bank,2024-01-01 00:00:00,2024-01-01 00:00:00,"
    own = [("x.csv", 1, "id,buyer"), ("x.csv", 2, record), ("x.csv", 3, "id,buyer"), ("y.csv", 1, record), ("y.csv", 2, record), ("y.csv", 3, f"{record}P")]
    static = read_table(spark, sf0001, EXPORT_LINES).unionByName(spark.createDataFrame(own, SCHEMAS[EXPORT_LINES]))
    static.repartition(3).write.parquet(lines_dir)
    lines = jobs.read_stream(spark, lines_dir, EXPORT_LINES, files_per_batch=1)
    for q in jobs.export_ingest(lines, f"{scratch_dir}/valid", f"{scratch_dir}/quar", f"{scratch_dir}/ing_ck"):
        q.awaitTermination()
    parsed = exports.parse_export_lines(static, exports.file_headers(static))
    valid, quarantined = jobs.ingested_exports(spark, f"{scratch_dir}/valid", f"{scratch_dir}/quar")
    assert_same_rows(valid, exports.valid_rows(parsed).toPandas())
    assert_same_rows(quarantined, exports.quarantined_lines(parsed).toPandas())
