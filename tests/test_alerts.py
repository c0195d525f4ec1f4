"""Moving counts, the export refresh and the velocity stream against plain computations."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payscope.functions.columns import is_promo
from payscope.operators.alerts import HOUR, company_review_queue, velocity_alerts
from payscope.operators.ordered import recent_counts
from payscope.plans import ingest
from payscope.plans.context import job_table_path, payments, promotion_payments, stored_job_table
from payscope.sources import published
from payscope.sources.keyed_store import latest_per_key
from payscope.sources.tables import COMPANIES, EXPORT_LINES, PAYMENT_COLUMNS, PAYMENTS, SCHEMAS
from payscope.streaming import jobs

from compare import assert_same_rows

NIGHT = datetime(2024, 1, 1)


def test_recent_counts_equal_a_range_window(spark):
    # Nine tenths of the rows in one group; the times repeat and fall on slice borders.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 10 > 0, 1).when(F.col("id") % 70 == 0, None).otherwise(F.col("id") % 7).alias("g"),
        F.timestamp_add("SECOND", F.pmod(F.xxhash64("id"), F.lit(900)) * 100, F.lit("2024-01-01").cast("timestamp_ntz")).alias("t"), "id")
    got = recent_counts(rows, ["g"], "t", HOUR, "n", "earlier", "first")
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "t")
    by = Window.partitionBy("g").orderBy(at)
    want = rows.select("*", F.count("*").over(by.rangeBetween(1 - HOUR, 0)).alias("n"),
                       F.count("*").over(by.rangeBetween(Window.unboundedPreceding, -HOUR)).alias("earlier"),
                       F.min("t").over(Window.partitionBy("g")).alias("first"))
    assert_same_rows(got, want.toPandas())


def payment(key, buyer, created, updated=None, seller=2, amount=5.0, promo=None):
    return key, buyer, seller, amount, "card", "bank", created, updated or created, promo


def test_velocity_stream_takes_alerts_back(spark, scratch_dir):
    rng = random.Random(3)
    rows = []
    for i in range(400):  # buyer 1 has most payments
        created = NIGHT + timedelta(minutes=rng.randrange(60 * 24 * 30) if i % 3 else 60 * 24 * 20 + rng.randrange(40))
        rows.append(payment(f"p{i}", rng.choice([1, 1, 1, 2, 3, None]), created))
    rows += [payment(r[0], rng.choice([1, 2, r[1]]), r[6] + timedelta(days=rng.choice([0, 2])), r[7] + timedelta(days=1)) for r in rows[::5]]
    table = spark.createDataFrame(rows + rows[:50], SCHEMAS[PAYMENTS])
    want = velocity_alerts(latest_per_key(table, ["dpt_id"], ["transaction_updated_datetime"])).toPandas()
    assert len(want) > 5
    staged = table.orderBy(F.xxhash64("dpt_id", "transaction_updated_datetime")).repartition(5)
    for parts in (1, 5):
        staged.coalesce(parts).write.parquet(f"{scratch_dir}/staged{parts}")
        files = sorted(f for f in os.listdir(f"{scratch_dir}/staged{parts}") if f.endswith(".parquet"))
        source, store = f"{scratch_dir}/in{parts}", f"{scratch_dir}/store{parts}"
        os.makedirs(source)
        for some in (files[:2], files[2:], []):  # a stop after the first files
            for f in some:
                os.link(f"{scratch_dir}/staged{parts}/{f}", f"{source}/{f}")
            stream = jobs.read_stream(spark, source, PAYMENTS, files_per_batch=1)
            jobs.velocity_alerts(stream, store, f"{store}-progress").awaitTermination()
        assert_same_rows(jobs.current_velocity_alerts(spark, store), want)


def export_rows(spark, rows):
    schema = "file_name string, line_number long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[PAYMENTS].fields)
    return spark.createDataFrame(rows, schema)


def test_refresh_survives_a_stop_before_publishing(spark, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/tables"
    spark.createDataFrame([payment("a", 1, NIGHT), payment("b", 3, NIGHT, amount=None)], SCHEMAS[PAYMENTS]).write.parquet(f"{folder}/{PAYMENTS}.parquet")
    company = {1: (1, 0), 2: (0, 0), 3: (0, None)}
    rows = [(i, *f, None, None, 1, 1, 0, None, None) for i, f in company.items()] * 2
    spark.createDataFrame(rows, SCHEMAS[COMPANIES]).write.parquet(f"{folder}/{COMPANIES}.parquet")
    lines = [(1, ",".join(PAYMENT_COLUMNS)), (2, "c,3,1,2.5,card,bank,2024-01-01 08:00:00,,"), (3, "broken"), (4, "a,1,2,8,card,bank,2024-01-02 00:00:00,2024-02-01 00:00:00,P")]
    spark.createDataFrame([("f", *x) for x in lines], SCHEMAS[EXPORT_LINES]).write.parquet(f"{folder}/{EXPORT_LINES}.parquet")
    want = [(date(2024, 1, 1), 2, 2.5, 1, 1), (date(2024, 1, 2), 1, 8.0, 1, 1)]
    first = ingest.daily_export_refresh(spark, folder)
    assert sorted(map(tuple, first.collect())) == want
    table = job_table_path(spark, folder, "refreshed_payments")
    before = published.newest(spark, table)

    publish = published.publish

    def stop(spark, version, inputs="any"):
        if "refreshed_payments" in version:
            raise KeyboardInterrupt
        publish(spark, version, inputs)

    monkeypatch.setattr(published, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.daily_export_refresh(spark, folder)
    monkeypatch.undo()
    assert published.newest(spark, table) == before and len(published.outdated(spark, table)) == 1
    assert sorted(map(tuple, ingest.daily_export_refresh(spark, folder).collect())) == want
    assert stored_job_table(spark, folder, "refreshed_payments").count() == 3
    assert stored_job_table(spark, folder, "export_quarantine").count() == 1
    assert sorted(map(tuple, first.collect())) == want  # the earlier result stays readable


def test_promotion_payments_are_the_cleaned_ones_with_a_promotion(spark, odd):
    assert_same_rows(promotion_payments(spark, odd), payments(spark, odd).where(is_promo()).toPandas())


def test_the_review_queue_finds_alerts_once(spark):
    found = spark.sparkContext.accumulator(0)

    def counted(buyer):
        found.add(1)
        return buyer

    alerts = spark.range(12).select((F.col("id") % 3).alias("b"), F.lit(9).cast("long").alias("seller_id"), F.lit(2.0).alias("transaction_amount"))
    alerts = alerts.select(F.udf(counted, "long").asNondeterministic()("b").alias("buyer_id"), "seller_id", "transaction_amount")
    companies = spark.createDataFrame([(i, 0, 0, None, None, 1, 1, 0, None, None) for i in (0, 2, 9)], SCHEMAS[COMPANIES])
    queue = company_review_queue(alerts, companies).orderBy("queue_position").collect()
    assert [tuple(r) for r in queue] == [(1, 9, 12, 24.0, 0), (2, 0, 4, 8.0, 0), (3, 2, 4, 8.0, 0)]
    assert found.value == 12
