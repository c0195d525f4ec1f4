"""Results outlive later runs, and odd lines and empty tables do not stop a job."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payscope.operators.ordered import SEQ, sequence_within
from payscope.plans import analytics, features, ingest, reports
from payscope.sources import exports
from payscope.sources.tables import COMPANIES, PAYMENTS, SCHEMAS, read_table


def test_jobs_run_side_by_side(spark, sf0001):
    with ThreadPoolExecutor(2) as pool:
        runs = list(pool.map(lambda _: features.scaled_transactions(spark, sf0001), range(2)))
    assert runs[0].count() == runs[1].count() > 0


def test_views_stay_readable(spark, sf0001):
    reports.suspicious_pairs(spark, sf0001)
    before = spark.table("suspicious_pairs").count()
    features.transaction_frequency_metrics(spark, sf0001)
    features.build_feature_tables(spark, sf0001)
    assert spark.table("suspicious_pairs").count() == before


def test_reports_see_a_replaced_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"{PAYMENTS}.parquet")
    day = datetime(2023, 1, 1)
    for n in (2, 2, 5):
        rows = [(f"p{i}", 1, 2, 5.0, "card", "bank", day, day, None) for i in range(n)]
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[PAYMENTS]).toArrow(), path)
        first, again = (features.stored_frequency_metrics(spark, scratch_dir) for _ in range(2))
        assert first.count() == n and first.inputFiles() == again.inputFiles()


def test_tables_are_read_by_uri(spark, sf0001):
    folder = f"file://{os.path.abspath(sf0001)}"
    for job in (analytics.frequent_buyers, ingest.streaming_daily_volume, reports.suspicious_pairs):
        assert job(spark, folder).count() == job(spark, sf0001).count() > 0


def test_earlier_current_payments_stay_readable(spark, sf0001):
    first = ingest.current_transactions(spark, sf0001)
    ingest.current_transactions(spark, sf0001)
    assert first.count() > 0


def test_day_filter_reaches_the_scan(spark, sf0001, capsys):
    analytics.day_drilldown(spark, sf0001).explain("formatted")
    pushed = [x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x]
    assert any("GreaterThanOrEqual(transaction_created_datetime" in x for x in pushed)


def test_positions_survive_a_lost_cache(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = sequence_within(rows, ["g"], ["v"], slice_rows=1000)
    spark.catalog.clearCache()
    both = out.unionByName(out).coalesce(1)
    assert both.where(F.col(SEQ) != F.floor(F.col("v") / 3) + 1).count() == 0


def test_long_and_broken_fields_parse(spark):
    # Made-up export lines.
    head = "p1,1,2,3.5,"
    tail = ",2023-01-01 10:00:00,2023-01-01 10:00:00,"
    fields = {1: "x" * 1_000_000, 2: 'a\rb, ""c""', 3: '"" ' * 5000, 4: 'a"b'}
    lines = [("f", i + 1, f'{head}"{text}",bank{tail}') for i, text in fields.items()]
    parsed = exports.parse_export_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string"))
    got = {r["line_number"] - 1: r for r in parsed.collect()}
    for i in (1, 2, 3):
        assert got[i]["reason"] is None and got[i]["payment_method_name"] == fields[i].replace('""', '"')
    assert got[4]["reason"] == "malformed quoting"


@pytest.fixture(scope="module")
def no_payments(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-payments"))
    for name in (PAYMENTS, COMPANIES):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_summaries_of_no_payments(spark, no_payments):
    for job, rows in ((analytics.amount_box_summary, 1), (analytics.approx_amount_box_summary, 1), (analytics.amount_summary, 1),
                      (analytics.approx_amount_percentiles, 7), (features.shape_moments, 3), (ingest.streaming_daily_volume, 0),
                      (ingest.streaming_off_hours_buckets, 0), (ingest.streaming_promo_misuse, 0), (analytics.top_amount_outliers, 0)):
        assert job(spark, no_payments).count() == rows, job.__name__
    assert read_table(spark, no_payments, PAYMENTS).count() == 0
