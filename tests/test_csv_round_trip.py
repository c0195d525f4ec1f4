"""Cleaned tables written as header CSV read back to the same rows, microseconds included."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from payscope.plans.context import companies, payments
from payscope.plans.exchange import csv_table_exchange
from payscope.sources.tables import COMPANY_SCHEMA, PAYMENT_SCHEMA, read_csv_table, write_csv_table

from compare import assert_same_rows


def test_round_trip(spark, odd, scratch_dir):
    for name, df, schema in (("tx", payments(spark, odd), PAYMENT_SCHEMA),
                             ("co", companies(spark, odd), COMPANY_SCHEMA)):
        path = os.path.join(scratch_dir, name)
        write_csv_table(df, path)
        back = read_csv_table(spark, path, schema)
        assert_same_rows(back, df.toPandas(), rel=0.0)


def test_odd_text_survives(spark, scratch_dir):
    # Made-up texts that CSV files easily damage.
    texts = ["", None, " a ", "x,y", 'say "hi"', '"', "back\\slash", "\\", "two\nlines", "cr\r\nlf", "\\\"", "\t"]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = [(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)] + [(None, None, None)]
    write_csv_table(spark.createDataFrame(rows, schema), f"{scratch_dir}/csv")
    got = [tuple(r) for r in read_csv_table(spark, f"{scratch_dir}/csv", schema).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_exchange_reports_what_the_files_hold(spark, odd):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in csv_table_exchange(spark, odd).collect()}
    for table, df in (("transaction", payments(spark, odd)), ("user", companies(spark, odd))):
        rows = df.toPandas()
        for c in rows:
            assert got[table, c] == (len(rows), rows[c].count(), rows[c].nunique())
    assert {t for t, _ in got} == {"transaction", "request", "promotion", "user"}
