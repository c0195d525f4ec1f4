"""Exchange of the cleaned tables with other tools as CSV."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import cleaning
from payscope.plans.context import companies, job_table_path, payments
from payscope.sources.tables import PROMOTIONS, REQUESTS, read_csv_table, read_table, write_csv_table


def csv_table_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cleaned tables as CSV, read them back and count each column's values.

    Every run writes new folders below ``csv``; one row per table and column
    says how many rows, values and distinct values the files hold.
    """
    tables = {
        "transaction": payments(spark, data_dir),
        "request": cleaning.clean_requests(read_table(spark, data_dir, REQUESTS)),
        "promotion": cleaning.clean_promotions(read_table(spark, data_dir, PROMOTIONS)),
        "user": companies(spark, data_dir),
    }
    run = f"{job_table_path(spark, data_dir, 'csv')}/run-{uuid.uuid4().hex}"
    reports = []
    for name, df in tables.items():
        write_csv_table(df, f"{run}/{name}")
        back = read_csv_table(spark, f"{run}/{name}", df.schema)
        counts = back.agg(F.count(F.lit(1)).alias("n"), *[x for i, c in enumerate(back.columns) for x in (
            F.count(c).alias(f"values_{i}"), F.count_distinct(c).alias(f"distinct_{i}"))])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("n").alias("row_count"),
                                  F.col(f"values_{i}").alias("non_null_count"), F.col(f"distinct_{i}").alias("distinct_count"))
                         for i, c in enumerate(back.columns)])
        reports.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, reports)
