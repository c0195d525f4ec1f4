"""Table schemas, Parquet and CSV readers, writers and SQL view registration."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payscope.session import checkpoint_dir
from payscope.sources import files

PAYMENTS = "payment_transactions"
COMPANIES = "companies"
PROMOTIONS = "promotions"
REQUESTS = "payment_requests"
REQUEST_PAYMENTS = "request_payments"
EXPORT_LINES = "transaction_export_lines"

PAYMENT_SCHEMA = T.StructType([
    T.StructField("dpt_id", T.StringType()),
    T.StructField("buyer_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("payment_method_name", T.StringType()),
    T.StructField("payment_provider_name", T.StringType()),
    T.StructField("transaction_created_datetime", T.TimestampNTZType()),
    T.StructField("transaction_updated_datetime", T.TimestampNTZType()),
    T.StructField("dpt_promotion_id", T.StringType()),
])

COMPANY_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("user_fraud_flag", T.IntegerType()),
    T.StructField("blacklist_account_flag", T.IntegerType()),
    T.StructField("company_kyc_status_name", T.StringType()),
    T.StructField("company_kyb_status_name", T.StringType()),
    T.StructField("company_phone_verified_flag", T.IntegerType()),
    T.StructField("company_email_verified_flag", T.IntegerType()),
    T.StructField("testing_account_flag", T.IntegerType()),
    T.StructField("company_type_group", T.StringType()),
    T.StructField("company_registered_datetime", T.TimestampNTZType()),
])

PROMOTION_SCHEMA = T.StructType([
    T.StructField("dpt_promotion_id", T.StringType()),
    T.StructField("promotion_code", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("transaction_promo_cashback_amount", T.DoubleType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("total_fee_amount", T.DoubleType()),
    T.StructField("request_created_datetime", T.TimestampNTZType()),
])

REQUEST_PAYMENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dpt_id", T.StringType()),
])

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    PAYMENTS: PAYMENT_SCHEMA,
    COMPANIES: COMPANY_SCHEMA,
    PROMOTIONS: PROMOTION_SCHEMA,
    REQUESTS: REQUEST_SCHEMA,
    REQUEST_PAYMENTS: REQUEST_PAYMENT_SCHEMA,
    EXPORT_LINES: EXPORT_LINE_SCHEMA,
}

PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]
COMPANY_COLUMNS = [f.name for f in COMPANY_SCHEMA.fields]

# Written and read CSV times keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Stands for null in CSV files, so that empty text stays empty text.
CSV_NULL = "\\N"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    plain = os.path.join(data_dir, name)
    return f"{plain}.parquet" if files.exists(spark, f"{plain}.parquet") else plain


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, so only needed columns are scanned."""
    df = spark.read.parquet(table_path(spark, data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with a fixed schema; text may hold line breaks, and a malformed row is an error."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL)
            .option("emptyValue", "")
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV files; times keep microseconds, text its spaces and line breaks."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL)
     .option("quoteAll", True)
     .csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a reader of what was written.

    Returning the re-read table cuts the lineage, so later steps start from the
    stored rows instead of recomputing them.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def step_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder beside the cluster's checkpoints and read it back.

    For loops: like a checkpoint it cuts the plan, and Spark also learns the
    true size, where a checkpoint keeps the estimate, which joins multiply in
    every round.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
