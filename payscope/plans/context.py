"""Where a job reads its inputs and writes its tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import __version__
from payscope.functions.columns import NO_PROMOTION, is_promo
from payscope.operators.cleaning import clean_companies, clean_transactions, fill_defaults
from payscope.session import output_dir
from payscope.sources import published
from payscope.sources.keyed_store import latest_per_key
from payscope.sources.tables import COMPANIES, PAYMENTS, read_table, table_path, write_table


def job_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Output location of ``table`` computed from ``data_dir``.

    Each input folder gets its own sub-folder, so jobs over different inputs in
    one session never overwrite each other's tables.
    """
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(os.path.normpath(data_dir))) or "data"
    digest = hashlib.sha1(os.path.normpath(data_dir).encode()).hexdigest()[:10]
    return f"{output_dir(spark)}/{base}-{digest}/{table}"


def input_state(spark: SparkSession, data_dir: str, inputs: Sequence[str]) -> str:
    """A digest of the paths, sizes and times of change of the files of the tables ``inputs``.

    New or replaced files change it, and so does a new version of this package,
    whose tables may be defined in another way.
    """
    parts = [__version__]
    for name in inputs:
        # Only the columns named are read, so no file is opened.
        found = spark.read.format("binaryFile").load(table_path(spark, data_dir, name))
        file = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        parts.append((name, *map(str, found.agg(F.count(F.lit(1)), F.sum(file)).first())))
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def write_job_table(spark: SparkSession, data_dir: str, table: str, df: DataFrame, inputs: Sequence[str] = ()) -> DataFrame:
    """Write a new version of the job table, publish it in place of the earlier one and return a reader of its rows.

    Jobs may run side by side, and results and views of earlier runs stay
    readable. ``inputs`` names the tables that ``df`` is made from, where later
    jobs may use the stored table as long as these are unchanged.
    """
    version = published.new_version(job_table_path(spark, data_dir, table))
    state = input_state(spark, data_dir, inputs)  # before the write, so files replaced meanwhile count as new
    stored = write_table(df, version)
    published.publish(spark, version, state)
    return stored


def stored_job_table(spark: SparkSession, data_dir: str, table: str, inputs: Sequence[str] | None = None) -> DataFrame | None:
    """The newest published version of a job table, from this or an earlier application.

    With ``inputs`` only one that was made from the files these tables have now.
    """
    state = None if inputs is None else input_state(spark, data_dir, inputs)
    found = published.newest(spark, job_table_path(spark, data_dir, table), state)
    return spark.read.parquet(found) if found else None


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments of ``data_dir``."""
    return clean_transactions(read_table(spark, data_dir, PAYMENTS))


def promotion_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Those cleaned payments of ``data_dir`` that used a promotion; only these are shuffled to drop repeated rows."""
    return clean_transactions(read_table(spark, data_dir, PAYMENTS).where(is_promo()))


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every payment of ``data_dir``."""
    rows = fill_defaults(read_table(spark, data_dir, PAYMENTS), {"dpt_promotion_id": NO_PROMOTION})
    return latest_per_key(rows, ["dpt_id"], ["transaction_updated_datetime"])


def stored_current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current payments as a stored table, which jobs over the same payment files share."""
    found = stored_job_table(spark, data_dir, "current_payments", [PAYMENTS])
    return write_job_table(spark, data_dir, "current_payments", current_payments(spark, data_dir), [PAYMENTS]) if found is None else found


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned companies of ``data_dir``."""
    return clean_companies(read_table(spark, data_dir, COMPANIES))
