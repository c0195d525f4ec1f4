"""Files and tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from payscope.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below the cluster's shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the unused ``folder`` as Parquet and read it back.

    Later steps then start from files that outlive executors, and Spark knows
    their size when it picks a join.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI, created when missing."""
    system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    system.create_dir(path, recursive=True)
    return system, path
