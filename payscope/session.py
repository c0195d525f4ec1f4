"""Session defaults and the shared folders every job writes to."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.payscope.output.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Loops checkpoint every round; Spark deletes a checkpoint once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "payscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the operators assume.

    Zone-less timestamps are the data model, so the session zone is pinned to
    UTC; AQE stays on so joins against small dimension tables turn into
    broadcasts only after their measured size is known, and skewed join
    partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.payscope.output.dir`` when set, else a ``payscope`` folder inside the
    session's SQL warehouse.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse.rstrip("/"), "payscope")


_SHARED_WITH: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for tasks whose code imports it."""
    context = spark.sparkContext
    if context.applicationId in _SHARED_WITH:
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="payscope-package-")) / "payscope_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHARED_WITH.add(context.applicationId)
