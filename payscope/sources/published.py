"""Stored tables with versions, of which readers see only the newest complete one.

A table's folder holds one sub-folder per version and a folder of markers. A
version is written first; creating its marker, an empty file, publishes it in
one step. A job that stops before that leaves a folder nobody reads. Versions
are never changed, so results read from an earlier one stay readable.
``outdated`` lists what may be removed once nobody reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from payscope.sources import files

MARKERS = "_published"


def new_version(table: str) -> str:
    """Folder for a new version of ``table``; nothing is created yet."""
    return f"{table}/run-{uuid.uuid4().hex}"


def _markers(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Number, state of the inputs and folder name of every published version, oldest first."""
    found = [name.split(".") for name in files.names(spark, f"{table}/{MARKERS}")]
    return sorted((int(m[0]), m[1], m[2]) for m in found if len(m) == 3 and m[0].isdigit())


def publish(spark: SparkSession, version: str, inputs: str = "any") -> None:
    """Make ``version`` the newest of its table; ``inputs`` names the state of the data it was made from."""
    table, name = version.rsplit("/", 1)
    number = max((n for n, _, _ in _markers(spark, table)), default=0) + 1
    files.create_empty(spark, f"{table}/{MARKERS}/{number:09d}.{inputs}.{name}")


def newest(spark: SparkSession, table: str, inputs: str | None = None) -> str | None:
    """Folder of the newest version, or None when there is none or it was made from other ``inputs``."""
    found = _markers(spark, table)
    if not found or inputs not in (None, found[-1][1]):
        return None
    return f"{table}/{found[-1][2]}"


def outdated(spark: SparkSession, table: str) -> list[str]:
    """Folders of all versions but the newest, and of runs that stopped before publishing or still write."""
    current = newest(spark, table)
    return [f"{table}/{name}" for name in files.names(spark, table)
            if name.startswith("run-") and f"{table}/{name}" != current]
