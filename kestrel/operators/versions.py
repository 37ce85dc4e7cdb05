"""Tables that are published together: readers see all tables of a version or none.

Parquet has no transaction over several tables, so every version is a folder of
its own and counts only once its commit marker is written, after all tables.  A
run that fails leaves the version before it in force.  Versions are kept, so an
earlier one stays readable.  One writer at a time may publish to a root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def new_version(root: str) -> str:
    """The folder of a version yet to be written, later in order than all before it."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/versions/{now}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, version: str) -> None:
    """Make a version visible whose tables have all been written."""
    spark.createDataFrame([(version.rpartition("/")[2],)], "version string").coalesce(1) \
         .write.text(f"{version}/{COMMIT_MARKER}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write and commit a version that holds ``tables``, and return them as stored."""
    version = new_version(root)
    for name, table in tables.items():
        table.write.parquet(f"{version}/{name}")
    commit(spark, version)
    return {name: spark.read.parquet(f"{version}/{name}") for name in tables}


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all committed versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(f"{root.rstrip('/')}/versions")
    system = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(base):
        return []
    names = sorted(status.getPath().getName() for status in system.listStatus(base))
    folders = [f"{root.rstrip('/')}/versions/{name}" for name in names]
    return [folder for folder in folders if system.exists(path(f"{folder}/{COMMIT_MARKER}"))]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest committed version."""
    return next(reversed(committed_versions(spark, root)), None)
