"""Files that tasks write to and read from shared storage in formats of their own.

A file gets a new name in each attempt of a task, and only the table of written
files, which Spark commits with the stage, makes it known.  What a lost executor
or a repeated attempt leaves behind is therefore never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from kestrel.session import new_work_dir


def shared_folder(spark: SparkSession, job: str) -> str:
    """The URI of a new folder under the shared checkpoint folder, for use in tasks."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, job))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(path).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def create(folder: str, ending: str):
    """A new file in ``folder``: its URI and a stream to write it."""
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def open_ranges(uri: str):
    """A file opened for reads at any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
