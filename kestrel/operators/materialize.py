"""Writing an intermediate result once so that several branches can read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_work_dir

#: Folders that this process has written and not yet dropped.
_written: list[str] = []


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    A plan that reads one intermediate result from several branches would
    otherwise recompute it per branch (each branch prunes different columns,
    so Spark cannot reuse the exchange).  The written table cuts the lineage,
    survives the loss of an executor, and still lets each branch read only
    the columns it needs.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    _written.append(folder)
    df.write.parquet(f"{folder}/data")
    return spark.read.parquet(f"{folder}/data")


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished work.

    Spark deletes them once the driver's garbage collector has found that no plan
    refers to them, which in a driver with little to do is late.  A job with
    several large shuffles calls this after writing an intermediate result, so
    that only one of them takes up disk at a time.
    """
    spark.sparkContext._jvm.System.gc()


def drop_intermediates(spark: SparkSession) -> int:
    """Delete all intermediate results that this process wrote; returns their number.

    Call it once the results of earlier jobs have been written or are no
    longer needed, since those results may still read their intermediates.
    """
    dropped = 0
    while _written:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        dropped += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return dropped
