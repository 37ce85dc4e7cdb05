"""Purchase marts that take in new receipts without being rebuilt.

A batch is the purchase history of new receipts.  Its rows are stored beside
those of earlier batches, and its totals per customer and group are merged into
the stored ones, so the history is never read again.  Each batch makes a
version (``operators.versions``), which also lists the batches that it holds: both
marts change together, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import versions
from kestrel.plans.retail import groups


def _batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and version folder of every batch taken in so far, one short row each."""
    version = versions.current_version(spark, root)
    return dict(tuple(row) for row in spark.read.parquet(f"{version}/batches").collect()) if version else {}


def apply_batch(spark: SparkSession, root: str, name: str, detail: DataFrame) -> DataFrame:
    """Take the receipts of ``detail`` (see ``groups.history_detail``) into the marts under ``root``.

    Returns the purchase periods that the batch changed, with ``change``:
    'inserted' for a customer and group that had none, else 'updated'.  For a
    ``name`` that was applied before, those are the changes it made then.
    Different batches must hold different receipts.
    """
    batches = _batches(spark, root)
    if name not in batches:
        version = versions.new_version(root)
        detail.write.parquet(f"{version}/history")
        new = groups.period_totals(spark.read.parquet(f"{version}/history")) \
                    .withColumns({"was_stored": F.lit(False), "changed": F.lit(True)})
        if batches:
            stored = spark.read.parquet(f"{versions.current_version(spark, root)}/totals")
            new = new.unionByName(stored.withColumns({"was_stored": F.lit(True), "changed": F.lit(False)}))
        groups.merged_totals(new, "was_stored", "changed").write.parquet(f"{version}/totals")
        batches[name] = version
        spark.createDataFrame(list(batches.items()), "name string, version string").coalesce(1) \
             .write.parquet(f"{version}/batches")
        versions.commit(spark, version)
    totals = spark.read.parquet(f"{batches[name]}/totals").where("changed")
    change = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    return groups.periods_from_totals(totals.withColumn("change", change), "change")


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """``purchase_history`` and ``purchase_periods`` over all batches taken in."""
    version = versions.current_version(spark, root)
    history = spark.read.parquet(*(f"{folder}/history" for folder in _batches(spark, root).values()))
    return {"purchase_history": groups.purchase_history(history),
            "purchase_periods": groups.periods_from_totals(spark.read.parquet(f"{version}/totals"))}
