"""Stored retail marts: purchase history, purchase periods and group metrics.

A refresh writes all three marts into a new version folder, each built from
the one written before it, and then writes a commit marker.  Readers take the
newest committed version, so a failed refresh never exposes a mix of old and
new marts, and a rerun replaces all three together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import versions
from kestrel.operators.materialize import materialize
from kestrel.operators.versions import current_version
from kestrel.plans.retail import groups
from kestrel.plans.retail.base import DEFAULT_AS_OF

MARTS = ("purchase_history", "purchase_periods", "group_metrics")


def refresh_marts(spark: SparkSession, detail: DataFrame, root: str, as_of=DEFAULT_AS_OF,
                  days: int = 1000) -> DataFrame:
    """Rebuild the three marts under ``root``; returns (mart, rows).

    ``detail`` is the purchase history with its discount facts
    (``groups.history_detail``); it is written once so that every mart reads
    the same computed rows, even if an executor is lost.
    """
    vdir = versions.new_version(root)
    facts = materialize(detail, "marts_detail")
    key = ["customer_id", "txn_id", "txn_date", "group_id"]

    groups.purchase_history(facts).write.parquet(f"{vdir}/purchase_history")
    history = spark.read.parquet(f"{vdir}/purchase_history")
    # Read by every metric below, so the join is made once.
    built = materialize(history.join(facts.select(*key, "discounted", "min_ratio"), key), "marts_built")

    groups.purchase_periods(built).write.parquet(f"{vdir}/purchase_periods")
    periods = spark.read.parquet(f"{vdir}/purchase_periods")

    groups.group_metrics(built, as_of, "days", days, periods=periods) \
          .write.parquet(f"{vdir}/group_metrics")

    counts = [(m, spark.read.parquet(f"{vdir}/{m}").count()) for m in MARTS]
    versions.commit(spark, vdir)
    return spark.createDataFrame(counts, "mart string, rows long")


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts of the newest committed refresh."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed marts under {root}")
    return {m: spark.read.parquet(f"{version}/{m}") for m in MARTS}
