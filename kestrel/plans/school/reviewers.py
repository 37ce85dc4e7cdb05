"""How well reviewers' verdicts hold up in the automated test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overturned_reviews(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """(reviewer, tested, overturned, expected) for reviewers whose Success went on to an automated test.

    A check is overturned if its test has a Failure.  ``expected`` is how many
    would be if each of the reviewer's checks failed as often as all tested
    checks of its task, so a reviewer far above it lets too much pass.
    """
    passed = (F.col("stage") == "peer") & (F.col("state") == "Success") & F.col("reviewer").isNotNull()
    test = F.col("stage") == "auto"
    tested = (reviews.groupBy("check_id")
                     .agg(F.bool_or(passed).alias("passed"), F.bool_or(test & F.col("state").isin("Success", "Failure")).alias("tested"),
                          F.bool_or(test & (F.col("state") == "Failure")).alias("overturned"))
                     .where("passed and tested")
                     .join(checks.select("check_id", "task").distinct(), "check_id")
                     .select("check_id", "task", F.coalesce("overturned", F.lit(False)).cast("int").alias("overturned")))
    shares = tested.groupBy(F.col("task").alias("t")).agg(F.avg("overturned").alias("share"))
    # A task's share is the same for all its checks, so they are counted before it is joined.
    return (reviews.where(passed).select("check_id", "reviewer").distinct().join(tested, "check_id")
                   .groupBy("reviewer", "task").agg(F.count("*").alias("tested"), F.sum("overturned").alias("overturned"))
                   .join(shares, F.col("task").eqNullSafe(F.col("t")))
                   .groupBy("reviewer").agg(F.sum("tested").alias("tested"), F.sum("overturned").alias("overturned"),
                                            F.sum(F.col("tested") * F.col("share")).alias("expected")))
