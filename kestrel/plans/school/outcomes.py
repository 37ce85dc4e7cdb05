"""Check outcomes from review events.

A check has two review stages: a human review (stage ``peer``) and an
automated test (stage ``auto``).  A check has **failed** when any verdict at
either stage is ``Failure``; it has **passed** when it has not failed and has
a human ``Success``; otherwise it is **open**.  Failure takes precedence, so a
late Failure turns a passed check into a failed one.

Every flag is an ``any`` over the check's events, so repeated event rows need
no de-duplication and the aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED, FAILED, OPEN = "passed", "failed", "open"


def event_flags(reviews: DataFrame) -> DataFrame:
    """Per check_id: failed, peer_success, auto_success and has_auto flags."""
    stage, state = F.col("stage"), F.col("state")
    return (reviews.where(F.col("check_id").isNotNull())
            .groupBy("check_id").agg(
                F.bool_or(state == "Failure").alias("failed"),
                F.bool_or((stage == "peer") & (state == "Success")).alias("peer_success"),
                F.bool_or((stage == "auto") & (state == "Success")).alias("auto_success"),
                F.bool_or(stage == "auto").alias("has_auto")))


def outcome_expr(failed: Column, peer_success: Column) -> Column:
    return (F.when(F.coalesce(failed, F.lit(False)), FAILED)
             .when(F.coalesce(peer_success, F.lit(False)), PASSED)
             .otherwise(OPEN))


def check_outcomes(checks: DataFrame, reviews: DataFrame, with_flags: bool = False) -> DataFrame:
    """One row per check: check_id, peer, task, check_date, outcome, has_auto.

    With ``with_flags`` the event flags are kept as extra columns
    (``both_success`` is a human and an automated Success without failure).
    """
    flags = event_flags(reviews)
    out = checks.join(flags, "check_id", "left").select(
        "check_id", "peer", "task", "check_date",
        outcome_expr(F.col("failed"), F.col("peer_success")).alias("outcome"),
        F.coalesce("has_auto", F.lit(False)).alias("has_auto"),
        (F.coalesce("peer_success", F.lit(False)) & F.coalesce("auto_success", F.lit(False))
         & ~F.coalesce("failed", F.lit(False))).alias("both_success"))
    if not with_flags:
        out = out.drop("both_success")
    return out


def passed_checks_only(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    return check_outcomes(checks, reviews).where(F.col("outcome") == PASSED)
