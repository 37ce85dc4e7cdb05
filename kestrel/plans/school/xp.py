"""Experience points: awarding, gating claims and XP reports.

A claim's best amount per (peer, task) counts once: retaking a task does not
add XP, it can only improve it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import next_ids
from kestrel.plans.school.outcomes import PASSED, check_outcomes


def passed_checks(checks: DataFrame, reviews: DataFrame, xp: DataFrame) -> DataFrame:
    """(check_id, peer, task, xp): passed checks with a non-null XP claim; one
    row per distinct (check, amount), retakes included, amounts as claimed."""
    passed = check_outcomes(checks, reviews).where(F.col("outcome") == PASSED)
    claims = (xp.where(F.col("check_id").isNotNull() & F.col("amount").isNotNull())
                .select("check_id", F.col("amount").alias("xp")).distinct())
    return passed.join(claims, "check_id").select("check_id", "peer", "task", "xp")


def best_xp_per_task(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """(peer, task, best): the largest non-null claim over the peer's checks of a task."""
    return (xp.where(F.col("amount").isNotNull() & F.col("check_id").isNotNull())
              .join(checks.select("check_id", "peer", "task"), "check_id")
              .groupBy("peer", "task").agg(F.max("amount").alias("best")))


def total_xp(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """(peer, xp): sum over tasks of the best claim, for peers with any claim."""
    return (best_xp_per_task(checks, xp).groupBy("peer")
            .agg(F.sum("best").cast("long").alias("xp")))


def top_xp_peer(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """The peer with the most XP, ties to the smallest login (one row or none)."""
    return total_xp(checks, xp).orderBy(F.col("xp").desc(), F.col("peer").asc()).limit(1)


def award_xp(checks: DataFrame, reviews: DataFrame, tasks: DataFrame, xp: DataFrame) -> DataFrame:
    """New XP rows (id, check_id, amount): each passed check earns its task's max_xp.

    Ids continue the xp table without gaps in check_id order: the smallest
    check gets max(xp.id) + 1.  Numbering uses the distributed rank, so no
    single task holds all awards.
    """
    awards = (check_outcomes(checks, reviews).where(F.col("outcome") == PASSED)
              .join(tasks.where(F.col("max_xp").isNotNull()).select("task", "max_xp"), "task")
              .select("check_id", F.col("max_xp").alias("amount")))
    return next_ids(awards, xp, [F.col("check_id").asc()]).select(
        "id", "check_id", F.col("amount").cast("int").alias("amount"))


def gate_xp(xp: DataFrame, checks: DataFrame, reviews: DataFrame, tasks: DataFrame) -> DataFrame:
    """Decide each XP claim: (id, check_id, amount, accepted, reason).

    The first reason that applies: 'check_not_passed' (null, unknown or not
    passed check), 'amount_null', 'negative', 'over_cap' (above the task's
    max_xp; no cap when it is null or the task is unknown), else 'ok'.
    """
    outcomes = check_outcomes(checks, reviews).select("check_id", "task", "outcome")
    decided = (xp.join(outcomes, "check_id", "left")
                .join(tasks.select("task", "max_xp"), "task", "left"))
    reason = (F.when(F.col("outcome").isNull() | (F.col("outcome") != PASSED), "check_not_passed")
               .when(F.col("amount").isNull(), "amount_null")
               .when(F.col("amount") < 0, "negative")
               .when(F.col("max_xp").isNotNull() & (F.col("amount") > F.col("max_xp")), "over_cap")
               .otherwise("ok"))
    return decided.select("id", "check_id", "amount", (reason == "ok").alias("accepted"),
                         reason.alias("reason"))


def write_gated(decided: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write accepted claims as XP rows and rejected claims with reasons to a quarantine."""
    decided.where(F.col("accepted")).select("id", "check_id", "amount") \
          .write.mode("overwrite").parquet(accepted_path)
    decided.where(~F.col("accepted")).select("id", "check_id", "amount", "reason") \
          .write.mode("overwrite").parquet(rejected_path)
