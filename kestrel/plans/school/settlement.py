"""Settling a period: requests recorded, points moved and XP awarded, as one step.

In a running school every review row moves a point and every passed check earns
XP in the same transaction.  Here a whole period's requests are applied at once;
the new rows of all tables and the updated points ledger are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import versions
from kestrel.operators.materialize import materialize
from kestrel.operators.ranking import next_ids
from kestrel.plans.school.ledger import apply_points, derive_ledger
from kestrel.plans.school.outcomes import PASSED, check_outcomes
from kestrel.plans.school.writes import record_requests


def newly_passed(checks: DataFrame, reviews: DataFrame, new_checks: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Checks that the new events make passed and that were not passed before.

    Only checks with new events are looked at.
    """
    touched = new_reviews.select("check_id").distinct()
    stored = reviews.join(touched, "check_id", "left_semi")
    known = checks.unionByName(new_checks).join(touched, "check_id", "left_semi")
    before, after = (check_outcomes(known, events).where(F.col("outcome") == PASSED)
                     for events in (stored, stored.unionByName(new_reviews)))
    return after.join(before, "check_id", "left_anti")


def settle_requests(spark: SparkSession, root: str, checks: DataFrame, reviews: DataFrame, peers: DataFrame,
                    tasks: DataFrame, xp: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply requests to the stored tables and publish what they change under ``root``.

    Publishes new rows of ``checks``, ``reviews`` and ``xp`` with ids that continue
    the stored ones, the whole updated points ``ledger``, and ``requests`` with the
    reason of each that was rejected.  Every check that becomes passed earns its
    task's max_xp once, whatever ``xp`` holds for it; XP is never taken back.
    """
    done = record_requests(checks, reviews, peers, tasks, requests)
    new_checks, new_reviews = (materialize(done[name], f"new_{name}") for name in ("checks", "reviews"))
    earned = newly_passed(checks, reviews, new_checks, new_reviews).join(
        tasks.where("max_xp is not null").select("task", "max_xp"), "task")
    awards = next_ids(earned.select("check_id", F.col("max_xp").alias("amount")), xp, [F.col("check_id").asc()])
    ledger = apply_points(derive_ledger(checks, reviews), new_reviews, checks.unionByName(new_checks))
    return versions.publish(spark, root, {
        "checks": new_checks, "reviews": new_reviews, "ledger": ledger,
        "xp": awards.select("id", "check_id", "amount"), "requests": done["applied"]})


def settlement_summary(peers: DataFrame, checks: DataFrame, settled: dict[str, DataFrame]) -> DataFrame:
    """(peer, checks_opened, points_change, xp_awarded) of a settlement, for every peer.

    ``checks`` are the stored ones, which may earn XP too.  A started review
    gives its reviewer a point of the peer who is reviewed.
    """
    opened = settled["checks"].groupBy("peer").agg(F.count("*").alias("checks_opened"))
    moved = (settled["requests"].where("reason is null and stage = 'peer' and state = 'Start'")
             .select(F.explode(F.array(F.struct(F.col("reviewer").alias("peer"), F.lit(1).alias("points")),
                                       F.struct("peer", F.lit(-1).alias("points")))).alias("_m"))
             .groupBy("_m.peer").agg(F.sum("_m.points").alias("points_change")))
    earned = (settled["xp"].join(checks.unionByName(settled["checks"]).select("check_id", "peer"), "check_id")
              .groupBy("peer").agg(F.sum("amount").alias("xp_awarded")))
    out = peers.select("peer")
    for part in (opened, moved, earned):
        out = out.join(part, "peer", "left")
    return out.select("peer", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("checks_opened", "points_change", "xp_awarded")))
