"""Requests of both stages against a row-by-row simulation, and what settling them publishes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kestrel.operators import versions
from kestrel.plans.school.settlement import settle_requests, settlement_summary

PEERS, TASKS = ["p1", "p2", "p3"], {"T1": 100, "T2": None}
CHECKS = [(1, "p1", "T1", dt.date(2023, 1, 1)), (2, "p2", "T1", dt.date(2023, 1, 2)), (3, "p1", "T2", dt.date(2023, 1, 3))]
# Check 1 is open, check 2 has passed, check 3 waits for its automated test.
REVIEWS = [(10, 1, "peer", "p2", "Start", 1), (11, 2, "peer", "p3", "Start", 1), (12, 2, "peer", "p3", "Success", 2),
           (13, 3, "peer", "p2", "Start", 3), (14, 3, "peer", "p2", "Success", 4)]


@pytest.fixture()
def stored(spark):
    return dict(
        checks=spark.createDataFrame(CHECKS, "check_id long, peer string, task string, check_date date"),
        reviews=spark.createDataFrame(REVIEWS, "id long, check_id long, stage string, reviewer string, state string, time_s int"),
        peers=spark.createDataFrame([(p,) for p in PEERS], "peer string"),
        tasks=spark.createDataFrame(list(TASKS.items()), "task string, max_xp int"))


def made_up_requests(n: int) -> list[tuple]:
    chance = random.Random(11)
    return [(seq, chance.choice(["peer", "peer", "auto"]), chance.choice(PEERS[:2]), chance.choice(PEERS[1:]),
             chance.choice([*TASKS, "T9"] if seq % 9 == 0 else list(TASKS)), chance.choice(["Start", "Success", "Success", "Failure"]),
             dt.datetime(2024, 1, 1) + dt.timedelta(minutes=seq)) for seq in range(1, n)]


def frame(spark, requests):
    return spark.createDataFrame(requests, "seq long, stage string, peer string, reviewer string, task string, "
                                           "state string, ts timestamp_ntz")


def simulate(requests):
    """seq -> check_id, one request after the other."""
    stacks, latest, next_check, found = {("p1", "p2", "T1"): [1]}, {("p2", "T1"): 2, ("p1", "T2"): 3}, 3, {}
    for seq, stage, peer, reviewer, task, state, _ in requests:
        stack = stacks.setdefault((peer, reviewer, task), [])
        if task not in TASKS:
            found[seq] = None
        elif stage == "auto":
            found[seq] = latest.get((peer, task))
        elif state == "Start":
            next_check += 1
            stack.append(next_check)
            found[seq] = next_check
        else:
            found[seq] = stack.pop() if stack else None
            if state == "Success" and found[seq]:
                latest[peer, task] = found[seq]
    return found


def test_settlement_moves_points_and_awards_once(spark, stored, tmp_path):
    at = dt.datetime(2024, 1, 1)
    requests = [(1, "peer", "p1", "p2", "T1", "Success", at),   # check 1 passes: 100 XP for p1
                (2, "peer", "p2", "p3", "T1", "Start", at), (3, "peer", "p2", "p3", "T1", "Success", at),
                (4, "auto", "p2", None, "T1", "Failure", at),   # the new check of p2 fails
                (5, "peer", "p3", "p3", "T2", "Start", at), (6, "peer", "p3", "p3", "T2", "Success", at),
                (7, "peer", "p3", "ghost", "T1", "Start", at)]
    xp = spark.createDataFrame([(8, 1, 50)], "id long, check_id long, amount int")
    settled = settle_requests(spark, str(tmp_path), **stored, xp=xp, requests=frame(spark, requests))
    assert [tuple(r) for r in settled["xp"].collect()] == [(9, 1, 100)]
    assert {tuple(r) for r in settled["ledger"].collect()} == {("p2", "p1", 2), ("p3", "p2", 2), ("p3", "p3", 1)}
    summary = settlement_summary(stored["peers"], stored["checks"], settled)
    assert sorted(tuple(r) for r in summary.collect()) == [("p1", 0, 0, 100), ("p2", 1, -1, 0), ("p3", 1, 1, 0)]


def test_a_version_counts_only_with_all_its_tables(spark, tmp_path):
    root, table = str(tmp_path), spark.range(3)
    versions.publish(spark, root, {"a": table, "b": table})
    seen = versions.current_version(spark, root)
    broken = table.select((table["id"] / 0).alias("x")).selectExpr("raise_error('made up')")
    with pytest.raises(Exception, match="made up"):
        versions.publish(spark, root, {"a": table, "b": broken})
    assert versions.current_version(spark, root) == seen
