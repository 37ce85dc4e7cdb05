"""A small school worked out by hand: five peers, a curriculum with a cycle, and seven checks.

All logins, tasks, dates and times are made up for the test.  The rows hold a
review with two verdicts, one without any, a peer who reviews himself, two peers
who review each other, and a visit without an exit.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.plans.school import attendance as att
from kestrel.plans.school import ledger, reports, xp as xpmod

MAY17, MAY18, MAY19, OCT2, OCT3 = (dt.date(2022, m, d) for m, d in ((5, 17), (5, 18), (5, 19), (10, 2), (10, 3)))


def clock(hours: int, minutes: int = 0) -> int:
    return hours * 3600 + minutes * 60


@pytest.fixture(scope="module")
def school(spark):
    peers = [("ana", dt.date(2001, 5, 17), ["bo", "cy", "cy", "ana"]), ("bo", dt.date(1999, 9, 30), ["ana"]),
             ("cy", dt.date(2003, 1, 9), None), ("dee", dt.date(2000, 5, 17), ["eli"]), ("eli", dt.date(2002, 10, 2), [])]
    tasks = [("BASE1_Start", None, 100), ("BASE2_Loops", "BASE1_Start", 120), ("NET1_Sockets", "BASE2_Loops", 200),
             ("NET2_Proxy", "NET1_Sockets", 300), ("LOST1_Egg", "LOST2_Hen", 10), ("LOST2_Hen", "LOST1_Egg", 10)]
    checks = [(1, "ana", "BASE1_Start", MAY17), (2, "ana", "BASE2_Loops", MAY18), (3, "bo", "BASE1_Start", MAY18),
              (4, "cy", "BASE1_Start", MAY18), (5, "dee", "NET1_Sockets", MAY17), (6, "eli", "BASE1_Start", OCT2),
              (7, "eli", "BASE1_Start", OCT3)]
    events = [(1, "peer", "bo", "Start", clock(9)), (1, "peer", "bo", "Success", clock(9, 20)),
              (1, "auto", None, "Start", clock(9, 21)), (1, "auto", None, "Success", clock(9, 30)),
              (2, "peer", "cy", "Start", clock(10)), (2, "peer", "cy", "Success", clock(10, 15)),
              (3, "peer", "ana", "Start", clock(11)), (3, "peer", "ana", "Success", clock(11, 10)),
              (3, "peer", "ana", "Failure", clock(11, 30)),
              (4, "peer", "cy", "Start", clock(12)), (4, "peer", "cy", "Success", clock(12, 5)),
              (4, "auto", None, "Start", clock(12, 6)), (4, "auto", None, "Failure", clock(12, 7)),
              (5, "peer", "eli", "Start", clock(8)),
              (6, "peer", "dee", "Start", clock(14)), (6, "peer", "dee", "Failure", clock(14, 40)),
              (7, "peer", "dee", "Start", clock(15)), (7, "peer", "dee", "Success", clock(15, 1))]
    gate = [("ana", MAY17, clock(8), 1), ("ana", MAY17, clock(12), 2), ("bo", MAY17, clock(9), 1),
            ("ana", MAY18, clock(8, 30), 1), ("ana", MAY18, clock(10), 2), ("ana", MAY18, clock(11), 1),
            ("ana", MAY18, clock(16), 2), ("cy", MAY18, clock(13), 1), ("cy", MAY18, clock(13, 30), 2),
            ("eli", OCT2, clock(20), 1), ("eli", OCT2, clock(21, 30), 2)]
    return dict(
        peers=spark.createDataFrame(peers, "peer string, birthday date, friends array<string>"),
        tasks=spark.createDataFrame(tasks, "task string, parent_task string, max_xp int"),
        checks=spark.createDataFrame(checks, "check_id long, peer string, task string, check_date date"),
        reviews=spark.createDataFrame([(k, *e) for k, e in enumerate(events, 1)],
                                      "id long, check_id long, stage string, reviewer string, state string, time_s int"),
        xp=spark.createDataFrame([(1, 1, 80), (2, 2, 90), (3, 7, 100)], "id long, check_id long, amount int"),
        attendance=spark.createDataFrame([(k, *g) for k, g in enumerate(gate, 1)],
                                         "id long, peer string, day date, time_s int, state int"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_checks_and_xp(school):
    c, r, x = school["checks"], school["reviews"], school["xp"]
    assert rows(xpmod.passed_checks(c, r, x), "peer", "task", "xp") == [
        ("ana", "BASE1_Start", 80), ("ana", "BASE2_Loops", 90), ("eli", "BASE1_Start", 100)]
    assert rows(xpmod.total_xp(c, x), "peer", "xp") == [("ana", 170), ("eli", 100)]
    assert rows(xpmod.top_xp_peer(c, x), "peer", "xp") == [("ana", 170)]
    assert rows(reports.most_tasks_done(c, r), "peer", "tasks") == [("ana", 2)]
    # Checks 1, 2 and 7 passed; 3, 4 and 6 failed; 5 is open.
    assert rows(reports.check_success_rate(c, r), "success_pct", "failure_pct") == [(50.0, 50.0)]
    assert rows(reports.last_review_duration(c, r), "check_id", "seconds") == [(7, 60)]
    assert rows(reports.top_task_per_day(c), "day", "task", "checks") == [
        (MAY17, "BASE1_Start", 1), (MAY17, "NET1_Sockets", 1), (MAY18, "BASE1_Start", 2),
        (OCT2, "BASE1_Start", 1), (OCT3, "BASE1_Start", 1)]


def test_curriculum_and_blocks(school):
    c, t, x, p = school["checks"], school["tasks"], school["xp"], school["peers"]
    assert dict(rows(reports.task_depth(t), "task", "prev_count")) == {
        "BASE1_Start": 0, "BASE2_Loops": 1, "NET1_Sockets": 2, "NET2_Proxy": 3}
    assert reports.task_prerequisites(t).count() == 0 + 1 + 2 + 3
    assert rows(reports.block_completers(c, t, x, "BASE"), "peer", "day") == [("ana", MAY18)]
    assert reports.block_completers(c, t, x, "NET").count() == 0
    assert rows(reports.block_participation(p, c, "BASE", "NET"), "started_block1", "started_block2",
                "started_both", "started_neither") == [(80.0, 20.0, 0.0, 0.0)]
    assert rows(reports.did_two_not_third(c, "BASE1_Start", "BASE2_Loops", "NET1_Sockets"), "peer") == [("ana",)]


def test_a_curriculum_of_130_levels(spark):
    chain = [("T0", None, 1)] + [(f"T{k}", f"T{k - 1}", 1) for k in range(1, 130)]
    tasks = spark.createDataFrame(chain, "task string, parent_task string, max_xp int")
    assert dict(rows(reports.task_depth(tasks), "task", "prev_count")) == {f"T{k}": k for k in range(130)}


def test_birthdays_and_luck(school):
    p, c, r = school["peers"], school["checks"], school["reviews"]
    # On their birthdays ana passed, eli failed, and dee's check stayed open.
    assert rows(reports.birthday_outcomes(p, c, r), "success_pct", "failure_pct") == [(33.33, 33.33)]
    assert rows(reports.lucky_days(c, r, 1), "day") == [(MAY17,), (MAY18,), (OCT3,)]
    assert reports.lucky_days(c, r, 2).count() == 0


def test_friends(school):
    assert rows(ledger.most_friends(school["peers"], 1), "peer", "friends") == [("ana", 2)]


def test_attendance(school):
    a, p = school["attendance"], school["peers"]
    assert rows(att.stayed_all_day(a, MAY17), "peer") == [("ana",)]
    assert rows(att.stayed_all_day(a, MAY18), "peer") == [("cy",)]
    assert rows(att.early_arrivers(a, clock(9), 2), "peer") == [("ana",)]
    assert rows(att.frequent_leavers(a, MAY19, 30, 1), "peer") == [("ana",)]
    assert rows(att.longest_on_site(a, MAY18), "peer", "seconds") == [("ana", clock(6, 30))]
    assert rows(att.last_arrival(a, MAY18), "peer") == [("cy",)]
    assert rows(att.long_breaks(a, MAY19, 59), "peer") == [("ana",)]
    assert att.long_breaks(a, MAY19, 60).count() == 0
    assert dict(rows(att.early_entry_share(p, a), "month", "early_pct")) == {
        "January": 0.0, "May": 100.0, "September": 100.0, "October": 0.0}
