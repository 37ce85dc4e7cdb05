"""Progress reports over checks, reviews, XP and the curriculum."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import pct_half_up
from kestrel.operators.materialize import materialize
from kestrel.operators.ranking import global_row_number
from kestrel.plans.school.ledger import derive_ledger, friend_counts, points_balance
from kestrel.plans.school.outcomes import FAILED, PASSED, check_outcomes
from kestrel.plans.school.xp import total_xp


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """(day, task, checks): the most checked task(s) of each day, keeping ties.

    The ranking window holds one row per (day, task), bounded by the task count.
    """
    counts = checks.groupBy(F.col("check_date").alias("day"), "task").agg(
        F.count(F.lit(1)).alias("checks"))
    w = Window.partitionBy("day").orderBy(F.col("checks").desc())
    return counts.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def _block_tasks(tasks: DataFrame, pattern: str) -> DataFrame:
    """Tasks whose title matches ``pattern`` (unanchored, case-sensitive), with
    the block size on every row.  The curriculum is a small reference table,
    so the size window runs over at most its row count."""
    block = tasks.where(F.col("task").rlike(pattern)).select("task").distinct()
    return block.withColumn("_block_size", F.count(F.lit(1)).over(Window.partitionBy()))


def block_completers(checks: DataFrame, tasks: DataFrame, xp: DataFrame,
                     pattern: str = "ALGO") -> DataFrame:
    """(peer, day): peers with XP for every task of the block; day is their
    latest XP-earning check in it.  A null amount on any of the peer's block
    claims disqualifies; an empty block gives no rows."""
    earned = (xp.where(F.col("check_id").isNotNull())
                .join(checks.select("check_id", "peer", "task", "check_date"), "check_id")
                .join(_block_tasks(tasks, pattern), "task"))
    per_peer = earned.groupBy("peer").agg(
        F.countDistinct("task").alias("_done"),
        F.first("_block_size").alias("_size"),
        F.count_if(F.col("amount").isNull()).alias("_nulls"),
        F.max("check_date").alias("day"))
    return per_peer.where((F.col("_done") == F.col("_size")) & (F.col("_nulls") == 0)) \
                   .select("peer", "day")


def block_participation(peers: DataFrame, checks: DataFrame, block1: str = "ALGO",
                        block2: str = "NET") -> DataFrame:
    """Percent of all peers who started block 1, block 2 (both including
    peers who started both), both, and neither."""
    started = checks.groupBy("peer").agg(
        F.bool_or(F.col("task").rlike(block1)).alias("b1"),
        F.bool_or(F.col("task").rlike(block2)).alias("b2"))
    flags = peers.select("peer").join(started, "peer", "left").select(
        F.coalesce("b1", F.lit(False)).alias("b1"), F.coalesce("b2", F.lit(False)).alias("b2"))
    agg = flags.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if("b1").alias("c1"), F.count_if("b2").alias("c2"),
                    F.count_if(F.col("b1") & F.col("b2")).alias("cb"),
                    F.count_if(~F.col("b1") & ~F.col("b2")).alias("cn"))
    return agg.select(pct_half_up(F.col("c1"), F.col("n")).alias("started_block1"),
                      pct_half_up(F.col("c2"), F.col("n")).alias("started_block2"),
                      pct_half_up(F.col("cb"), F.col("n")).alias("started_both"),
                      pct_half_up(F.col("cn"), F.col("n")).alias("started_neither"))


def birthday_checks(peers: DataFrame, checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Checks made on the peer's birthday (same month and day), with outcome flags."""
    outcomes = check_outcomes(checks, reviews, with_flags=True)
    born = peers.select("peer", "birthday")
    return (outcomes.join(born, "peer")
            .where((F.month("check_date") == F.month("birthday"))
                   & (F.dayofmonth("check_date") == F.dayofmonth("birthday"))))


def birthday_outcomes(peers: DataFrame, checks: DataFrame, reviews: DataFrame,
                      unit: str = "check") -> DataFrame:
    """Percent of birthday checks that succeeded at both stages, and that failed.

    ``unit='peer'`` counts peers instead: among peers with a birthday check,
    those with at least one such success, and with at least one failure.
    """
    bc = birthday_checks(peers, checks, reviews).select(
        "peer", F.col("both_success").alias("ok"), (F.col("outcome") == FAILED).alias("bad"))
    if unit == "peer":
        bc = bc.groupBy("peer").agg(F.bool_or("ok").alias("ok"), F.bool_or("bad").alias("bad"))
    elif unit != "check":
        raise ValueError("unit must be 'check' or 'peer'")
    agg = bc.agg(F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("s"),
                 F.count_if("bad").alias("f"))
    return agg.select(pct_half_up(F.col("s"), F.col("n")).alias("success_pct"),
                      pct_half_up(F.col("f"), F.col("n")).alias("failure_pct"))


def did_two_not_third(checks: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """Peers with checks of tasks a and b and none of task c, whatever the outcome."""
    return _two_not_third(checks, a, b, c)


def passed_two_not_third(checks: DataFrame, reviews: DataFrame, a: str, b: str,
                         c: str) -> DataFrame:
    """Peers who passed tasks a and b and have not passed task c."""
    passed = check_outcomes(checks, reviews).where(F.col("outcome") == PASSED)
    return _two_not_third(passed, a, b, c)


def _two_not_third(checks: DataFrame, a: str, b: str, c: str) -> DataFrame:
    task = F.col("task")
    flags = checks.where(task.isin(a, b, c)).groupBy("peer").agg(
        F.bool_or(task == a).alias("a"), F.bool_or(task == b).alias("b"),
        F.bool_or(task == c).alias("c"))
    return flags.where(F.col("a") & F.col("b") & ~F.col("c")).select("peer")


RECURSION_LIMITS = ("spark.sql.cteRecursionLevelLimit", "spark.sql.cteRecursionRowLimit")


def _recursive(tasks: DataFrame, query: str) -> DataFrame:
    """The written result of a recursive query over the curriculum.

    The walk ends by itself, because it starts at roots and never reaches a
    cycle, so Spark's limits on levels and rows are lifted while it runs.
    """
    spark = tasks.sparkSession
    view = f"curriculum_{uuid.uuid4().hex}"
    tasks.select("task", "parent_task").createOrReplaceTempView(view)
    before = {name: spark.conf.get(name) for name in RECURSION_LIMITS}
    try:
        for name in RECURSION_LIMITS:
            spark.conf.set(name, "-1")
        return materialize(spark.sql(query.format(tasks=view)), "curriculum")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        spark.catalog.dropTempView(view)


def task_depth(tasks: DataFrame) -> DataFrame:
    """(task, prev_count): number of ancestors; tasks no root reaches are absent.

    A recursive query walks down from the roots; a cycle or a missing parent
    is never reached, so the recursion ends after the tree's height.
    """
    return _recursive(tasks, """
        WITH RECURSIVE walk(task, prev_count) AS (
            SELECT task, 0 FROM {tasks} WHERE parent_task IS NULL
            UNION ALL
            SELECT t.task, w.prev_count + 1
            FROM {tasks} t JOIN walk w ON t.parent_task = w.task
        )
        SELECT task, CAST(prev_count AS INT) AS prev_count FROM walk
    """)


def task_prerequisites(tasks: DataFrame) -> DataFrame:
    """(task, prerequisite, distance): every ancestor of every reachable task.

    The walk down from the roots carries each task's path of ancestors, which
    is then exploded with its position; roots have none.
    """
    paths = _recursive(tasks, """
        WITH RECURSIVE walk(task, path) AS (
            SELECT task, CAST(array() AS ARRAY<STRING>) FROM {tasks} WHERE parent_task IS NULL
            UNION ALL
            SELECT t.task, concat(array(w.task), w.path)
            FROM {tasks} t JOIN walk w ON t.parent_task = w.task
        )
        SELECT task, path FROM walk
    """)
    return paths.select("task", F.posexplode("path").alias("pos", "prerequisite")).select(
        "task", "prerequisite", (F.col("pos") + 1).cast("int").alias("distance"))


def lucky_days(checks: DataFrame, reviews: DataFrame, n: int = 1) -> DataFrame:
    """(day, longest_run): days with at least n consecutive passed checks.

    Finished checks with a human Start are ordered by day, earliest Start
    time, then check_id, and numbered with the distributed rank, so a busy
    day is never one task.  A run of passes lies between two failures; each
    day is closed by a virtual failure just before its first and after its
    last check.  Numbering the failures the same way and joining each to the
    next one gives every run's length as the distance between them.
    """
    starts = (reviews.where((F.col("stage") == "peer") & (F.col("state") == "Start")
                            & F.col("check_id").isNotNull())
              .groupBy("check_id").agg(F.min("time_s").alias("start_s")))
    finished = (check_outcomes(checks, reviews).where(F.col("outcome").isin(PASSED, FAILED))
                .join(starts, "check_id")
                .select(F.col("check_date").alias("day"), "check_id", "start_s",
                        (F.col("outcome") == PASSED).alias("ok")))
    ordered = global_row_number(
        finished, [F.col("day"), F.col("start_s").asc_nulls_last(), F.col("check_id")], "pos")
    bounds = ordered.groupBy("day").agg((F.min("pos") - 1).alias("lo"),
                                        (F.max("pos") + 1).alias("hi"))
    fences = (ordered.where(~F.col("ok")).select("day", "pos")
              .unionByName(bounds.select("day", F.col("lo").alias("pos")))
              .unionByName(bounds.select("day", F.col("hi").alias("pos"))))
    numbered = global_row_number(fences, [F.col("day"), F.col("pos")], "idx")
    following = numbered.select(F.col("day").alias("_day"), F.col("pos").alias("_next"),
                                (F.col("idx") - 1).alias("idx"))
    runs = (numbered.join(following, "idx")
            .where(F.col("_day") == F.col("day"))
            .select("day", (F.col("_next") - F.col("pos") - 1).alias("run")))
    return (runs.groupBy("day").agg(F.max("run").cast("int").alias("longest_run"))
                .where(F.col("longest_run") >= n))


def check_success_rate(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Percent passed and failed among finished checks (null if none finished)."""
    o = check_outcomes(checks, reviews)
    agg = o.agg(F.count_if(F.col("outcome") == PASSED).alias("p"),
                F.count_if(F.col("outcome") == FAILED).alias("f"))
    finished = F.col("p") + F.col("f")
    return agg.select(pct_half_up(F.col("p"), finished).alias("success_pct"),
                      pct_half_up(F.col("f"), finished).alias("failure_pct"))


def last_review_duration(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """(check_id, seconds) of the most recently started finished human review.

    Start is the earliest Start time, the verdict the verdict with the
    smallest id; a verdict after midnight adds a day.
    """
    peer = reviews.where((F.col("stage") == "peer") & F.col("time_s").isNotNull()
                         & F.col("check_id").isNotNull())
    per_check = peer.groupBy("check_id").agg(
        F.min(F.when(F.col("state") == "Start", F.col("time_s"))).alias("start_s"),
        F.min(F.when(F.col("state").isin("Success", "Failure"),
                     F.struct("id", "time_s"))).alias("verdict"))
    cand = (per_check.where(F.col("start_s").isNotNull() & F.col("verdict").isNotNull())
            .join(checks.select("check_id", "check_date"), "check_id"))
    diff = F.col("verdict.time_s") - F.col("start_s")
    return (cand.orderBy(F.col("check_date").desc(), F.col("start_s").desc(),
                         F.col("check_id").desc()).limit(1)
                .select("check_id",
                        F.when(diff < 0, diff + 86400).otherwise(diff).cast("int").alias("seconds")))


def passed_task_counts(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """(peer, tasks): distinct tasks the peer passed."""
    return (check_outcomes(checks, reviews).where(F.col("outcome") == PASSED)
            .select("peer", "task").distinct()
            .groupBy("peer").agg(F.count(F.lit(1)).alias("tasks")))


def most_tasks_done(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """The peer who passed the most distinct tasks, ties to the smallest login."""
    return passed_task_counts(checks, reviews).orderBy(
        F.col("tasks").desc(), F.col("peer").asc()).limit(1)


def peer_progress(peers: DataFrame, checks: DataFrame, reviews: DataFrame,
                  xp: DataFrame) -> DataFrame:
    """One row per peer: passed tasks, XP, points balance, friends and last check."""
    zero = F.lit(0).cast("long")
    last = checks.groupBy("peer").agg(F.max("check_date").alias("last_check"))
    return (peers.select("peer")
            .join(passed_task_counts(checks, reviews), "peer", "left")
            .join(total_xp(checks, xp), "peer", "left")
            .join(points_balance(peers, derive_ledger(checks, reviews)), "peer", "left")
            .join(friend_counts(peers), "peer", "left")
            .join(last, "peer", "left")
            .select("peer",
                    F.coalesce(F.col("tasks").cast("long"), zero).alias("passed_tasks"),
                    F.coalesce(F.col("xp").cast("long"), zero).alias("xp"),
                    F.coalesce("points_change", zero).alias("points_change"),
                    F.coalesce("friends", zero).alias("friends"),
                    "last_check"))


def task_funnel(tasks: DataFrame, checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per task, how many peers try and pass it, and how many attempts and days passing takes.

    A peer's attempts at a task are ordered by date, then check_id; the ordered
    window holds one peer's attempts at one task.
    """
    w = Window.partitionBy("task", "peer").orderBy("check_date", "check_id")
    attempts = check_outcomes(checks, reviews).withColumn("nth", F.row_number().over(w))
    passed = F.col("outcome") == PASSED
    peers = attempts.groupBy("task", "peer").agg(
        F.count("*").alias("attempts"), F.min("check_date").alias("first"),
        F.min(F.when(passed, F.struct("nth", "check_date"))).alias("pass"))
    per_task = peers.groupBy("task").agg(
        F.sum("attempts").alias("attempts"), F.count("*").alias("tried"), F.count("pass").alias("passed"),
        F.count_if(F.col("pass.nth") == 1).alias("at_first"), F.avg("pass.nth").alias("mean_tries"),
        F.avg(F.datediff("pass.check_date", "first")).alias("mean_days"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return tasks.select("task").join(per_task, "task", "left").select(
        "task", count("attempts"), count("tried"), count("passed"),
        pct_half_up(F.col("at_first"), F.col("tried")).alias("first_try_pct"), "mean_tries", "mean_days")
