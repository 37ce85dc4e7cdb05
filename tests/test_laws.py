"""Laws the results must obey whatever the data: balances agree, shares are
fractions, prerequisite lists match depths, results ignore input partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.jobs import retail, school
from kestrel.plans.retail import customers
from kestrel.plans.school import ledger, reports
from kestrel.sources.tables import load_table
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of


def _d():
    return os.path.join(data_root(), "odd")


def test_balances_from_raw_and_netted_ledger_agree(spark):
    a = school.points_balance(spark, _d())
    b = school.points_balance_from_net(spark, _d())
    cols = ["peer", "points_change"]
    assert_same_rows(rows_of(a.toPandas(), cols), rows_of(b.toPandas(), cols), "balances")


def test_affinity_is_a_fraction(spark):
    aff = retail.group_affinity(spark, _d())
    assert aff.where((F.col("affinity") <= 0) | (F.col("affinity") > 1)).count() == 0


def test_prerequisites_match_depth(spark):
    tasks = load_table(spark, _d(), "tasks")
    depth = reports.task_depth(tasks)
    counts = reports.task_prerequisites(tasks).groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    mismatched = (depth.join(counts, "task", "left")
                  .where(F.coalesce("n", F.lit(0)) != F.col("prev_count")))
    assert mismatched.count() == 0


def test_profile_ignores_input_partitioning(spark):
    d = _d()
    t = {n: load_table(spark, d, n) for n in ("shoppers", "cards", "receipts")}
    base = customers.customer_profile(t["shoppers"], t["cards"], t["receipts"])
    shuffled = customers.customer_profile(t["shoppers"].repartition(7),
                                          t["cards"].repartition(3),
                                          t["receipts"].repartition(11, "store_id"))
    cols = base.columns
    assert_same_rows(rows_of(base.toPandas(), cols), rows_of(shuffled.toPandas(), cols),
                     "profile")


def test_ledger_update_in_two_batches_equals_one(spark):
    d = _d()
    checks, reviews = load_table(spark, d, "checks"), load_table(spark, d, "reviews")
    empty = ledger.derive_ledger(checks, reviews).limit(0)
    once = ledger.apply_points(empty, reviews, checks)
    # split by event: copies of an event share its id and stay in one batch
    middle = reviews.agg(F.percentile_approx("id", 0.5)).first()[0]
    first = reviews.where(F.col("id") <= middle)
    second = reviews.where(F.col("id") > middle)
    twice = ledger.apply_points(ledger.apply_points(empty, first, checks), second, checks)
    cols = ["reviewer", "reviewee", "points"]
    assert_same_rows(rows_of(once.toPandas(), cols), rows_of(twice.toPandas(), cols), "ledger")


def test_campaign_holds_every_offer(spark):
    d = os.path.join(data_root(), "sf0.001")
    campaign = retail.offer_campaign(spark, d)
    kinds = {r["kind"]: r["count"] for r in campaign.groupBy("kind").count().collect()}
    assert kinds.get("check", 0) == retail.offers_average_check_period(spark, d).count()
    assert kinds.get("visits", 0) == retail.offers_visits(spark, d).count()
    assert kinds.get("cross_sell", 0) == retail.offers_cross_sell(spark, d).count()
