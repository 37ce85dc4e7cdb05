"""Tasks hold shares of a table that don't grow with it, and rows are moved no more often than needed."""

from __future__ import annotations

import os

from kestrel.jobs import io
from kestrel.operators.shares import dealt, shares_of
from kestrel.plans.quality import audits, ingest
from kestrel.plans.retail import base, marts, offers
from kestrel.sources.tables import RETAIL_TABLES, load_tables
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_shares_grow_in_number_not_in_size(spark):
    assert [shares_of(spark.range(n), 100) for n in (0, 100, 101, 1000)] == [1, 1, 2, 10]
    rows = dealt(spark.range(50).selectExpr("id % 5 AS k"), 4, "k").selectExpr("k", "spark_partition_id() AS p")
    assert rows.distinct().count() == 5


def test_ingested_rows_are_dealt_by_key_before_copies_collapse(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")], "id int, v string")
    judged = ingest.validate(df, [], "id")
    assert sorted((r["id"] or 0, r["v"], r["_copies"], r["_kept"]) for r in judged.collect()) == [
        (0, "d", 1, 0), (0, "e", 1, 0), (1, "a", 2, 1), (2, "b", 1, 0), (2, "c", 1, 0), (3, "f", 1, 1)]
    steps = plan(judged)
    assert "Join" not in steps and steps.index("Aggregate") < steps.index("RepartitionByExpression")


def test_receipt_lines_are_dealt_by_receipt(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"), RETAIL_TABLES)
    usable = base.usable_receipts(t["shoppers"], t["cards"], t["receipts"])
    lines = base.counted_lines(usable, t["receipt_lines"], t["catalog"], t["shelf_prices"])
    # the receipts before repeats are dropped, and both sides of the join of lines and receipts
    assert plan(lines).count("RepartitionByExpression") == 3


def test_cross_sell_offers_deal_prices_and_read_stored_lines(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"), RETAIL_TABLES)
    steps = plan(offers.top_margin_skus(t["catalog"], t["shelf_prices"]))
    assert steps.index("Aggregate") < steps.index("RepartitionByExpression")
    lines = spark.createDataFrame([("c", "g", "s", "t")], "customer_id string, group_id string, sku_id string, txn_id string")
    metrics = spark.createDataFrame([("c", "g", 1.0, 0.1, 0.1, 0.1)], "customer_id string, group_id string, affinity double, "
                                    "min_discount double, churn_rate double, stability double")
    profile = spark.createDataFrame([("c", "1")], "customer_id string, primary_store string")
    made = plan(offers.offers_cross_sell(profile, metrics, lines.distinct(), t["catalog"], t["shelf_prices"]))
    # prices, and the stored lines by group and by SKU
    assert made.count("RepartitionByExpression") == 3


def test_references_are_dealt_by_value(spark):
    row = spark.createDataFrame([(1, 1, 1)], "a int, b int, c int")
    tables = {t: row.selectExpr(*{f"1 AS {c}" for r in audits.RELATIONS for u, c in (r[:2], r[2:]) if u == t})
              for r in audits.RELATIONS for t in r[::2]}
    assert plan(audits.orphan_audit(tables)).count("RepartitionByExpression") == 2


def test_differences_count_copies_and_move_each_frame_once(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", ""), ("z", "1")], "k string, v string")
    b = spark.createDataFrame([("x", None), ("y", None), ("z", "1")], "k string, v string")
    found = io.multiset_difference(a, b)
    assert {tuple(r) for r in found.collect()} == {("x", None, 1), ("y", "", 1), ("y", None, -1)}
    assert plan(found).count("Aggregate") == 1
    assert io.multiset_equal(a, a) and not io.multiset_equal(a, b) and not io.multiset_equal(a, a.distinct())


def test_metrics_read_the_joined_history_once_it_is_stored(spark, tmp_path, monkeypatch):
    seen, metrics = [], marts.groups.group_metrics
    monkeypatch.setattr(marts.groups, "group_metrics", lambda detail, *a, **b: seen.append(detail) or metrics(detail, *a, **b))
    io.retail_marts_refresh(spark, os.path.join(data_root(), "sf0.001"), out=str(tmp_path / "marts"))
    assert "Join" not in plan(seen[0])
