"""Laws of the incremental marts, the backtest, baskets and receipt totals on small rows."""

from __future__ import annotations

import datetime as dt
import os

from kestrel.jobs import retail
from kestrel.plans.quality.totals import receipt_total_audit
from kestrel.plans.retail import baskets, groups, households, increments
from kestrel.sources.tables import RETAIL_TABLES, load_tables
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_marts_taken_in_by_batches_equal_a_rebuild(spark, tmp_path):
    root = str(tmp_path)
    detail = groups.history_detail(*load_tables(spark, os.path.join(data_root(), "sf0.001"), RETAIL_TABLES).values()).cache()
    months = [dt.date(2020, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 6, 1), dt.date(2030, 1, 1)]
    for first, last in zip(months, months[1:]):
        batch = detail.where((detail["txn_date"] >= first) & (detail["txn_date"] < last))
        changes = rows(increments.apply_batch(spark, root, str(first), batch))
    marts = increments.read_marts(spark, root)
    whole = rows(groups.purchase_periods(detail))
    assert rows(marts["purchase_periods"]) == whole
    assert rows(marts["purchase_history"]) == rows(groups.purchase_history(detail))
    # The changed rows are those of the pairs in the batch, as they are now.
    assert {(*row[:2], *row[3:]) for row in changes} <= set(whole)
    assert {row[2] for row in changes} == {"inserted", "updated"}
    # The batch is known by its name, so the marts stay as they are.
    assert rows(increments.apply_batch(spark, root, str(months[-2]), detail)) == changes
    assert rows(increments.read_marts(spark, root)["purchase_periods"]) == whole
    detail.unpersist()


def test_later_receipts_change_no_offer_of_a_backtest(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for name, table in load_tables(spark, source, RETAIL_TABLES).items():
        if name == "receipts":
            table = table.where("coalesce(try_to_timestamp(ts, 'dd.MM.yyyy HH:mm:ss'), '2000-01-01') < '2023-07-01'")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    offered = ["customer_id", "group_id", "required_check", "depth"]
    known = retail.campaign_backtest(spark, str(tmp_path))
    assert rows(known.select(offered)) == rows(retail.campaign_backtest(spark, source).select(offered)) != []
    assert known.where("visits_after > 0 or reached or bought_group or avg_after is not null").count() == 0


def test_every_pair_of_a_large_basket_counts(spark):
    skus = [f"{k:03d}" for k in range(2 * baskets.PART + 50)]
    lines = [("large", sku) for sku in skus] * 2 + [("small", "000"), ("small", "001"), ("odd", "unknown"), ("odd", None)]
    found = baskets.bought_together(spark.createDataFrame(lines, "txn_id string, sku_id string"),
                                    spark.createDataFrame([(sku,) for sku in skus], "sku_id string"))
    got = {(r["sku_a"], r["sku_b"]): (r["baskets"], r["lift"]) for r in found.collect()}
    assert set(got) == {(a, b) for a in skus for b in skus if a < b}
    assert got["000", "001"] == (2, 2 * 2 / (2 * 2)) and got["000", "002"] == (1, 1 * 2 / (2 * 1))


def test_receipt_totals_are_compared_exactly(spark):
    long = "123456789012345678901.00000000000000000001"
    receipts = [("ok", "3"), ("none", "1.5"), ("text", "1"), ("twice", "2.50"), ("more", "2"), ("more", "2"), ("bad", "-1"),
                ("long", long), ("close", "0.0000000000000000001")]
    lines = [("ok", "a", "1.000"), ("ok", "b", "2"), ("text", "a", "1"), ("text", "b", None), ("twice", "a", "2.5"),
             ("twice", "a", "2.5"), ("more", "a", "1"), ("more", "b", "0.5"), ("long", "a", long), ("close", "a", "0"), ("bad", "a", "1")]
    found = receipt_total_audit(spark.createDataFrame(receipts, "txn_id string, total string"),
                                spark.createDataFrame(lines, "txn_id string, sku_id string, paid string"))
    assert {r["txn_id"]: (r["reason"], r["lines"], None if r["lines_paid"] is None else float(r["lines_paid"]))
            for r in found.collect()} == {
        "none": ("no_lines", 0, None), "text": ("unreadable_line", 2, 1.0), "twice": ("repeated_lines", 2, 5.0),
        "more": ("amount", 2, 1.5), "close": ("amount", 1, 0.0)}


def test_customers_are_grouped_through_shared_contacts(spark):
    # Names of contacts are made up for the test.
    shoppers = [("1", "A@x.ru", "+70000000001"), ("2", "a@X.ru", None), ("3", None, "8 (000) 000-00-01"), ("3", "b@x.ru", "12"),
                ("10", "b@x.ru", None), ("4", "nobody", "12"), ("5", "nobody", "12"), ("6", None, None), ("6", None, None),
                (None, "c@x.ru", None), ("7", "c@x.ru", None)] + [(f"9{k:03d}", "office@x.ru", None) for k in range(500)]
    found = households.contact_groups(spark.createDataFrame(shoppers, "customer_id string, email string, phone string"))
    assert {tuple(r) for r in found.collect()} == (
        {(c, "1", 4) for c in ("1", "2", "3", "10")} | {(c, c, 1) for c in "4567"} | {(f"9{k:03d}", "9000", 500) for k in range(500)})


def test_return_forecast_beats_the_average_and_sees_no_later_receipt(spark, medium_dir, tmp_path):
    found = {r["customer_id"]: r for r in retail.customer_return_forecast(spark, medium_dir).collect()}
    share = sum(r["came_back"] for r in found.values()) / len(found)
    error = sum((r["score"] - r["came_back"]) ** 2 for r in found.values()) / len(found)
    assert len(found) > 1000 and error <= 0.8 * share * (1 - share)
    assert found.keys() == {r[0] for r in retail.customer_metrics(spark, medium_dir, dt.datetime(2023, 9, 30)).select("customer_id").collect()}
    for name, table in load_tables(spark, medium_dir, ("shoppers", "cards", "receipts")).items():
        if name == "receipts":
            table = table.where("coalesce(try_to_timestamp(ts, 'dd.MM.yyyy HH:mm:ss'), '2000-01-01') < '2023-10-01'")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    earlier = retail.customer_return_forecast(spark, str(tmp_path)).collect()
    assert {r["customer_id"]: r["score"] for r in earlier} == {c: r["score"] for c, r in found.items()}
    assert not any(r["came_back"] for r in earlier)
