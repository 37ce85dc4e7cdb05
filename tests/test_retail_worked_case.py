"""A small retail case worked out by hand: two customers, three SKUs, two stores.

All names, cards and amounts are made up for the test.  The analysis time is
2022-01-31 00:00; customer 1 shops with cards 10 and 11, customer 2 with card 20.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.plans.retail import base, customers, groups, offers

AS_OF = dt.datetime(2022, 1, 31)


@pytest.fixture(scope="module")
def case(spark):
    s = lambda rows, cols: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    shoppers = s([("1", "Anna", "Ivanova", "anna@mail.ru", "+71234567890"),
                  ("2", "Boris", "Petrov", "boris@mail.ru", "+71234567891")],
                 ["customer_id", "name", "surname", "email", "phone"])
    cards = s([("10", "1"), ("11", "1"), ("20", "2")], ["card_id", "customer_id"])
    catalog = s([("101", "Milk", "1", "Dairy"), ("102", "Cheese", "1", "Dairy"),
                 ("201", "Tea", "2", "Drinks")], ["sku_id", "sku_name", "group_id", "group_name"])
    prices = s([("A", "101", "6", "10"), ("A", "102", "12", "20"), ("A", "201", "3", "5"),
                ("B", "101", "7", "10"), ("B", "102", "15", "20"), ("B", "201", "4", "5")],
               ["store_id", "sku_id", "purchase_price", "retail_price"])
    receipts = s([("t1", "10", "30", "01.01.2022 12:00:00", "A"),
                  ("t2", "11", "20", "11.01.2022 12:00:00", "B"),
                  ("t3", "10", "93", "20.01.2022 12:00:00", "A"),
                  ("t4", "11", "10", "25.01.2022 12:00:00", "A"),
                  ("t5", "20", "9", "15.01.2022 00:00:00", "B")],
                 ["txn_id", "card_id", "total", "ts", "store_id"])
    lines = s([("t1", "101", "2", "20", "20", "0"), ("t1", "201", "2", "10", "10", "0"),
               ("t2", "201", "4", "20", "20", "0"), ("t3", "102", "5", "100", "93", "7"),
               ("t4", "101", "1", "10", "10", "0"), ("t5", "201", "2", "10", "9", "1")],
              ["txn_id", "sku_id", "qty", "gross", "paid", "discount"])
    usable = base.usable_receipts(shoppers, cards, receipts)
    detail = groups.history_detail(shoppers, cards, receipts, lines, catalog, prices)
    metrics = groups.group_metrics(detail, AS_OF, "days", 1000)
    return dict(shoppers=shoppers, cards=cards, receipts=receipts, catalog=catalog,
                prices=prices, lines=lines, usable=usable, detail=detail, metrics=metrics)


def test_profile(case):
    rows = {r["customer_id"]: r for r in customers.customer_profile(
        case["shoppers"], case["cards"], case["receipts"], AS_OF).collect()}
    one, two = rows["1"], rows["2"]
    assert (one["avg_check"], one["frequency"], one["inactive_days"]) == (38.25, 6.0, 5.5)
    assert one["churn_rate"] == pytest.approx(0.916667, abs=1e-6)
    assert (one["check_segment"], one["frequency_segment"], one["churn_segment"],
            one["segment"], one["primary_store"]) == ("Low", "Rarely", "Low", 1, "A")
    assert (two["avg_check"], two["frequency"], two["inactive_days"], two["churn_rate"]) == \
        (9.0, 0.0, 16.0, None)
    assert (two["churn_segment"], two["segment"], two["primary_store"]) == ("High", 3, "B")


def test_history_costs(case):
    got = {(r["txn_id"], r["group_id"]): float(r["cost"])
           for r in groups.purchase_history(case["detail"]).collect()}
    assert got == {("t1", "1"): 12, ("t1", "2"): 6, ("t2", "2"): 16, ("t3", "1"): 60,
                   ("t4", "1"): 6, ("t5", "2"): 8}


def test_group_metrics(case):
    got = {(r["customer_id"], r["group_id"]): r for r in case["metrics"].collect()}
    expected = {  # purchases-based metrics worked out by hand
        ("1", "1"): (0.75, 0.72, 0.84, 45, 1 / 3, 0.07, 0.976667),
        ("1", "2"): (1.0, 3.636364, 0.818182, 8, 0.0, 0.0, 1.0),
        ("2", "2"): (1.0, 16.0, 0.0, 1, 1.0, 0.1, 0.9),
    }
    assert set(got) == set(expected)
    for key, (aff, churn, stab, margin, share, mind, ratio) in expected.items():
        r = got[key]
        assert r["affinity"] == pytest.approx(aff, abs=1e-6)
        assert r["churn_rate"] == pytest.approx(churn, abs=1e-6)
        assert r["stability"] == pytest.approx(stab, abs=1e-6)
        assert float(r["margin"]) == margin
        assert r["discount_share"] == pytest.approx(share, abs=1e-6)
        assert float(r["min_discount"]) == mind
        assert r["avg_paid_ratio"] == pytest.approx(ratio, abs=1e-6)
    periods = {(r["customer_id"], r["group_id"]): r
               for r in groups.purchase_periods(case["detail"]).collect()}
    assert periods[("1", "1")]["purchases"] == 3
    assert periods[("1", "1")]["frequency"] == pytest.approx(25 / 3)
    margins = {(r["customer_id"], r["group_id"]): float(r["margin"])
               for r in groups.group_margin_by_count(case["detail"], 2).collect()}
    assert margins[("1", "1")] == 37


def test_average_check_offers(case):
    got = offers.offers_average_check_period(
        case["usable"], case["metrics"], case["catalog"], dt.date(2022, 1, 1),
        dt.date(2022, 1, 11), factor=1.2, max_churn=2, max_discount_share=0.5,
        margin_pct=30).collect()
    assert [(r["customer_id"], float(r["required_check"]), r["group_name"], r["depth"])
            for r in got] == [("1", 30.0, "Dairy", 5)]
    for per, target in (("card", 45.9), ("customer", 61.8)):
        got = offers.offers_average_check_last_n(
            case["usable"], case["metrics"], case["catalog"], n=2, factor=1.2, max_churn=2,
            max_discount_share=0.5, margin_pct=30, per=per).collect()
        assert [(r["customer_id"], float(r["required_check"]), r["group_name"], r["depth"])
                for r in got] == [("1", target, "Dairy", 5)]


def test_visits_offer(case):
    parts = customers.customer_metric_parts(
        case["usable"].where("txn_date <= date'2022-01-31'"), AS_OF)
    history = groups.purchase_history(case["detail"])
    args = dict(start=dt.datetime(2022, 2, 1), end=dt.datetime(2022, 3, 3), added=1,
                max_churn=2, max_discount_share=0.5)
    got = offers.offers_visits(parts, case["metrics"], history, case["catalog"],
                               margin_pct=80, **args).collect()
    assert [(r["customer_id"], r["required_txns"], r["group_name"], r["depth"]) for r in got] \
        == [("1", 6, "Dairy", 10)]
    assert offers.offers_visits(parts, case["metrics"], history, case["catalog"],
                                margin_pct=30, **args).count() == 0


def test_cross_sell_offer(case):
    profile = customers.customer_profile(case["shoppers"], case["cards"], case["receipts"], AS_OF)
    lines = base.counted_lines(case["usable"], case["lines"], case["catalog"], case["prices"])
    got = offers.offers_cross_sell(profile, case["metrics"], lines, case["catalog"],
                                   case["prices"], n_groups=5, max_churn=2, max_stability=1,
                                   margin_pct=30, max_sku_share=0.5).collect()
    assert [(r["customer_id"], r["sku_name"], r["depth"]) for r in got] == [("1", "Cheese", 10)]
