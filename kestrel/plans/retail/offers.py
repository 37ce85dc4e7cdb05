"""Personal offers built from the customer profile and the group metrics.

Three kinds of offer:

* **average check** – a discount on one group, conditional on raising the
  average receipt to a target (from a date range or from the latest receipts);
* **visits** – a discount for making a target number of visits in a period;
* **cross-sell** – a discount on the highest-margin SKUs of a customer's
  favourite groups at the customer's primary store.

Discount depth is a whole percent in steps of 5.  All margin tests are done
on exact decimals, rearranged so that no division is needed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import depth_nearest_5, depth_up_5
from kestrel.operators.materialize import materialize
from kestrel.operators.shares import dealt, shares_of
from kestrel.plans.retail.base import group_names, valid_prices

MONEY = "decimal(18,2)"


def _dec(x) -> Column:
    return F.lit(Decimal(str(x)))


def _target_check(mean_total: Column, factor: float) -> Column:
    """round(mean, 2) * factor, rounded half up to 2 places."""
    return F.round(F.round(mean_total, 2) * _dec(factor), 2).cast(MONEY)


def _best_group_for_check(metrics: DataFrame, catalog: DataFrame, max_churn: float,
                          max_discount_share: float, margin_pct: float) -> DataFrame:
    """(customer_id, group_id, group_name, depth): the qualifying group with the highest affinity.

    A group qualifies if churn < max_churn, discount share < max_discount_share
    and margin * margin_pct / 100 > depth / 100, i.e. margin * margin_pct > depth.
    Ties on affinity go to the smaller group id.  The ranking window holds one
    row per group of a customer, bounded by the catalog's group count.
    """
    depth = depth_nearest_5(F.col("min_discount"))
    qualifying = (metrics
                  .withColumn("depth", depth)
                  .where((F.col("churn_rate") < max_churn)
                         & (F.col("discount_share") < max_discount_share)
                         & (F.col("margin") * _dec(margin_pct) > F.col("depth"))))
    w = Window.partitionBy("customer_id").orderBy(F.col("affinity").desc(),
                                                  F.col("group_id").asc())
    best = (qualifying.withColumn("_rn", F.row_number().over(w))
                      .where(F.col("_rn") == 1)
                      .select("customer_id", "group_id", "depth"))
    return best.join(group_names(catalog), "group_id").select(
        "customer_id", "group_id", "group_name", "depth")


def offers_average_check_period(receipts: DataFrame, metrics: DataFrame, catalog: DataFrame,
                                first: dt.date, last: dt.date, factor: float = 1.2,
                                max_churn: float = 25, max_discount_share: float = 0.16,
                                margin_pct: float = 0.6, with_group_id: bool = False) -> DataFrame:
    """Average-check offer with the target from receipts dated in [first, last].

    ``receipts`` are the usable receipts; ``metrics`` the group metrics.
    """
    target = (receipts.where(F.col("txn_date").between(F.lit(first), F.lit(last)))
              .groupBy("customer_id")
              .agg(_target_check(F.avg("total"), factor).alias("required_check")))
    best = _best_group_for_check(metrics, catalog, max_churn, max_discount_share, margin_pct)
    return target.join(best, "customer_id").select(
        "customer_id", "required_check", "group_name", "depth", *(["group_id"] if with_group_id else []))


def offers_average_check_last_n(receipts: DataFrame, metrics: DataFrame, catalog: DataFrame,
                                n: int = 3, factor: float = 1.2, max_churn: float = 25,
                                max_discount_share: float = 0.16, margin_pct: float = 0.6,
                                per: str = "card") -> DataFrame:
    """Average-check offer with the target from the latest ``n`` receipts.

    ``per='card'`` takes the latest n of each card and averages them over the
    customer; ``per='customer'`` takes the customer's latest n over all cards.
    ``row_number() <= n`` runs as a per-partition top-n before the shuffle.
    """
    if per not in ("card", "customer"):
        raise ValueError("per must be 'card' or 'customer'")
    key = "card_id" if per == "card" else "customer_id"
    w = Window.partitionBy(key).orderBy(F.col("ts").desc(), F.col("txn_id").desc())
    latest = (receipts.select("customer_id", "card_id", "txn_id", "ts", "total")
                      .withColumn("_rn", F.row_number().over(w))
                      .where(F.col("_rn") <= n))
    target = latest.groupBy("customer_id").agg(
        _target_check(F.avg("total"), factor).alias("required_check"))
    best = _best_group_for_check(metrics, catalog, max_churn, max_discount_share, margin_pct)
    return target.join(best, "customer_id").select(
        "customer_id", "required_check", "group_name", "depth")


def offers_visits(customer_parts: DataFrame, metrics: DataFrame, history: DataFrame,
                  catalog: DataFrame, start: dt.datetime, end: dt.datetime, added: int = 1,
                  max_churn: float = 0.5, max_discount_share: float = 0.35,
                  margin_pct: float = 30) -> DataFrame:
    """Visits offer: make round(days / frequency) + added visits between start and end.

    ``customer_parts`` holds each customer's receipt count ``n`` and date span
    ``span_days`` (see ``customers.customer_metric_parts``); frequency is
    span / n, so days / frequency = days * n / span is rounded exactly on
    integers.  Customers need a frequency > 0.  A group is kept if churn <= max_churn,
    discount share < max_discount_share, min_discount > 0 and depth <
    mean(paid - cost) * margin_pct / 100; every kept group tied for the
    customer's highest affinity is offered.
    """
    days = (end.date() - start.date()).days
    span = F.col("span_days").cast("long")
    customers = (customer_parts.where(F.col("span_days") > 0)
                 .select("customer_id",
                         F.floor((F.lit(2 * days) * F.col("n") + span) / (span * 2))
                         .cast("long").alias("_visits")))
    margins = history.groupBy("customer_id", "group_id").agg(
        F.sum(F.col("paid") - F.col("cost")).alias("_margin_sum"),
        F.count(F.lit(1)).alias("_rows"))
    kept = (metrics
            .where((F.col("churn_rate") <= max_churn)
                   & (F.col("discount_share") < max_discount_share)
                   & (F.col("min_discount") > 0))
            .withColumn("depth", depth_up_5(F.col("min_discount")))
            .join(margins, ["customer_id", "group_id"])
            .where(F.col("depth") * 100 * F.col("_rows")
                   < F.col("_margin_sum") * _dec(margin_pct)))
    w = Window.partitionBy("customer_id").orderBy(F.col("affinity").desc())
    best = (kept.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1)
                .select("customer_id", "group_id", "depth"))
    return (customers.join(best, "customer_id")
                     .join(group_names(catalog), "group_id")
                     .select("customer_id",
                             F.lit(start).cast("timestamp_ntz").alias("start"),
                             F.lit(end).cast("timestamp_ntz").alias("end"),
                             (F.col("_visits") + added).cast("int").alias("required_txns"),
                             "group_name", "depth"))


def top_margin_skus(catalog: DataFrame, shelf_prices: DataFrame) -> DataFrame:
    """Per (store, group), the SKUs tied for the largest retail - purchase price.

    Ranked once over the reference tables, before any customer is joined.  Prices
    grow with stores times SKUs and few repeat a key, so they are dealt by key.
    """
    prices = dealt(shelf_prices, shares_of(shelf_prices), "store_id", "sku_id")
    priced = (catalog.where(F.col("group_id").isNotNull())
              .select("sku_id", "sku_name", "group_id")
              .join(valid_prices(prices), "sku_id")
              .withColumn("_unit_margin", F.col("retail_price") - F.col("purchase_price")))
    w = Window.partitionBy("store_id", "group_id").orderBy(F.col("_unit_margin").desc())
    return (priced.withColumn("_rk", F.dense_rank().over(w)).where(F.col("_rk") == 1)
                  .select("store_id", "group_id", "sku_id", "sku_name",
                          "purchase_price", "retail_price"))


def offers_cross_sell(profile: DataFrame, metrics: DataFrame, lines: DataFrame,
                      catalog: DataFrame, shelf_prices: DataFrame, n_groups: int = 100,
                      max_churn: float = 0.5, max_stability: float = 1,
                      margin_pct: float = 500, max_sku_share: float = 1) -> DataFrame:
    """Cross-sell offer on top-margin SKUs of the customer's favourite groups.

    ``profile`` needs customer_id and primary_store; ``lines`` are the counted
    receipt lines.  A SKU is offered when
    margin_pct * (retail - purchase) / retail >= depth and the customer's
    receipts holding it number at least one and at most max_sku_share x the
    group's purchases.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("affinity").desc(),
                                                  F.col("group_id").asc())
    candidates = (metrics
                  .where((F.col("min_discount") > 0) & (F.col("churn_rate") <= max_churn)
                         & (F.col("stability") < max_stability))
                  .withColumn("_rk", F.dense_rank().over(w))
                  .where(F.col("_rk") <= n_groups)
                  .select("customer_id", "group_id",
                          depth_up_5(F.col("min_discount")).alias("depth")))
    # Written once for both counts; few lines repeat a receipt and SKU, so tasks hold all that they read.
    lines = materialize(lines.select("customer_id", "group_id", "sku_id", "txn_id"), "offer_lines")
    shares = shares_of(lines)
    purchases = dealt(lines, shares, "customer_id", "group_id").groupBy("customer_id", "group_id").agg(
        F.countDistinct("txn_id").alias("_purchases"))
    sku_receipts = dealt(lines, shares, "customer_id", "sku_id").groupBy("customer_id", "sku_id").agg(
        F.countDistinct("txn_id").alias("_sku_receipts"))
    stores = profile.where(F.col("primary_store").isNotNull()).select(
        "customer_id", F.col("primary_store").alias("store_id"))
    return (candidates
            .join(stores, "customer_id")
            .join(top_margin_skus(catalog, shelf_prices), ["store_id", "group_id"])
            .where((F.col("retail_price") > 0)
                   & (_dec(margin_pct) * (F.col("retail_price") - F.col("purchase_price"))
                      >= F.col("depth") * F.col("retail_price")))
            .join(sku_receipts, ["customer_id", "sku_id"])
            .join(purchases, ["customer_id", "group_id"])
            .where((F.col("_sku_receipts") >= 1)
                   & (F.col("_sku_receipts") <= _dec(max_sku_share) * F.col("_purchases")))
            .select("customer_id", "sku_id", "sku_name", "depth"))


def offer_campaign(check: DataFrame, visits: DataFrame, cross_sell: DataFrame) -> DataFrame:
    """All offers of a campaign in one table, one row per offer, tagged by kind."""
    a = check.select(F.lit("check").alias("kind"), "customer_id",
                     F.col("group_name").alias("item"), F.lit(None).cast("string").alias("sku_id"),
                     F.col("required_check").cast(MONEY).cast("string").alias("target"), "depth")
    b = visits.select(F.lit("visits").alias("kind"), "customer_id",
                      F.col("group_name").alias("item"), F.lit(None).cast("string").alias("sku_id"),
                      F.col("required_txns").cast("string").alias("target"), "depth")
    c = cross_sell.select(F.lit("cross_sell").alias("kind"), "customer_id",
                          F.col("sku_name").alias("item"), "sku_id",
                          F.lit(None).cast("string").alias("target"), "depth")
    cols = ["kind", "customer_id", "item", "sku_id", "target", "depth"]
    return a.select(cols).unionByName(b.select(cols)).unionByName(c.select(cols))


def check_offer_outcomes(offered: DataFrame, receipts: DataFrame, history: DataFrame, first: dt.date,
                         last: dt.date) -> DataFrame:
    """What customers with an average-check offer did in [first, last].

    ``offered`` needs group_id, ``receipts`` are the usable receipts and
    ``history`` the purchase history.  The target is compared with the exact
    mean of the receipts' totals; without receipts it is not reached.
    """
    inside = F.col("txn_date").between(F.lit(first), F.lit(last))
    visits = receipts.where(inside).groupBy("customer_id").agg(
        F.count("*").alias("visits_after"), F.sum("total").alias("_spent"))
    bought = history.where(inside).select("customer_id", "group_id", F.lit(True).alias("bought_group")).distinct()
    n = F.coalesce("visits_after", F.lit(0))
    return (offered.join(visits, "customer_id", "left").join(bought, ["customer_id", "group_id"], "left").select(
        "customer_id", "group_id", "required_check", "depth", n.alias("visits_after"),
        (F.col("_spent") / n).cast("double").alias("avg_after"),
        F.coalesce(F.col("_spent") >= F.col("required_check") * n, F.lit(False)).alias("reached"),
        F.coalesce("bought_group", F.lit(False)).alias("bought_group")))
