"""Retail jobs bound to a table folder.

Keyword arguments replace a job's default parameters, such as the analysis
date; offers take those of the plan of the same name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize
from kestrel.plans.retail import base, baskets, customers, forecast, groups, households, increments, offers
from kestrel.session import new_work_dir
from kestrel.sources.tables import load_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def customer_metrics(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_metrics(*_tables(spark, tables_dir, "shoppers", "cards", "receipts"), as_of)


def customer_profile(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_profile(*_tables(spark, tables_dir, "shoppers", "cards", "receipts"), as_of)


def primary_store_recent(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                         recent_n: int = 3) -> DataFrame:
    return customers.primary_store_recent(
        *_tables(spark, tables_dir, "shoppers", "cards", "receipts"), as_of, recent_n)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_summary(customer_profile(spark, tables_dir))


def customer_churn_trend(spark: SparkSession, tables_dir: str, first_month: str = "2021-01-01",
                         last_month: str = "2023-12-01") -> DataFrame:
    receipts_ok = base.usable_receipts(*_tables(spark, tables_dir, "shoppers", "cards", "receipts"))
    return customers.customer_churn_trend(receipts_ok, first_month, last_month)


RETAIL_ALL = ("shoppers", "cards", "receipts", "receipt_lines", "catalog", "shelf_prices")


def _detail(spark: SparkSession, tables_dir: str, shared: bool = False) -> DataFrame:
    """The purchase history with discount facts; ``shared`` writes it once for
    jobs that read it from several branches."""
    detail = groups.history_detail(*_tables(spark, tables_dir, *RETAIL_ALL))
    return materialize(detail, "purchase_detail") if shared else detail


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.purchase_history(_detail(spark, tables_dir))


def purchase_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.purchase_periods(_detail(spark, tables_dir))


def group_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = _detail(spark, tables_dir, shared=True)
    return groups.group_affinity(detail, groups.purchase_periods(detail))


def group_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_churn(groups.purchase_periods(_detail(spark, tables_dir)))


def group_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_stability(_detail(spark, tables_dir))


def store_group_margin(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                       days: int = 1000) -> DataFrame:
    shoppers, cards, receipts, *rest = _tables(spark, tables_dir, *RETAIL_ALL)
    receipts_ok = materialize(base.usable_receipts(shoppers, cards, receipts), "usable_receipts")
    return groups.store_group_margin(groups.history_detail_from(receipts_ok, *rest), receipts_ok, as_of, days)


def group_margin_by_days(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                         days: int = 1000) -> DataFrame:
    return groups.group_margin_by_days(_detail(spark, tables_dir), as_of, days)


def group_margin_by_count(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return groups.group_margin_by_count(_detail(spark, tables_dir), n)


def group_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_discounts(_detail(spark, tables_dir))


def group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_metrics(_detail(spark, tables_dir, shared=True), margin_mode="days",
                                amount=1000)


def group_metrics_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_metrics(_detail(spark, tables_dir, shared=True), margin_mode="count",
                                amount=100)


def approx_group_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.approx_group_buyers(_detail(spark, tables_dir),
                                      load_table(spark, tables_dir, "catalog"))


def _offer_inputs(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF):
    """Shared inputs of the offers; group metrics are those of the day ``as_of``."""
    shoppers, cards, receipts, receipt_lines, catalog, shelf_prices = _tables(
        spark, tables_dir, *RETAIL_ALL)
    usable = materialize(base.usable_receipts(shoppers, cards, receipts), "usable_receipts")
    detail = materialize(groups.history_detail_from(usable, receipt_lines, catalog, shelf_prices),
                         "purchase_detail")
    metrics = groups.group_metrics(detail, as_of, margin_mode="days", amount=1000)
    return locals()


CHECK_RULES = dict(factor=1.2, max_churn=25, max_discount_share=0.16, margin_pct=0.6)
CHECK_PERIOD = dict(first=dt.date(2018, 1, 8), last=dt.date(2022, 9, 9), **CHECK_RULES)
VISITS = dict(start=dt.datetime(2021, 2, 15), end=dt.datetime(2022, 6, 1), added=1, max_churn=0.5,
              max_discount_share=0.35, margin_pct=30)
CROSS_SELL = dict(n_groups=100, max_churn=0.5, max_stability=1, margin_pct=500, max_sku_share=1)


def _check_period(i, **parameters) -> DataFrame:
    return offers.offers_average_check_period(i["usable"], i["metrics"], i["catalog"],
                                              **CHECK_PERIOD | parameters)


def _visits(i, **parameters) -> DataFrame:
    parts = customers.customer_metric_parts(
        i["usable"].where(F.col("txn_date") <= base.as_of_date(i["as_of"])))
    return offers.offers_visits(
        parts, i["metrics"], groups.purchase_history(i["detail"]), i["catalog"],
        **VISITS | parameters)


def _cross_sell(i, **parameters) -> DataFrame:
    # the offer needs only each customer's primary store, not the segments
    profile = customers.primary_store_by_share(
        i["usable"].where(F.col("txn_date") <= base.as_of_date(i["as_of"]))
    ).withColumnRenamed("store_id", "primary_store")
    lines = base.counted_lines(i["usable"], i["receipt_lines"], i["catalog"], i["shelf_prices"])
    return offers.offers_cross_sell(
        profile, i["metrics"], lines, i["catalog"], i["shelf_prices"], **CROSS_SELL | parameters)


def offers_average_check_period(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                                **parameters) -> DataFrame:
    return _check_period(_offer_inputs(spark, tables_dir, as_of), **parameters)


def offers_average_check_last_n(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                                **parameters) -> DataFrame:
    i = _offer_inputs(spark, tables_dir, as_of)
    return offers.offers_average_check_last_n(i["usable"], i["metrics"], i["catalog"],
                                              **dict(n=3, per="card", **CHECK_RULES) | parameters)


def offers_average_check_last_n_by_customer(spark: SparkSession, tables_dir: str,
                                            **parameters) -> DataFrame:
    return offers_average_check_last_n(spark, tables_dir, **dict(per="customer") | parameters)


def offers_visits(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                  **parameters) -> DataFrame:
    return _visits(_offer_inputs(spark, tables_dir, as_of), **parameters)


def offers_cross_sell(spark: SparkSession, tables_dir: str, as_of=base.DEFAULT_AS_OF,
                      **parameters) -> DataFrame:
    return _cross_sell(_offer_inputs(spark, tables_dir, as_of), **parameters)


def offer_campaign_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three offers of a campaign from one shared set of inputs."""
    i = _offer_inputs(spark, tables_dir)
    i["metrics"] = materialize(i["metrics"], "group_metrics")
    return offers.offer_campaign(_check_period(i), _visits(i), _cross_sell(i))


def offer_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the campaign, store it partitioned by kind in a fresh folder under
    the checkpoint root, and return the stored table."""
    path = new_work_dir(spark, "offer_campaign") + "/campaign"
    offer_campaign_frame(spark, tables_dir).write.partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select(
        "kind", "customer_id", "item", "sku_id", "target", "depth")


def approx_check_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_check_segments(
        *_tables(spark, tables_dir, "shoppers", "cards", "receipts"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(*_tables(spark, tables_dir, "receipt_lines", "catalog"))


def purchase_marts_increment(spark: SparkSession, tables_dir: str, out: str | None = None,
                             since: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Take the receipts from ``since`` on into marts that hold the earlier ones; returns what changed."""
    detail, root = _detail(spark, tables_dir, shared=True), out or new_work_dir(spark, "purchase_marts")
    increments.apply_batch(spark, root, f"before {since}", detail.where(F.col("txn_date") < F.lit(since)))
    return increments.apply_batch(spark, root, f"from {since}", detail.where(F.col("txn_date") >= F.lit(since)))


def campaign_backtest(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2023, 6, 30),
                      first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 6, 30),
                      follow_up: tuple[dt.date, dt.date] = (dt.date(2023, 7, 1), dt.date(2023, 12, 31)),
                      **rules) -> DataFrame:
    """Average-check offers as they would have been made on ``as_of``, and what their customers did afterwards.

    Later receipts are removed before anything about the offers is computed.
    """
    shoppers, cards, receipts, *rest = _tables(spark, tables_dir, *RETAIL_ALL)
    usable = materialize(base.usable_receipts(shoppers, cards, receipts), "usable_receipts")
    detail = materialize(groups.history_detail_from(usable, *rest), "purchase_detail")
    known = F.col("txn_date") <= base.as_of_date(as_of)
    metrics = groups.group_metrics(detail.where(known), as_of, margin_mode="days", amount=1000)
    offered = offers.offers_average_check_period(usable.where(known), metrics, rest[1], with_group_id=True,
                                                 **CHECK_PERIOD | dict(first=first, last=last) | rules)
    return offers.check_offer_outcomes(offered, usable, groups.purchase_history(detail), *follow_up)


def contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.contact_groups(load_table(spark, tables_dir, "shoppers"))


def customer_return_forecast(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2023, 9, 30),
                             horizon: int = 90) -> DataFrame:
    return forecast.return_forecast(
        base.usable_receipts(*_tables(spark, tables_dir, "shoppers", "cards", "receipts")), as_of, horizon)
