"""Purchase metrics per customer and product group.

The base is the purchase history: one row per (customer, receipt, group) with
the cost, gross and paid amount of the receipt's lines in that group.  From it
come the purchase periods and the group metrics used to choose offers:
affinity, churn, stability, margin and discount behaviour.

Every metric is an aggregate over history rows, so the plans group by
(customer, group) with partial aggregation.  The two order-dependent metrics
run their windows over per-day aggregates (stability) or a per-partition
top-n (margin over the latest purchases), which keeps a very active customer
from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import AMOUNT_TYPE
from kestrel.operators.distinct import approx_distinct_counts
from kestrel.plans.retail.base import (
    DEFAULT_AS_OF, as_of_date, counted_lines, group_names, usable_receipts,
)

KEY = ["customer_id", "group_id"]
HISTORY_COLUMNS = ["customer_id", "txn_id", "txn_date", "group_id", "cost", "gross", "paid"]


def history_detail(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                   receipt_lines: DataFrame, catalog: DataFrame,
                   shelf_prices: DataFrame) -> DataFrame:
    """Purchase history plus per-row discount facts.

    Extra columns: ``discounted`` (the receipt holds a counted line of the
    group with a discount > 0) and ``min_ratio`` (least discount / gross over
    such lines with gross > 0).  The lines are reduced to (receipt, group) in
    the same aggregation, after the join shuffled them on txn_id; the
    aggregation keys include txn_id, so it needs no further exchange.
    """
    return history_detail_from(usable_receipts(shoppers, cards, receipts), receipt_lines,
                               catalog, shelf_prices)


def history_detail_from(receipts_ok: DataFrame, receipt_lines: DataFrame, catalog: DataFrame,
                        shelf_prices: DataFrame) -> DataFrame:
    """``history_detail`` from already selected usable receipts."""
    lines = counted_lines(receipts_ok, receipt_lines, catalog, shelf_prices)
    positive = (F.col("discount") > 0)
    return lines.groupBy("customer_id", "txn_id", "txn_date", "group_id").agg(
        F.sum(F.col("purchase_price") * F.col("qty")).cast(AMOUNT_TYPE).alias("cost"),
        F.sum("gross").cast(AMOUNT_TYPE).alias("gross"),
        F.sum("paid").cast(AMOUNT_TYPE).alias("paid"),
        F.max(positive).alias("discounted"),
        F.min(F.when(positive & (F.col("gross") > 0),
                     F.col("discount") / F.col("gross"))).alias("min_ratio"))


def purchase_history(detail: DataFrame) -> DataFrame:
    return detail.select(*HISTORY_COLUMNS)


def _min_discount(min_ratio_col: str = "min_ratio"):
    return F.coalesce(F.round(F.min(min_ratio_col), 6),
                      F.lit(0)).cast(AMOUNT_TYPE).alias("min_discount")


def period_totals(detail: DataFrame) -> DataFrame:
    """What purchase periods are computed from; totals of separate receipts can be merged."""
    return detail.groupBy(*KEY).agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("purchases"),
        F.min("min_ratio").alias("min_ratio"))


def merged_totals(totals: DataFrame, *flags: str) -> DataFrame:
    """One row of totals per customer and group from several; a flag holds if it does in any of them."""
    return totals.groupBy(*KEY).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("purchases").alias("purchases"), F.min("min_ratio").alias("min_ratio"),
        *(F.bool_or(flag).alias(flag) for flag in flags))


def periods_from_totals(totals: DataFrame, *more: str) -> DataFrame:
    return totals.select(
        *KEY, *more, "first_date", "last_date", "purchases",
        ((F.datediff("last_date", "first_date") + 1) / F.col("purchases"))
        .cast("double").alias("frequency"),
        F.coalesce(F.round("min_ratio", 6), F.lit(0)).cast(AMOUNT_TYPE).alias("min_discount"))


def purchase_periods(detail: DataFrame) -> DataFrame:
    """First and last date, purchases, frequency (days per purchase) and least discount."""
    return periods_from_totals(period_totals(detail))


def group_affinity(detail: DataFrame, periods: DataFrame) -> DataFrame:
    """Purchases of the group / the customer's receipts within the group's active period.

    Instead of joining every group to every receipt of its customer, receipts
    are counted per (customer, day) and accumulated with a running sum; a
    period's receipt count is then cum(last) - cum(first) + count(first).
    The running window spans one row per active day of the customer.
    """
    daily = (detail.select("customer_id", "txn_id", "txn_date").distinct()
                   .groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("n_day")))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    cum = daily.withColumn("cum", F.sum("n_day").over(w))
    first = cum.select("customer_id", F.col("txn_date").alias("first_date"),
                       F.col("cum").alias("cum_first"), F.col("n_day").alias("n_first"))
    last = cum.select("customer_id", F.col("txn_date").alias("last_date"),
                      F.col("cum").alias("cum_last"))
    return (periods.join(first, ["customer_id", "first_date"])
                   .join(last, ["customer_id", "last_date"])
                   .select(*KEY, (F.col("purchases") / (F.col("cum_last") - F.col("cum_first")
                                                          + F.col("n_first")))
                           .cast("double").alias("affinity")))


def group_churn(periods: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usual purchase intervals elapsed since the last purchase of the group."""
    return periods.select(
        *KEY, (F.datediff(as_of_date(as_of), F.col("last_date")) / F.col("frequency"))
        .cast("double").alias("churn_rate"))


def group_stability(detail: DataFrame) -> DataFrame:
    """Mean of |gap - frequency| / frequency over the gaps between consecutive purchases.

    Purchases on one day give gaps of 0, each contributing exactly 1; only the
    gaps between distinct days need an ordered window, and that window runs
    over one row per purchase day rather than per purchase.
    """
    days = detail.groupBy(*KEY, "txn_date").agg(F.count(F.lit(1)).alias("n_day"))
    ordered = Window.partitionBy(*KEY).orderBy("txn_date")
    whole = Window.partitionBy(*KEY)
    # Both windows share the (customer, group) partitioning, and so does the
    # final aggregate: one shuffle in all.
    gaps = days.select(
        *KEY, "n_day",
        F.datediff("txn_date", F.lag("txn_date").over(ordered)).alias("gap"),
        F.sum("n_day").over(whole).alias("purchases"),
        ((F.datediff(F.max("txn_date").over(whole), F.min("txn_date").over(whole)) + 1)
         / F.sum("n_day").over(whole)).alias("frequency"))
    per_group = gaps.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.first("purchases").alias("purchases"),
        F.sum(F.abs(F.col("gap") - F.col("frequency")) / F.col("frequency")).alias("dev_sum"))
    return per_group.select(
        *KEY,
        F.when(F.col("purchases") > 1,
               (F.coalesce("dev_sum", F.lit(0.0)) + (F.col("purchases") - F.col("n_days")))
               / (F.col("purchases") - 1))
         .otherwise(0.0).cast("double").alias("stability"))


def group_margin_by_days(detail: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1000) -> DataFrame:
    """Sum of paid - cost over purchases dated in [as_of - days, as_of]; 0 if none."""
    d = as_of_date(as_of)
    in_window = F.col("txn_date").between(F.date_sub(d, days), d)
    return detail.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(in_window, F.col("paid") - F.col("cost"))),
                   F.lit(0)).cast(AMOUNT_TYPE).alias("margin"))


def group_margin_by_count(detail: DataFrame, n: int = 100) -> DataFrame:
    """Sum of paid - cost over the group's latest n purchases (all if fewer)."""
    w = Window.partitionBy(*KEY).orderBy(F.col("txn_date").desc(), F.col("txn_id").desc())
    latest = (detail.select(*KEY, "txn_date", "txn_id", "paid", "cost")
                    .withColumn("_rn", F.row_number().over(w))
                    .where(F.col("_rn") <= n))
    return latest.groupBy(*KEY).agg(
        F.sum(F.col("paid") - F.col("cost")).cast(AMOUNT_TYPE).alias("margin"))


def group_discounts(detail: DataFrame) -> DataFrame:
    """Share of the group's purchases with a discount, least discount, mean paid / gross."""
    agg = detail.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("discounted")).alias("discounted"),
        _min_discount(),
        F.avg(F.when(F.col("gross") != 0,
                     F.col("paid").cast("double") / F.col("gross").cast("double")))
        .alias("avg_paid_ratio"))
    return agg.select(*KEY, (F.col("discounted") / F.col("purchases")).cast("double")
                      .alias("discount_share"), "min_discount", "avg_paid_ratio")


def group_metrics(detail: DataFrame, as_of=DEFAULT_AS_OF, margin_mode: str = "days",
                  amount: int = 1000, periods: DataFrame | None = None) -> DataFrame:
    """All group metrics in one row per (customer, group).

    ``margin_mode`` 'days' takes the margin over the last ``amount`` days,
    'count' over the latest ``amount`` purchases.  An amount of 0 selects
    nothing and gives no rows.

    The period, churn, discount and margin-by-days metrics are all plain
    aggregates over the same rows, so they come from one aggregation; only
    stability, affinity and the margin over the latest purchases need their
    own (bounded) windows.  Every branch is keyed by (customer, group), so the
    final joins line up on the same partitioning.
    """
    if margin_mode not in ("days", "count"):
        raise ValueError("margin_mode must be 'days' or 'count'")
    d = as_of_date(as_of)
    positive_gross = F.col("gross") != 0
    aggs = [F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.count(F.lit(1)).alias("purchases"),
            _min_discount(),
            F.count_if(F.col("discounted")).alias("_discounted"),
            F.avg(F.when(positive_gross, F.col("paid").cast("double")
                         / F.col("gross").cast("double"))).alias("avg_paid_ratio")]
    if margin_mode == "days":
        in_window = F.col("txn_date").between(F.date_sub(d, amount), d)
        aggs.append(F.coalesce(F.sum(F.when(in_window, F.col("paid") - F.col("cost"))),
                               F.lit(0)).cast(AMOUNT_TYPE).alias("margin"))
    combined = detail.groupBy(*KEY).agg(*aggs).select(
        *KEY, "first_date", "last_date", "purchases",
        ((F.datediff("last_date", "first_date") + 1) / F.col("purchases"))
        .cast("double").alias("frequency"),
        "min_discount",
        (F.col("_discounted") / F.col("purchases")).cast("double").alias("discount_share"),
        "avg_paid_ratio", *(["margin"] if margin_mode == "days" else []))
    if periods is not None:
        combined = combined.drop("first_date", "last_date", "purchases", "frequency",
                                 "min_discount").join(
            periods.select(*KEY, "first_date", "last_date", "purchases", "frequency",
                           "min_discount"), KEY)
    combined = combined.withColumn(
        "churn_rate", (F.datediff(d, F.col("last_date")) / F.col("frequency")).cast("double"))
    out = (combined
           .join(group_affinity(detail, combined.select(*KEY, "first_date", "last_date",
                                                        "purchases")), KEY)
           .join(group_stability(detail), KEY))
    if margin_mode == "count":
        out = out.join(group_margin_by_count(detail, amount), KEY)
    out = out.select(*KEY, "affinity", "churn_rate", "stability", "margin", "discount_share",
                     "min_discount", "avg_paid_ratio")
    if amount == 0:
        out = out.where(F.lit(False))
    return out


def approx_group_buyers(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Approximate distinct buyers and receipts per group, for sizing campaigns.

    Counts come from mergeable sketches, so the
    shuffle carries one small sketch per group and task.
    """
    counts = approx_distinct_counts(detail, ["group_id"],
                                    {"buyers": "customer_id", "receipts": "txn_id"})
    return counts.join(group_names(catalog), "group_id", "left").select(
        "group_id", "group_name", "buyers", "receipts")


def store_group_margin(detail: DataFrame, receipts_ok: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = 1000) -> DataFrame:
    """Receipts, paid amount and margin per store and group over the last ``days`` days.

    Every store and group with a purchase on any date has a row, with zeros
    if none lies in the period.  A receipt has one row per group in the
    history, so counting rows counts receipts.
    """
    d = as_of_date(as_of)
    inside = F.col("txn_date").between(F.date_sub(d, days), d)
    total = lambda value: F.coalesce(F.sum(F.when(inside, value)), F.lit(0)).cast(AMOUNT_TYPE)
    return (detail.join(receipts_ok.select("txn_id", "store_id"), "txn_id").groupBy("store_id", "group_id")
                  .agg(F.count_if(inside).cast("long").alias("receipts"), total(F.col("paid")).alias("paid"),
                       total(F.col("paid") - F.col("cost")).alias("margin")))
