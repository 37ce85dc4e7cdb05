"""Which customers will shop again soon, learned from how earlier customers behaved.

Customers with about as many receipts over about as long a time return about as
often.  So the share of them who came back in earlier periods of equal length is
the estimate for the period ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize
from kestrel.plans.retail.base import as_of_date

#: A bucket's share counts as if this many average customers were in it too.
PRIOR_CUSTOMERS = 10


def _periods(receipts: DataFrame, as_of, horizon: int, past_periods: int) -> DataFrame:
    """(customer_id, ago, visits, days, returned) per customer and period start.

    ``ago`` 0 starts at the analysis date, 1 one horizon earlier, and so on;
    visits and days (since the first receipt) are those up to the start,
    ``returned`` tells of a receipt in the period.  All periods come from one
    aggregation, which sends one row per customer and task.
    """
    day, date = as_of_date(as_of), F.col("txn_date")
    starts = [F.date_sub(day, ago * horizon) for ago in range(past_periods + 1)]
    found = receipts.groupBy("customer_id").agg(F.min("txn_date").alias("first"), *[
        F.struct(F.lit(ago).alias("ago"), start.alias("start"), F.count_if(date <= start).alias("visits"),
                 F.bool_or((date > start) & (date <= F.date_add(start, horizon))).alias("returned")).alias(f"p{ago}")
        for ago, start in enumerate(starts)])
    return (found.select("customer_id", "first", F.inline(F.array(*[f"p{ago}" for ago in range(past_periods + 1)])))
                 .where("visits > 0")
                 .select("customer_id", "ago", "visits", F.datediff("start", "first").alias("days"), "returned"))


def _bucket() -> list[Column]:
    """Visits in steps of half a doubling, days in steps of a doubling: a few hundred buckets at most."""
    return [F.round(2 * F.log2("visits")).cast("int").alias("visit_step"),
            F.floor(F.log2(F.col("days") + 1)).cast("int").alias("day_step")]


def return_forecast(receipts: DataFrame, as_of, horizon: int = 90, past_periods: int = 4) -> DataFrame:
    """(customer_id, score, came_back) for the customers of usable ``receipts`` up to the analysis date.

    ``score`` estimates the probability of a receipt 1 to ``horizon`` days after
    that date, from the ``past_periods`` periods before it; later receipts serve
    only ``came_back``, whether there was one.  Without any earlier period to
    learn from, every score is 0.5.
    """
    periods = materialize(_periods(receipts, as_of, horizon, past_periods).select("*", *_bucket()), "return_periods")
    past = periods.where("ago > 0")
    average = past.agg(F.avg(F.col("returned").cast("int"))).first()[0]
    average = F.lit(0.5 if average is None else average)
    shares = past.groupBy("visit_step", "day_step").agg(
        ((F.count_if("returned") + PRIOR_CUSTOMERS * average) / (F.count(F.lit(1)) + PRIOR_CUSTOMERS)).alias("share"))
    return (periods.where("ago = 0").join(shares, ["visit_step", "day_step"], "left")
                   .select("customer_id", F.coalesce("share", average).alias("score"), F.col("returned").alias("came_back")))
