"""Per-customer metrics, segments and primary store.

Customers are segmented three ways: by average check (High / Medium / Low,
the top 10% and next 25% by rank), by purchase frequency (Often / Occasionally
/ Rarely, the same cuts over the shortest intervals) and by churn (days
inactive over the usual interval).  The three segments combine into a code
from 1 to 27 used by marketing to pick offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize
from kestrel.operators.ranking import global_row_number
from kestrel.plans.retail.base import DEFAULT_AS_OF, as_of_date, as_of_lit, usable_receipts

SECONDS_PER_DAY = 86400
# Rank cuts, in percent of the customer count: the first label up to 10%,
# the second up to 35%, the third for the rest.
FIRST_CUT_PCT = 10
SECOND_CUT_PCT = 35
CHECK_LABELS = ("High", "Medium", "Low")
FREQUENCY_LABELS = ("Often", "Occasionally", "Rarely")
# Segment code parts: check Low 1 / Medium 10 / High 19, frequency Rarely 0 /
# Occasionally 3 / Often 6, churn Low 0 / Medium 1 / High 2.
CHECK_CODE = {"Low": 1, "Medium": 10, "High": 19}
FREQUENCY_CODE = {"Rarely": 0, "Occasionally": 3, "Often": 6}
CHURN_CODE = {"Low": 0, "Medium": 1, "High": 2}


def receipts_until(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usable receipts dated on or before the analysis date."""
    return usable_receipts(shoppers, cards, receipts).where(F.col("txn_date") <= as_of_date(as_of))


def _hundredths_half_up(num: Column, den: int) -> Column:
    """num / den in hundredths, rounded half away from zero (a long)."""
    n = num.cast("long")
    return F.signum(n).cast("long") * F.floor((F.abs(n) * 200 + den) / (2 * den)).cast("long")


def customer_metric_parts(receipts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Aggregates behind the customer metrics, kept exact.

    Columns: customer_id, avg_check, n (receipts), span_days (last - first
    date), idle_hundredths (days inactive x 100, rounded half up).  The
    aggregation is partial before the shuffle, so a customer with a huge
    share of receipts still reduces to one row per map task.
    """
    agg = receipts.groupBy("customer_id").agg(
        F.avg("total").alias("avg_check"),
        F.count(F.lit(1)).alias("n"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.max("ts").alias("last_ts"))
    idle_seconds = F.timestamp_diff("SECOND", F.col("last_ts"), as_of_lit(as_of))
    return agg.select(
        "customer_id",
        F.col("avg_check").cast("double").alias("avg_check"),
        "n",
        F.datediff("last_date", "first_date").alias("span_days"),
        _hundredths_half_up(idle_seconds, SECONDS_PER_DAY).alias("idle_hundredths"))


def customer_metrics(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average check, purchase frequency (days per receipt) and days inactive per customer."""
    parts = customer_metric_parts(receipts_until(shoppers, cards, receipts, as_of), as_of)
    return parts.select(
        "customer_id", "avg_check",
        (F.col("span_days") / F.col("n")).cast("double").alias("frequency"),
        (F.col("idle_hundredths") / 100).cast("double").alias("inactive_days"))


def rank_segment(rank: Column, total: Column, labels: tuple[str, str, str]) -> Column:
    """Label a 1-based rank by the 10% / 35% cuts, compared exactly as integers."""
    return (F.when(rank * 100 <= total * FIRST_CUT_PCT, labels[0])
             .when(rank * 100 <= total * SECOND_CUT_PCT, labels[1])
             .otherwise(labels[2]))


def churn_segment(idle_hundredths: Column, n: Column, span_days: Column) -> Column:
    """Low for a churn rate in [0, 2], Medium in (2, 5], High otherwise.

    The rate is inactive days / frequency = idle_hundredths * n / (100 * span),
    compared on integers so that a rate of exactly 2 or 5 is classified
    exactly; a zero span (no rate) and negative rates are High.
    """
    scaled = idle_hundredths * n
    return (F.when((span_days > 0) & (idle_hundredths >= 0) & (scaled <= span_days * 200), "Low")
             .when((span_days > 0) & (scaled > span_days * 200) & (scaled <= span_days * 500),
                   "Medium")
             .otherwise("High"))


def customer_churn_trend(receipts_ok: DataFrame, first_month: str = "2021-01-01",
                         last_month: str = "2023-12-01") -> DataFrame:
    """(month, from_segment, to_segment, customers): moves between churn segments.

    Segments are taken at the last second of each month; a customer comes from
    'New' in the first month with a segment.  Receipts are first reduced to
    one row per customer and month; running totals over those rows give the
    state at the end of each month, which holds until the next active month.
    """
    months = receipts_ok.groupBy("customer_id", F.greatest(
        F.trunc("txn_date", "month"), F.lit(first_month).cast("date")).alias("active")).agg(
        F.count(F.lit(1)).alias("n"), F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"), F.max("ts").alias("last_ts"))
    own = Window.partitionBy("customer_id").orderBy("active")
    until = F.coalesce(F.add_months(F.lead("active").over(own), -1), F.lit(last_month).cast("date"))
    state = (months.where(F.col("active") <= F.lit(last_month).cast("date")).select(
        "customer_id", "active", F.sum("n").over(own).alias("n"),
        F.datediff(F.max("last_date").over(own), F.min("first_date").over(own)).alias("span_days"),
        F.max("last_ts").over(own).alias("last_ts"), until.alias("until"))
        .withColumn("month", F.explode(F.expr("sequence(active, until, interval 1 month)"))))
    as_of = F.add_months("month", 1).cast("timestamp_ntz") - F.expr("interval 1 second")
    idle = _hundredths_half_up(F.timestamp_diff("SECOND", F.col("last_ts"), as_of), SECONDS_PER_DAY)
    moves = state.withColumn("to_segment", churn_segment(idle, F.col("n"), F.col("span_days"))).withColumn(
        "from_segment", F.coalesce(F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("month")),
                                   F.lit("New")))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def _code(col: Column, mapping: dict[str, int]) -> Column:
    expr = None
    for label, value in mapping.items():
        expr = F.when(col == label, value) if expr is None else expr.when(col == label, value)
    return expr


def segment_code(check_seg: Column, freq_seg: Column, churn_seg: Column) -> Column:
    return (_code(check_seg, CHECK_CODE) + _code(freq_seg, FREQUENCY_CODE)
            + _code(churn_seg, CHURN_CODE)).cast("int")


def primary_store_by_share(receipts: DataFrame) -> DataFrame:
    """(customer_id, store_id): the store with most receipts, ties to the latest visit
    and then the larger store id.  The window runs over per-store aggregates,
    so its size is bounded by the number of stores, not receipts."""
    per_store = (receipts.where(F.col("store_id").isNotNull())
                 .groupBy("customer_id", "store_id")
                 .agg(F.count(F.lit(1)).alias("visits"), F.max("ts").alias("last_ts")))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("visits").desc(), F.col("last_ts").desc(), F.col("store_id").desc())
    return (per_store.withColumn("_rn", F.row_number().over(w))
                     .where(F.col("_rn") == 1).select("customer_id", "store_id"))


def primary_store_recent(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                         as_of=DEFAULT_AS_OF, recent_n: int = 3) -> DataFrame:
    """Primary store where the latest ``recent_n`` visits at one store decide first.

    Returns customer_id, store_id and rule ('recent' or 'share').  The latest
    visits come from a ``row_number() <= n`` filter, which Spark evaluates as
    a per-partition top-n before the shuffle, so a very active customer moves
    only n rows.
    """
    r = receipts_until(shoppers, cards, receipts, as_of).where(F.col("store_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(F.col("ts").desc(), F.col("txn_id").desc())
    latest = (r.select("customer_id", "store_id", "ts", "txn_id")
               .withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") <= recent_n)
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min("store_id").alias("_lo"), F.max("store_id").alias("_hi"))
               .where((F.col("_n") >= recent_n) & (F.col("_lo") == F.col("_hi")))
               .select("customer_id", F.col("_lo").alias("recent_store")))
    share = primary_store_by_share(r)
    return (share.join(latest, "customer_id", "left")
                 .select("customer_id",
                         F.coalesce("recent_store", "store_id").alias("store_id"),
                         F.when(F.col("recent_store").isNotNull(), "recent")
                          .otherwise("share").alias("rule")))


def customer_profile(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with metrics, the three segments, the code and primary store.

    The usable receipts feed both the metrics and the primary store, so they
    are written once and read by both.
    """
    usable = materialize(receipts_until(shoppers, cards, receipts, as_of), "usable_receipts")
    return profile_from_receipts(usable, as_of)


def profile_from_receipts(usable: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The customer profile from usable receipts already cut at the analysis date."""
    parts = customer_metric_parts(usable, as_of).withColumn(
        "frequency", (F.col("span_days") / F.col("n")).cast("double"))
    by_check = global_row_number(
        parts, [F.col("avg_check").desc(), F.col("customer_id").asc()], "check_rank",
        total_col="n_customers")
    by_both = global_row_number(
        by_check, [F.col("frequency").asc(), F.col("customer_id").asc()], "frequency_rank")
    seg = by_both.select(
        "customer_id", "avg_check",
        rank_segment(F.col("check_rank"), F.col("n_customers"), CHECK_LABELS).alias("check_segment"),
        "frequency",
        rank_segment(F.col("frequency_rank"), F.col("n_customers"),
                     FREQUENCY_LABELS).alias("frequency_segment"),
        (F.col("idle_hundredths") / 100).cast("double").alias("inactive_days"),
        F.when(F.col("span_days") > 0,
               (F.col("idle_hundredths") / 100).cast("double") / F.col("frequency"))
         .alias("churn_rate"),
        churn_segment(F.col("idle_hundredths"), F.col("n"), F.col("span_days"))
        .alias("churn_segment"))
    seg = seg.withColumn("segment", segment_code(
        F.col("check_segment"), F.col("frequency_segment"), F.col("churn_segment")))
    store = primary_store_by_share(usable).withColumnRenamed("store_id", "primary_store")
    return seg.join(store, "customer_id", "left").select(
        "customer_id", "avg_check", "check_segment", "frequency", "frequency_segment",
        "inactive_days", "churn_rate", "churn_segment", "segment", "primary_store")


def segment_summary(profile: DataFrame) -> DataFrame:
    """Customer count, mean average check and mean churn rate per segment code."""
    return profile.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("avg_check").alias("avg_check"),
        F.avg("churn_rate").alias("mean_churn_rate"))


def approx_rank_segment(df: DataFrame, value: str, descending: bool,
                        labels: tuple[str, str, str], out_col: str,
                        accuracy: int = 10000) -> DataFrame:
    """Rank segments from approximate cut values, exact near ties.

    ``percentile_approx`` (a mergeable sketch, one aggregate pass) gives the
    values at the 10% and 35% ranks with a rank error of at most
    N / accuracy.  Rows strictly on one side of a cut value take their label
    directly.  Rows whose value equals a cut value may straddle the cut, so
    they get an exact rank: the exact count of rows ordered before the value
    plus their position among equal values by customer_id, from the
    distributed rank over those rows only.  The quantiles and counts are a
    handful of scalars collected as plan metadata.
    """
    spark = df.sparkSession
    probs = [1 - FIRST_CUT_PCT / 100, 1 - SECOND_CUT_PCT / 100] if descending else \
        [FIRST_CUT_PCT / 100, SECOND_CUT_PCT / 100]
    row = df.agg(F.percentile_approx(value, probs, accuracy).alias("q"),
                 F.count(F.lit(1)).alias("n")).first()
    n = int(row["n"])
    if n == 0:
        return df.withColumn(out_col, F.lit(None).cast("string"))
    v1, v2 = row["q"]
    col = F.col(value)

    def better(v):
        return col > F.lit(v) if descending else col < F.lit(v)

    counts = df.agg(F.count_if(better(v1)).alias("b1"), F.count_if(better(v2)).alias("b2")).first()
    ties = df.where((col == F.lit(v1)) | (col == F.lit(v2)))
    order = [col.desc() if descending else col.asc(), F.col("customer_id").asc()]
    ranked = global_row_number(ties.select("customer_id", value), order, "_pos")
    # position among equal values, then the exact rank
    first_v = v1 if v1 == v2 or (v1 > v2) == descending else v2
    first_size = ties.where(col == F.lit(first_v)).count() if v1 != v2 else 0
    exact = ranked.select(
        "customer_id",
        F.when(col == F.lit(first_v), F.col("_pos") + F.lit(counts["b1"] if first_v == v1
                                                           else counts["b2"]))
         .otherwise(F.col("_pos") - first_size
                    + F.lit(counts["b2"] if first_v == v1 else counts["b1"]))
         .alias("_exact_rank"))
    by_value = (F.when(better(v1), labels[0])
                 .when(better(v2), labels[1])
                 .otherwise(labels[2]))
    return (df.join(exact, "customer_id", "left")
              .withColumn(out_col, F.when(F.col("_exact_rank").isNotNull(),
                                          rank_segment(F.col("_exact_rank"), F.lit(n), labels))
                                    .otherwise(by_value))
              .drop("_exact_rank"))


def approx_check_segments(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average-check and frequency segments from approximate rank boundaries."""
    parts = customer_metric_parts(receipts_until(shoppers, cards, receipts, as_of), as_of) \
        .withColumn("frequency", (F.col("span_days") / F.col("n")).cast("double")) \
        .select("customer_id", "avg_check", "frequency")
    parts = materialize(parts, "customer_parts")
    seg = approx_rank_segment(parts, "avg_check", True, CHECK_LABELS, "check_segment")
    seg = approx_rank_segment(seg, "frequency", False, FREQUENCY_LABELS, "frequency_segment")
    return seg.select("customer_id", "avg_check", "check_segment", "frequency",
                      "frequency_segment")
