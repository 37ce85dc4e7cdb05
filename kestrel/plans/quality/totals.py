"""Receipts whose total does not match their lines.

Sums are exact: a number is summed as its whole part and its fraction, each with
up to 28 digits, and rounded only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.rules import AMOUNT_PATTERN


def _parts(number: Column) -> tuple[Column, Column]:
    """The whole part and the fraction of a number given as text; null for other text."""
    text = F.when(number.rlike(AMOUNT_PATTERN), number)
    return (F.split_part(text, F.lit("."), F.lit(1)).try_cast("decimal(28,0)"),
            F.concat(F.lit("0."), F.split_part(text, F.lit("."), F.lit(2)), F.lit("0")).try_cast("decimal(28,28)"))


def _carried(whole: Column, fraction: Column) -> Column:
    """One value for equal sums."""
    return F.struct((whole + F.floor(fraction)).cast("decimal(38,0)").alias("whole"),
                    (fraction % 1).cast("decimal(29,28)").alias("fraction"))


def _rounded(whole: Column, fraction: Column) -> Column:
    return (whole.cast("decimal(38,6)") + F.round(fraction, 6)).cast("decimal(38,6)")


def receipt_total_audit(receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """(txn_id, reason, lines, total, lines_paid) for receipts that don't add up.

    The first reason that applies: no_lines; unreadable_line (an amount paid is
    no number); repeated_lines (the total is right if equal lines count once);
    amount.  Equal lines are counted first, so a line that was delivered very
    often moves once.
    """
    whole, fraction = _parts(F.col("paid"))
    distinct = receipt_lines.groupBy(*receipt_lines.columns).agg(F.count("*").alias("n")) \
                            .select("txn_id", "n", whole.alias("w"), fraction.alias("f"))
    times = F.col("n").cast("decimal(9,0)")
    sums = distinct.groupBy("txn_id").agg(
        F.sum("n").alias("lines"), F.bool_or(F.col("w").isNull()).alias("unreadable"),
        F.sum((F.col("w") * times).cast("decimal(38,0)")).alias("all_w"),
        F.sum((F.col("f") * times).cast("decimal(38,28)")).alias("all_f"),
        F.sum("w").alias("once_w"), F.sum("f").alias("once_f"))
    whole, fraction = _parts(F.col("total"))
    totals = receipts.select("txn_id", whole.alias("t_w"), fraction.alias("t_f")).where("t_w is not null").distinct()
    col = F.col
    total, every, once = (_carried(col(w), col(f)) for w, f in (("t_w", "t_f"), ("all_w", "all_f"), ("once_w", "once_f")))
    reason = (F.when(col("lines").isNull(), "no_lines").when(col("unreadable"), "unreadable_line")
               .when((total != every) & (total == once), "repeated_lines").when(total != every, "amount"))
    return totals.join(sums, "txn_id", "left").withColumn("reason", reason).where("reason is not null").select(
        "txn_id", "reason", F.coalesce("lines", F.lit(0)).alias("lines"), _rounded(col("t_w"), col("t_f")).alias("total"),
        _rounded(col("all_w"), col("all_f")).alias("lines_paid"))
