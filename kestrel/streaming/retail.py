"""Streaming retail job: per-customer receipt totals kept current from a receipt stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import AMOUNT_TYPE, to_amount
from kestrel.functions.times import parse_receipt_ts
from kestrel.plans.retail.base import card_owners

CUSTOMER_TOTALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("receipts", T.LongType()),
    T.StructField("spent", T.DecimalType(18, 6)), T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType())])


def customer_totals_updates(receipt_stream: DataFrame, shoppers: DataFrame,
                            cards: DataFrame) -> DataFrame:
    """Running receipts, spend and first/last purchase per customer.

    Usable receipts are typed on arrival; txn_ids are de-duplicated in the
    streaming state (also across restarts) before the stream-static join with
    the card owners.
    """
    typed = (receipt_stream
             .where(F.col("txn_id").isNotNull())
             .select("txn_id", "card_id", to_amount(F.col("total")).alias("total"),
                     parse_receipt_ts(F.col("ts")).alias("ts"))
             .where(F.col("total").isNotNull() & F.col("ts").isNotNull())
             .dropDuplicates(["txn_id"]))
    return (typed.join(card_owners(shoppers, cards), "card_id")
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).cast("long").alias("receipts"),
                F.sum("total").cast(AMOUNT_TYPE).alias("spent"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
