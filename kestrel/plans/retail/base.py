"""The usable slices of the raw retail exports.

Receipts, lines and prices arrive as text.  A receipt is *usable* when its
total is an unsigned decimal, its time is a real ``dd.MM.yyyy HH:mm:ss`` time,
and its card belongs to a known customer.  Every retail metric starts from
these helpers, so they are the single place where text becomes typed values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import AMOUNT_TYPE, to_amount
from kestrel.functions.times import parse_receipt_ts
from kestrel.operators.shares import dealt, shares_of

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)


def as_of_lit(as_of: dt.datetime | str) -> Column:
    """The analysis time as a timestamp-without-zone literal."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: dt.datetime | str) -> Column:
    return F.to_date(as_of_lit(as_of))


def card_owners(shoppers: DataFrame, cards: DataFrame) -> DataFrame:
    """(card_id, customer_id) for cards whose owner is a known customer.

    Cards are resolved once, on the cards table, so receipts need a single
    join to reach their customer.  Repeated card rows are copies.
    """
    known = shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (cards.where(F.col("card_id").isNotNull() & F.col("customer_id").isNotNull())
                 .select("card_id", "customer_id")
                 .distinct()
                 .join(known, "customer_id", "left_semi"))


def usable_receipts(shoppers: DataFrame, cards: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per usable receipt: txn_id, card_id, customer_id, total, ts, txn_date, store_id.

    ``total`` is decimal(18,6) and ``ts`` a timestamp without zone.  Repeated
    txn_id rows are copies and count once.
    """
    # typing yields null for text that breaks its rule, so one null test per
    # column both validates and types (each pattern is evaluated once per row)
    typed = (dealt(receipts, shares_of(receipts), "txn_id")
             .where(F.col("txn_id").isNotNull())
             .select("txn_id", "card_id", "store_id",
                     to_amount(F.col("total")).alias("total"),
                     parse_receipt_ts(F.col("ts")).alias("ts"))
             .where(F.col("total").isNotNull() & F.col("ts").isNotNull())
             # repeated txn_id rows are exact copies, so a row-level distinct
             # counts each once; few repeat, so they are dealt by txn_id first
             .distinct())
    return (typed.join(card_owners(shoppers, cards), "card_id")
                 .select("txn_id", "card_id", "customer_id", "total", "ts",
                         F.to_date("ts").alias("txn_date"), "store_id"))


def valid_prices(shelf_prices: DataFrame) -> DataFrame:
    """One price per (store_id, sku_id): the least purchase price, then least retail.

    Rows with a price that is not an unsigned decimal are ignored.
    """
    priced = (shelf_prices
              .select("store_id", "sku_id",
                      to_amount(F.col("purchase_price")).alias("purchase_price"),
                      to_amount(F.col("retail_price")).alias("retail_price"))
              .where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
                     & F.col("purchase_price").isNotNull() & F.col("retail_price").isNotNull()))
    best = priced.groupBy("store_id", "sku_id").agg(
        F.min(F.struct("purchase_price", "retail_price")).alias("p"))
    return best.select("store_id", "sku_id", "p.purchase_price", "p.retail_price")


def sku_groups(catalog: DataFrame) -> DataFrame:
    """(sku_id, group_id) for catalog SKUs that belong to a group."""
    return catalog.where(F.col("group_id").isNotNull()).select("sku_id", "group_id")


def group_names(catalog: DataFrame) -> DataFrame:
    """(group_id, group_name): the least non-null name given to each group."""
    return (catalog.where(F.col("group_id").isNotNull())
                   .groupBy("group_id").agg(F.min("group_name").alias("group_name")))


def counted_lines(receipts_usable: DataFrame, receipt_lines: DataFrame,
                  catalog: DataFrame, shelf_prices: DataFrame) -> DataFrame:
    """Receipt lines that count toward purchase metrics, typed and priced.

    A line counts when qty, gross and paid are amounts, its receipt is usable,
    its SKU is in a catalog group, and its store has a valid price for it.
    Repeated line rows each count.  Columns: customer_id, txn_id, txn_date,
    store_id, sku_id, group_id, qty, gross, paid, discount (null when not an
    amount), purchase_price, retail_price.
    """
    lines = (receipt_lines
             .select("txn_id", "sku_id",
                     to_amount(F.col("qty")).alias("qty"),
                     to_amount(F.col("gross")).alias("gross"),
                     to_amount(F.col("paid")).alias("paid"),
                     to_amount(F.col("discount")).alias("discount"))
             .where(F.col("qty").isNotNull() & F.col("gross").isNotNull()
                    & F.col("paid").isNotNull()))
    receipts = receipts_usable.select("txn_id", "customer_id", "txn_date", "store_id")
    shares = shares_of(receipt_lines)
    # catalog and shelf prices are fixed-size reference tables; the planner
    # broadcasts them from their measured size, the receipt join shuffles on txn_id.
    return (dealt(lines, shares, "txn_id").join(dealt(receipts, shares, "txn_id"), "txn_id")
                 .join(sku_groups(catalog), "sku_id")
                 .join(valid_prices(shelf_prices), ["store_id", "sku_id"]))


def amount(col: str) -> Column:
    return F.col(col).cast(AMOUNT_TYPE)
