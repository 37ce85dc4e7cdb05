"""SKUs that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: SKUs of a basket that meet in one row; greater baskets are cut into parts that meet pairwise.
PART = 100


def bought_together(receipt_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """(sku_a, sku_b, baskets, lift) for every pair of SKUs that share a basket.

    A basket is the distinct catalog SKUs of a receipt.  ``lift`` is how many
    times more often the two are bought together than if buyers chose them
    independently.  A basket with k SKUs has k (k - 1) / 2 pairs, all of which
    count.  The SKUs of a large one are dealt into parts, and every two parts
    make a row of their own, so that its pairs are spread over many tasks.
    Pairs are counted before they are moved.
    """
    baskets = receipt_lines.select("txn_id", "sku_id").where("txn_id is not null") \
                           .join(catalog.select("sku_id"), "sku_id", "left_semi").distinct()
    sized = baskets.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy("txn_id")) / PART).cast("int"))
    dealt = sized.withColumn("part", F.pmod(F.hash("sku_id"), "parts")) \
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = dealt.groupBy("txn_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")) \
               .agg(F.collect_list(F.struct("sku_id", "part")).alias("skus"))
    pairs = met.select(F.explode(F.flatten(F.transform("skus", lambda a: F.transform(
        F.filter("skus", lambda b: (a["sku_id"] < b["sku_id"])
                 & ((F.col("low") == F.col("high")) | (a["part"] != b["part"]))),
        lambda b: F.struct(a["sku_id"].alias("sku_a"), b["sku_id"].alias("sku_b")))))).alias("pair"))
    counted = pairs.groupBy("pair.sku_a", "pair.sku_b").agg(F.count("*").alias("baskets"))
    of_sku = baskets.groupBy("sku_id").agg(F.count("*").cast("double").alias("n"))
    total = baskets.agg(F.countDistinct("txn_id").cast("double").alias("total"))
    return (counted.join(of_sku.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
                   .join(of_sku.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("n_b")), "sku_b")
                   .join(F.broadcast(total))  # one row
                   .select("sku_a", "sku_b", "baskets",
                           (F.col("baskets") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift")))
