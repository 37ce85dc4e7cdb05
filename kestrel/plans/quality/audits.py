"""Key and reference audits across both domains.

Keys and references are declared, not enforced, in the raw exports.  These
audits report repeated or null keys and references to missing parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kestrel.operators.shares import dealt, shares_of

# Declared keys: table -> key column.
DECLARED_KEYS = {
    "shoppers": "customer_id", "cards": "card_id", "receipts": "txn_id", "catalog": "sku_id",
    "tasks": "task", "peers": "peer", "checks": "check_id", "reviews": "id", "xp": "id",
    "attendance": "id",
}

# Declared references: (child table, child column, parent table, parent column).
RELATIONS = [
    ("cards", "customer_id", "shoppers", "customer_id"),
    ("receipts", "card_id", "cards", "card_id"),
    ("receipt_lines", "txn_id", "receipts", "txn_id"),
    ("receipt_lines", "sku_id", "catalog", "sku_id"),
    ("shelf_prices", "sku_id", "catalog", "sku_id"),
    ("tasks", "parent_task", "tasks", "task"),
    ("checks", "peer", "peers", "peer"),
    ("checks", "task", "tasks", "task"),
    ("reviews", "check_id", "checks", "check_id"),
    ("reviews", "reviewer", "peers", "peer"),
    ("xp", "check_id", "checks", "check_id"),
    ("attendance", "peer", "peers", "peer"),
    ("peers", "friends", "peers", "peer"),
]


def _keyed_rows(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, row) with a hash of the whole row."""
    return df.select(F.lit(table).alias("table_name"),
                     F.col(key).cast("string").alias("key_value"),
                     F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).alias("row"))


def _duplicates(rows: DataFrame) -> DataFrame:
    """Repeated and null keys from (table_name, key_value, row) rows.

    ``differing`` compares the least and greatest row hash of the key, so the
    check is two partial aggregates rather than a collection of the rows.
    """
    grouped = rows.groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("_lo"), F.max("row").alias("_hi"))
    return (grouped.where((F.col("n") >= 2) | F.col("key_value").isNull())
                   .select("table_name", "key_value", "n",
                           (F.col("_lo") != F.col("_hi")).alias("differing")))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, n, differing) for repeated keys and for null keys."""
    return _duplicates(_keyed_rows(df, table, key))


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared keys in one aggregation: the tables' rows are tagged and
    unioned first, so the audit is a single shuffle whatever the table count."""
    rows = reduce(DataFrame.unionByName,
                  [_keyed_rows(tables[t], t, k) for t, k in DECLARED_KEYS.items()])
    return _duplicates(rows)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child values (list elements for an array column) with no parent row."""
    if isinstance(child.schema[child_col].dataType, ArrayType):
        values = child.select(F.explode(child_col).alias("_v"))
    else:
        values = child.select(F.col(child_col).alias("_v"))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.where(F.col("_v").isNotNull()).join(keys, "_v", "left_anti")


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(child, parent, orphans) for each declared relation, zeros included.

    Child values of every relation and the distinct keys of every parent are
    tagged and unioned, so all relations are checked by one anti-join on
    (parent, value) and one aggregation.  Values are compared as text, which
    is exact for the string and integer keys involved.
    """
    spark = next(iter(tables.values())).sparkSession
    shares = sum(shares_of(tables[t]) for t in {t for relation in RELATIONS for t in relation[::2]})
    children = []
    for ct, cc, pt, pc in RELATIONS:
        child = tables[ct]
        if isinstance(child.schema[cc].dataType, ArrayType):
            child = child.select(F.explode(cc).alias(cc))
        children.append(child.select(F.lit(f"{ct}.{cc}").alias("child"),
                                     F.lit(f"{pt}.{pc}").alias("parent"),
                                     F.col(cc).cast("string").alias("_v")))
    parents = dealt(reduce(DataFrame.unionByName, [
        tables[pt].select(F.lit(f"{pt}.{pc}").alias("parent"), F.col(pc).cast("string").alias("_v"))
        for pt, pc in sorted({(pt, pc) for _, _, pt, pc in RELATIONS})]),
        shares, "parent", "_v").distinct()
    # a value that very many rows share moves once
    values = (reduce(DataFrame.unionByName, children).where(F.col("_v").isNotNull())
              .groupBy("child", "parent", "_v").agg(F.count(F.lit(1)).alias("_n")))
    counts = (dealt(values, shares, "parent", "_v")
              .join(parents, ["parent", "_v"], "left_anti")
              .groupBy("child", "parent").agg(F.sum("_n").alias("_n")))
    relations = spark.createDataFrame([(f"{ct}.{cc}", f"{pt}.{pc}") for ct, cc, pt, pc in RELATIONS],
                                      "child string, parent string")
    return relations.join(counts, ["child", "parent"], "left").select(
        "child", "parent", F.coalesce("_n", F.lit(0)).cast("long").alias("orphans"))
