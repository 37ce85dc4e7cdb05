"""The raw tables as delivered, one Parquet dataset per table.

Retail tables arrive as text exports (every column a string); school tables
are typed.  Loading does no cleaning: each plan states which rows it can use,
so that data-quality reports see the data exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

RETAIL_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType([T.StructField(c, S) for c in
                              ("customer_id", "name", "surname", "email", "phone")]),
    "cards": T.StructType([T.StructField(c, S) for c in ("card_id", "customer_id")]),
    "receipts": T.StructType([T.StructField(c, S) for c in
                              ("txn_id", "card_id", "total", "ts", "store_id")]),
    "receipt_lines": T.StructType([T.StructField(c, S) for c in
                                   ("txn_id", "sku_id", "qty", "gross", "paid", "discount")]),
    "catalog": T.StructType([T.StructField(c, S) for c in
                             ("sku_id", "sku_name", "group_id", "group_name")]),
    "shelf_prices": T.StructType([T.StructField(c, S) for c in
                                  ("store_id", "sku_id", "purchase_price", "retail_price")]),
}

SCHOOL_SCHEMAS: dict[str, T.StructType] = {
    "tasks": T.StructType([
        T.StructField("task", S), T.StructField("parent_task", S),
        T.StructField("max_xp", T.IntegerType())]),
    "peers": T.StructType([
        T.StructField("peer", S), T.StructField("birthday", T.DateType()),
        T.StructField("friends", T.ArrayType(S))]),
    "checks": T.StructType([
        T.StructField("check_id", T.LongType()), T.StructField("peer", S),
        T.StructField("task", S), T.StructField("check_date", T.DateType())]),
    "reviews": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("check_id", T.LongType()),
        T.StructField("stage", S), T.StructField("reviewer", S), T.StructField("state", S),
        T.StructField("time_s", T.IntegerType())]),
    "xp": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("check_id", T.LongType()),
        T.StructField("amount", T.IntegerType())]),
    "attendance": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("peer", S),
        T.StructField("day", T.DateType()), T.StructField("time_s", T.IntegerType()),
        T.StructField("state", T.IntegerType())]),
}

RETAIL_TABLES = tuple(RETAIL_SCHEMAS)
SCHOOL_TABLES = tuple(SCHOOL_SCHEMAS)
SCHEMAS = {**RETAIL_SCHEMAS, **SCHOOL_SCHEMAS}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared columns, in declared order.

    Selecting the declared columns keeps the schema stable; Catalyst still
    prunes to the columns a plan actually uses and pushes filters into the scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: load_table(spark, base_dir, n) for n in names}
