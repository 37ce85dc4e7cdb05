"""Row rules over the raw tables and their violation reports.

Every report evaluates all of a table's rules in one projection, so each
table is scanned once; counts are plain aggregates that combine map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.rules import (
    breaks_amount, breaks_digits, breaks_email, breaks_person_name, breaks_phone,
    breaks_product_name, broken_rules,
)
from kestrel.functions.times import parse_receipt_ts


def breaks_receipt_ts(col: Column) -> Column:
    """True for non-null time text that is not a real dd.MM.yyyy HH:mm:ss time."""
    return col.isNotNull() & parse_receipt_ts(col).isNull()


def contact_checks(df: DataFrame) -> list[tuple[str, Column]]:
    return [("name", breaks_person_name(df["name"])),
            ("surname", breaks_person_name(df["surname"])),
            ("email", breaks_email(df["email"])),
            ("phone", breaks_phone(df["phone"]))]


def contact_rule_violations(shoppers: DataFrame) -> DataFrame:
    """Customer rows breaking a contact rule, with every broken rule in order."""
    return (shoppers.withColumn("rules", broken_rules(contact_checks(shoppers)))
                    .where(F.size("rules") > 0)
                    .select("customer_id", "name", "surname", "email", "phone", "rules"))


def catalog_checks(df: DataFrame) -> list[tuple[str, Column]]:
    return [("sku_name", breaks_product_name(df["sku_name"])),
            ("group_id", breaks_digits(df["group_id"])),
            ("group_name", breaks_product_name(df["group_name"]))]


def catalog_rule_violations(catalog: DataFrame) -> DataFrame:
    """Catalog SKUs whose name, group id or group name breaks the product rules."""
    return (catalog.withColumn("rules", broken_rules(catalog_checks(catalog)))
                   .where(F.size("rules") > 0).select("sku_id", "rules"))


AMOUNT_COLUMNS = {
    "receipts": ["total"],
    "receipt_lines": ["qty", "gross", "paid", "discount"],
    "shelf_prices": ["purchase_price", "retail_price"],
}


def _column_counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One aggregate pass over ``df``, unpivoted to one row per checked column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, bad in checks.items():
        aggs += [F.count_if(bad).alias(f"bad__{name}"),
                 F.count_if(F.col(name).isNull()).alias(f"null__{name}")]
    wide = df.agg(*aggs)
    parts = [wide.select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                         F.col(f"bad__{name}").alias("bad_rows"),
                         F.col(f"null__{name}").alias("null_rows"), "rows")
             for name in checks]
    return reduce(DataFrame.unionByName, parts)


def amount_rule_violations(receipts: DataFrame, receipt_lines: DataFrame,
                           shelf_prices: DataFrame) -> DataFrame:
    """Per (table, column): rows whose amount or time text cannot be typed,
    null rows, and all rows; repeats included."""
    frames = {"receipts": receipts, "receipt_lines": receipt_lines, "shelf_prices": shelf_prices}
    parts = []
    for table, cols in AMOUNT_COLUMNS.items():
        df = frames[table]
        checks = {c: breaks_amount(F.col(c)) for c in cols}
        if table == "receipts":
            checks["ts"] = breaks_receipt_ts(F.col("ts"))
        parts.append(_column_counts(df, table, checks))
    return reduce(DataFrame.unionByName, parts)


def school_value_checks() -> dict[str, list[tuple[str, Column]]]:
    """Declared value rules of the school tables; a null value passes."""
    state, stage, t = F.col("state"), F.col("stage"), F.col("time_s")
    return {
        "reviews": [("state_enum", state.isNotNull() & ~state.isin("Start", "Success", "Failure")),
                    ("stage_enum", stage.isNotNull() & ~stage.isin("peer", "auto")),
                    ("time_range", t.isNotNull() & ~t.between(0, 86399))],
        "xp": [("amount_nonnegative", F.col("amount").isNotNull() & (F.col("amount") < 0))],
        "attendance": [("state_enum", state.isNotNull() & ~state.isin(1, 2)),
                       ("time_range", t.isNotNull() & ~t.between(0, 86399))],
        "tasks": [("max_xp_positive", F.col("max_xp").isNotNull() & (F.col("max_xp") <= 0))],
    }


def school_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, bad_rows) for every declared rule, zeros included."""
    parts = []
    for table, checks in school_value_checks().items():
        wide = tables[table].agg(*[F.count_if(bad).alias(name) for name, bad in checks])
        parts += [wide.select(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                              F.col(name).alias("bad_rows")) for name, _ in checks]
    return reduce(DataFrame.unionByName, parts)
