"""Validated ingestion: typed tables plus a quarantine of rejected rows.

For each table, rows are checked against the row rules and the declared key.
Exact repeats of a keyed row are dropped and counted; rows that share a key
but differ are all rejected (``duplicate_key``), as are rows that break a
rule.  Each rejected row is written with the names of every rule it broke.
Both outputs are overwritten on a rerun.

Rows are dealt to tasks by the key, so one shuffle per table serves both the
repeat count and the conflict test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import AMOUNT_TYPE, to_amount
from kestrel.functions.rules import (
    breaks_amount, breaks_digits, breaks_email, breaks_person_name, breaks_phone,
    breaks_product_name, is_amount,
)
from kestrel.functions.times import parse_receipt_ts
from kestrel.operators.materialize import materialize
from kestrel.operators.shares import dealt, shares_of
from kestrel.plans.quality.rules import breaks_receipt_ts, school_value_checks

RETAIL_KEYS = {"shoppers": "customer_id", "cards": "card_id", "receipts": "txn_id",
               "catalog": "sku_id"}
SCHOOL_KEYS = {"peers": "peer", "tasks": "task", "checks": "check_id", "reviews": "id",
               "xp": "id", "attendance": "id"}


def retail_checks(table: str) -> list[tuple[str, Column]]:
    c = F.col
    amounts = {"receipts": ["total"], "receipt_lines": ["qty", "gross", "paid", "discount"],
               "shelf_prices": ["purchase_price", "retail_price"]}.get(table, [])
    checks = [(a, breaks_amount(c(a))) for a in amounts]
    # A well-formed amount that the typed column can't hold is rejected, not lost.
    checks += [(f"{a}_too_large", is_amount(c(a)) & to_amount(c(a)).isNull()) for a in amounts]
    if table == "receipts":
        checks.append(("ts", breaks_receipt_ts(c("ts"))))
    if table == "shoppers":
        checks += [("name", breaks_person_name(c("name"))),
                   ("surname", breaks_person_name(c("surname"))),
                   ("email", breaks_email(c("email"))), ("phone", breaks_phone(c("phone")))]
    if table == "catalog":
        checks += [("sku_name", breaks_product_name(c("sku_name"))),
                   ("group_id", breaks_digits(c("group_id")))]
    key = RETAIL_KEYS.get(table)
    if key:
        checks.append((f"{key}_not_null", c(key).isNull()))
    return checks


def typed_retail(table: str, df: DataFrame) -> DataFrame:
    """Text columns to their types: amounts decimal(18,6), ts a timestamp."""
    out = df
    for col in ("total", "qty", "gross", "paid", "discount", "purchase_price", "retail_price"):
        if col in df.columns:
            out = out.withColumn(col, to_amount(F.col(col)).cast(AMOUNT_TYPE))
    if table == "receipts":
        out = out.withColumn("ts", parse_receipt_ts(F.col("ts")))
    return out


def validate(df: DataFrame, checks: list[tuple[str, Column]], key: str | None,
             shares: int | None = None) -> DataFrame:
    """Distinct rows with their copy count and verdict.

    Columns: the input columns, ``_copies`` (rows equal to this one),
    ``_rules`` (broken rule names, plus ``duplicate_key`` when other rows share
    the key but differ), ``_kept``, ``_rejected`` and ``_repeats`` (row counts).

    Keys are nearly unique, so hardly any rows combine before they are moved.
    They are dealt by key in ``shares`` (by default as many as ``df`` needs when
    it is a stored table); in each, copies collapse in an aggregation over whole
    rows, and a window counts the different rows of a key.
    """
    flagged = df.withColumn("_rules", F.array_compact(F.array(
        *[F.when(b, F.lit(n)) for n, b in checks])))
    if key is None:
        rows = flagged.withColumn("_copies", F.lit(1).cast("long"))
        conflict = F.lit(False)
    else:
        rows = dealt(flagged, shares or shares_of(df), key).groupBy(*flagged.columns) \
            .agg(F.count(F.lit(1)).alias("_copies")) \
            .withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy(key)))
        conflict = F.col("_variants") > 1
    broken = F.when(conflict, F.array_append("_rules", F.lit("duplicate_key"))) \
              .otherwise(F.col("_rules"))
    rows = rows.withColumn("_rules", broken)
    bad = F.size("_rules") > 0
    return (rows
            .withColumn("_kept", F.when(bad, 0).otherwise(1).cast("long"))
            # Of equal rows one is judged, and the others are repeats of it.
            .withColumn("_rejected", F.when(bad, 1).otherwise(0).cast("long"))
            .withColumn("_repeats", F.col("_copies") - 1)
            .drop("_variants"))


def ingest_table(table: str, df: DataFrame, checks: list[tuple[str, Column]], key: str | None,
                 typed_fn, out_dir: str, prevalidated: bool = False) -> DataFrame:
    """Validate, write typed and rejected rows, and return the table's counts.

    The validated rows are written once, so the two writes and the counts
    read the same verdicts.  Rejected rows carry every broken rule and how
    many input rows they stand for.
    """
    v = materialize(df if prevalidated else validate(df, checks, key), f"ingest_{table}")
    data_cols = [c for c in v.columns if not c.startswith("_")]
    kept = v.where(F.col("_kept") == 1)
    if key is None:
        # tables without a key keep every passing row, copies included
        kept = kept.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    typed_fn(kept.select(data_cols)).write.mode("overwrite").parquet(f"{out_dir}/typed/{table}")
    (v.where(F.col("_rejected") > 0)
      .select(*data_cols, F.col("_rules").alias("rules"), F.col("_rejected").alias("rows"))
      .write.mode("overwrite").parquet(f"{out_dir}/rejected/{table}"))
    return v.agg(
        F.sum("_copies").alias("rows_in"),
        F.sum(F.when(F.col("_kept") == 1, F.col("_copies") if key is None else F.lit(1)))
        .alias("rows_kept"),
        F.sum("_rejected").alias("rows_rejected"),
        F.sum(F.when(F.lit(key is not None), F.col("_repeats")).otherwise(0)).alias("repeats"),
    ).select(F.lit(table).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("rows_in", "rows_kept", "rows_rejected", "repeats")])


def retail_ingest(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Ingest the six raw retail tables into ``out_dir``; one count row per table."""
    parts = [ingest_table(t, tables[t], retail_checks(t), RETAIL_KEYS.get(t),
                          lambda d, t=t: typed_retail(t, d), out_dir)
             for t in ("shoppers", "cards", "receipts", "receipt_lines", "catalog",
                       "shelf_prices")]
    return reduce(DataFrame.unionByName, parts)


SCHOOL_REFERENCES = {
    "checks": [("peer", "peers", "peer"), ("task", "tasks", "task")],
    "attendance": [("peer", "peers", "peer")],
    "reviews": [("check_id", "checks", "check_id"), ("reviewer", "peers", "peer")],
    "xp": [("check_id", "checks", "check_id")],
}


def _with_reference_flags(table: str, df: DataFrame,
                          tables: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Left-join each referenced parent's keys and return the missing-reference checks."""
    out, checks = df, []
    for col, parent, pcol in SCHOOL_REFERENCES.get(table, []):
        flag = f"_has_{col}"
        keys = (dealt(tables[parent].select(F.col(pcol).alias(col)), shares_of(tables[parent]), col)
                .where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True)))
        out = out.join(keys, col, "left")
        checks.append((f"{col}_reference", F.col(col).isNotNull() & F.col(flag).isNull()))
    return out, checks


def school_ingest(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Ingest the school tables into ``out_dir``; one count row per table."""
    rules = school_value_checks()
    parts = []
    for table in ("peers", "tasks", "checks", "reviews", "xp", "attendance"):
        df = tables[table]
        cols = df.columns
        joined, ref_checks = _with_reference_flags(table, df, tables)
        key = SCHOOL_KEYS[table]
        checks = rules.get(table, []) + ref_checks + [(f"{key}_not_null", F.col(key).isNull())]
        flagged = joined.select(*cols, *[b.alias(f"_b{i}") for i, (_, b) in enumerate(checks)])
        named = [(n, F.col(f"_b{i}")) for i, (n, _) in enumerate(checks)]
        validated = validate(flagged, named, key, shares_of(df)).drop(*[f"_b{i}" for i in range(len(checks))])
        parts.append(ingest_table(table, validated, [], key, lambda d: d, out_dir,
                                  prevalidated=True))
    return reduce(DataFrame.unionByName, parts)
