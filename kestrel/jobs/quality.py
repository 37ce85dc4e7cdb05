"""Data-quality jobs bound to a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.quality import audits, rules, totals
from kestrel.sources.tables import load_table

ALL_TABLES = ("shoppers", "cards", "receipts", "receipt_lines", "catalog", "shelf_prices",
              "tasks", "peers", "checks", "reviews", "xp", "attendance")


def _all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: load_table(spark, tables_dir, t) for t in ALL_TABLES}


def contact_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.contact_rule_violations(load_table(spark, tables_dir, "shoppers"))


def amount_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.amount_rule_violations(*(load_table(spark, tables_dir, t)
                                          for t in ("receipts", "receipt_lines", "shelf_prices")))


def catalog_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.catalog_rule_violations(load_table(spark, tables_dir, "catalog"))


def school_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.school_rule_violations(_all(spark, tables_dir))


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_key_audit(_all(spark, tables_dir))


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_audit(_all(spark, tables_dir))


def receipt_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.receipt_total_audit(load_table(spark, tables_dir, "receipts"),
                                      load_table(spark, tables_dir, "receipt_lines"))
