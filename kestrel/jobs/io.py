"""Loading, export and ingestion jobs bound to a table folder.

Exports write to a fresh folder for each run.  Ingestion and marts write to a
folder that stays the same, ``out`` or else one under the session's checkpoint
root, so that a rerun replaces what the last one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.quality import ingest
from kestrel.plans.retail import groups, marts
from kestrel.session import checkpoint_root, new_work_dir
from kestrel.sources import retail_tsv, school_csv
from kestrel.sources.tables import RETAIL_TABLES, SCHOOL_TABLES, load_tables


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that one frame holds more often than the other, and ``_more``: how much more often ``a`` has them.

    Rows of ``a`` count up and those of ``b`` down, so each frame is moved once.
    """
    signed = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*a.columns).agg(F.sum("_n").alias("_more")).where("_more <> 0")


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when the two frames hold the same rows with the same multiplicities."""
    return multiset_difference(a, b).isEmpty()


def _normalise_peers(peers: DataFrame) -> DataFrame:
    """Friend lists compared as sorted lists, an empty list as no list."""
    return peers.select("peer", "birthday", F.when(F.size("friends") > 0,
                                                   F.array_sort("friends")).alias("friends"))


def school_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir, SCHOOL_TABLES)
    return school_csv.write_school_csv(spark, tables, new_work_dir(spark, "school_csv") + "/export")


def school_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the school tables, import them back and compare with the source."""
    source = load_tables(spark, tables_dir, SCHOOL_TABLES)
    target = new_work_dir(spark, "school_csv") + "/export"
    school_csv.write_school_csv(spark, source, target)
    imported = school_csv.read_school_csv(spark, target)
    rows = []
    for t in SCHOOL_TABLES:
        a, b = source[t], imported[t].select(source[t].columns)
        if t == "peers":
            a, b = _normalise_peers(a), _normalise_peers(b)
        rows.append((t, imported[t].count(), multiset_equal(a, b)))
    return spark.createDataFrame(rows, "table_name string, rows_read long, equal boolean")


def retail_tsv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the retail tables as TSV, read them back as text and compare."""
    source = load_tables(spark, tables_dir, RETAIL_TABLES)
    target = new_work_dir(spark, "retail_tsv") + "/export"
    retail_tsv.write_retail_tsv(source, target)
    imported = retail_tsv.read_retail_tsv(spark, target)
    rows = [(t, imported[t].count(), multiset_equal(source[t], imported[t]))
            for t in RETAIL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read long, equal boolean")


def retail_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or f"{checkpoint_root(spark)}/kestrel/retail_ingest/current"
    result = ingest.retail_ingest(load_tables(spark, tables_dir, RETAIL_TABLES), out)
    result.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def school_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or f"{checkpoint_root(spark)}/kestrel/school_ingest/current"
    result = ingest.school_ingest(load_tables(spark, tables_dir, SCHOOL_TABLES), out)
    result.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def retail_marts_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, tables_dir, RETAIL_TABLES)
    detail = groups.history_detail(*(tables[t] for t in RETAIL_TABLES))
    return marts.refresh_marts(spark, detail, out or f"{checkpoint_root(spark)}/kestrel/retail_marts/current")
