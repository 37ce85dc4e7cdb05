"""CSV and TSV round trips, overwrite refusal and id numbering for id-less files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.plans.quality import ingest
from kestrel.plans.retail import marts
from kestrel.jobs import io
from kestrel.sources import retail_tsv, school_csv
from kestrel.sources.tables import SCHOOL_TABLES, load_tables
from tests.conftest import data_root


def test_school_csv_round_trip_and_refusal(spark):
    d = os.path.join(data_root(), "odd")
    tables = load_tables(spark, d, SCHOOL_TABLES)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    written = dict((r["table_name"], r["rows_written"])
                   for r in school_csv.write_school_csv(spark, tables, target).collect())
    assert written["checks"] == tables["checks"].count()
    with pytest.raises(FileExistsError):
        school_csv.write_school_csv(spark, tables, target)
    back = school_csv.read_school_csv(spark, target)
    for t in ("tasks", "checks", "reviews", "xp", "attendance"):
        assert io.multiset_equal(tables[t], back[t].select(tables[t].columns)), t


def test_import_numbers_missing_ids_in_file_order(spark):
    # made-up review rows, written without their id column
    rows = [(7, "peer", "p2", "Start", 100), (7, "peer", "p2", "Success", 200),
            (8, "auto", None, "Start", 300), (9, "peer", "p3", "Failure", None)]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "reviews")
    (spark.createDataFrame(rows, "check_id long, stage string, reviewer string, state string, "
                                 "time_s int")
          .coalesce(1).write.options(**school_csv.WRITE_OPTIONS).csv(folder))
    got = school_csv.read_table_csv(spark, folder, "reviews").orderBy("id").collect()
    assert [r["id"] for r in got] == [1, 2, 3, 4]
    assert [(r["check_id"], r["stage"], r["reviewer"], r["state"], r["time_s"])
            for r in got] == rows


def test_retail_tsv_keeps_nulls_and_empty_strings_apart(spark):
    # made-up values: a tab, a quote, a line break, an empty string and a null
    rows = [("1", "a\tb", 'q"x', "line1\nline2", None), ("2", "", None, "  ", ""),
            ("3", None, "", " x ", "+7")]
    df = spark.createDataFrame(rows, "customer_id string, name string, surname string, "
                                     "email string, phone string")
    target = tempfile.mkdtemp(prefix="run-")
    retail_tsv.write_retail_tsv({"shoppers": df}, target)
    back = retail_tsv.read_retail_tsv(spark, target, ["shoppers"])["shoppers"]
    assert io.multiset_equal(df, back)
    assert back.where(F.col("name").isNull()).count() == 1
    assert back.where(F.col("name") == "").count() == 1


def test_ingest_counts_repeats_and_names_reasons(spark, tmp_path):
    receipts = [("1", "c", "10.5", "01.02.2022 10:00:00", "1"), ("1", "c", "10.5", "01.02.2022 10:00:00", "1"),
                ("1", "c", "99", "01.02.2022 10:00:00", "1"), ("2", "c", "1" * 13, "01.02.2022 10:00:00", "1"),
                ("3", "c", "7", "01.02.2022 10:00:00", "1"), ("3", "c", "7", "01.02.2022 10:00:00", "1")]
    frame = spark.createDataFrame(receipts, "txn_id string, card_id string, total string, ts string, store_id string")
    for _ in range(2):  # a rerun replaces what the first run wrote
        counts = ingest.ingest_table("receipts", frame, ingest.retail_checks("receipts"), "txn_id",
                                     lambda df: ingest.typed_retail("receipts", df), str(tmp_path)).first()
        assert tuple(counts) == ("receipts", 6, 1, 3, 2)
        rejected = spark.read.parquet(f"{tmp_path}/rejected/receipts").collect()
        assert sorted((r["txn_id"], *r["rules"]) for r in rejected) == [
            ("1", "duplicate_key"), ("1", "duplicate_key"), ("2", "total_too_large")]
        typed = spark.read.parquet(f"{tmp_path}/typed/receipts")
        assert [(r["txn_id"], float(r["total"])) for r in typed.collect()] == [("3", 7.0)]


def test_csv_columns_bind_by_position(spark, tmp_path):
    (tmp_path / "xp").mkdir()
    (tmp_path / "xp" / "a.csv").write_text("Number,Attempt,Points\n5,7,100\n")
    rows = school_csv.read_table_csv(spark, str(tmp_path / "xp"), "xp").collect()
    assert [tuple(r) for r in rows] == [(5, 7, 100)]


def test_marts_are_replaced_together(spark, tmp_path, monkeypatch):
    d, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "marts")
    first = {r["mart"]: r["rows"] for r in io.retail_marts_refresh(spark, d, out=out).collect()}
    version = marts.current_version(spark, out)
    assert {m: f.count() for m, f in marts.read_marts(spark, out).items()} == first
    # A refresh that fails on its last table leaves the old version in use.
    monkeypatch.setattr(marts.groups, "group_metrics", lambda *a, **b: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        io.retail_marts_refresh(spark, d, out=out)
    assert marts.current_version(spark, out) == version
    monkeypatch.undo()
    io.retail_marts_refresh(spark, d, out=out)
    assert marts.current_version(spark, out) != version
