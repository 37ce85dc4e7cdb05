"""Ledger versions, campus peaks, task funnels and appended ids on small rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kestrel.jobs import school
from kestrel.operators import versions
from kestrel.operators.ranking import append_with_ids
from kestrel.plans.school.attendance import campus_peak
from kestrel.plans.school.outcomes import check_outcomes
from kestrel.plans.school.reports import task_funnel
from kestrel.plans.school.reviewers import overturned_reviews
from kestrel.sources.tables import load_tables
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_peak_counts_peers_at_the_same_second(spark):
    day, other = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    log = [(1, "a", day, 10, 1), (2, "a", day, 30, 2), (3, "b", day, 20, 1), (4, "b", day, 40, 2), (5, "c", day, 30, 1),
           (6, "c", day, 50, 2), (7, "d", day, 5, 1), (8, "e", day, 25, 1), (9, "e", day, 25, 2),  # d stays in, e is gone at once
           (10, "a", other, 7, 1), (11, "a", other, 7, 2)]
    events = spark.createDataFrame(log + log[:4], "id long, peer string, day date, time_s int, state int")
    assert rows(campus_peak(events)) == [(day, 2, 20)]


def test_funnel_counts_attempts_up_to_the_first_success(spark):
    d = dt.date
    checks = [(1, "a", "T", d(2023, 1, 1)), (2, "a", "T", d(2023, 1, 5)), (3, "a", "T", d(2023, 1, 9)),
              (4, "b", "T", d(2023, 1, 2)), (5, "c", "T", d(2023, 1, 2))]
    reviews = [(1, 1, "peer", "x", "Failure"), (2, 2, "peer", "x", "Success"), (3, 3, "peer", "x", "Success"), (4, 4, "peer", "x", "Success")]
    found = task_funnel(spark.createDataFrame([("T",), ("U",)], "task string"),
                        spark.createDataFrame(checks, "check_id long, peer string, task string, check_date date"),
                        spark.createDataFrame(reviews, "id long, check_id long, stage string, reviewer string, state string"))
    assert rows(found) == [("T", 5, 3, 2, 33.33, 1.5, 2.0), ("U", 0, 0, 0, None, None, None)]


def test_appended_rows_get_the_next_ids_and_defaults(spark):
    stored = spark.createDataFrame([(7, "a", 1)], "id long, name string, points int")
    new = spark.createDataFrame([("c",), ("b",)], "name string")
    assert rows(append_with_ids(stored, new, [F.col("name").asc()], defaults={"points": 5})) == [
        (7, "a", 1), (8, "b", 5), (9, "c", 5)]
    assert rows(append_with_ids(stored.limit(0), new, [F.col("name").desc()])) == [(1, "c", None), (2, "b", None)]


def test_archived_checks_keep_their_outcomes(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    loaded = school.school_archive_load(spark, source, str(tmp_path))
    given = load_tables(spark, source, ("checks", "reviews"))
    version = versions.current_version(spark, str(tmp_path))
    whole = {name: spark.read.parquet(f"{version}/{name}") for name in ("checks", "reviews", "xp")}
    count = lambda tables: rows(check_outcomes(tables["checks"], tables["reviews"]).groupBy("outcome").count())
    assert count(whole) == count(given)
    assert whole["checks"].select("check_id").distinct().count() == whole["checks"].count() == given["checks"].count()
    assert loaded.join(whole["checks"], "check_id", "left_anti").count() == 0 < loaded.count()


def test_overturned_reviews_against_the_tasks_reviewed(spark):
    day = dt.date(2023, 1, 1)
    checks = [(1, "a", "T", day), (2, "b", "T", day), (3, "c", None, day), (4, "d", "T", day)]
    events = [(1, "peer", "x", "Success"), (1, "auto", None, "Failure"), (1, "auto", None, "Success"),
              (2, "peer", "y", "Success"), (2, "peer", "x", "Success"), (2, "auto", None, "Success"),
              (3, "peer", "x", "Success"), (3, "auto", None, "Failure"),
              (4, "peer", "z", "Success"), (4, "auto", None, "Start"), (9, "peer", "z", "Success"), (9, "auto", None, "Failure")]
    found = overturned_reviews(spark.createDataFrame(checks, "check_id long, peer string, task string, check_date date"),
                               spark.createDataFrame(events * 2, "check_id long, stage string, reviewer string, state string"))
    assert rows(found) == [("x", 3, 2, 2.0), ("y", 1, 0, 0.5)]
