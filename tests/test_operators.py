"""Operators and column helpers against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from kestrel.functions.numbers import depth_nearest_5, depth_up_5, pct_half_up
from kestrel.functions.rules import (
    breaks_amount, breaks_email, breaks_person_name, breaks_phone, breaks_product_name,
)
from kestrel.functions.times import parse_receipt_ts
from kestrel.operators.ranking import global_row_number


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(7)
    # many ties on the leading key, so the unique second key decides
    rows = [(rnd.choice([1.0, 2.0, 2.0, 2.0, 3.5]), f"c{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v double, k string")
    out = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "rn", num_ranges=5,
                            total_col="n").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(out, key=lambda r: r["rn"])
    assert [(r["v"], r["k"]) for r in got] == expected
    assert [r["rn"] for r in got] == list(range(1, 501))
    assert {r["n"] for r in got} == {500}


def test_global_row_number_empty(spark):
    df = spark.createDataFrame([], "v double, k string")
    assert global_row_number(df, [F.col("k")], "rn").count() == 0


def test_depth_rounding_is_exact(spark):
    vals = ["0.55", "0.025", "0.0249", "0.075", "0", "0.1", "0.051"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "d decimal(18,6)")
    got = df.select(depth_nearest_5(F.col("d")).alias("n"), depth_up_5(F.col("d")).alias("u")) \
            .collect()
    assert [r["n"] for r in got] == [55, 5, 0, 10, 0, 10, 5]
    assert [r["u"] for r in got] == [55, 5, 5, 10, 0, 10, 10]


def test_pct_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 0), (1, 3)], "p long, w long")
    got = [r[0] for r in df.select(pct_half_up(F.col("p"), F.col("w"))).collect()]
    assert got == [12.5, 66.67, None, 33.33]


def test_receipt_time_parsing(spark):
    rows = ["01.01.2021 07:34:57", "30.02.2022 10:00:00", "2021-01-01 10:00:00",
            "01.01.2021 07:34:57 ", "1.01.2021 07:34:57", "31.12.2023 23:59:59",
            "01.01.2021 24:00:00", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_receipt_ts(F.col("s"))).collect()]
    assert got == [dt.datetime(2021, 1, 1, 7, 34, 57), None, None, None, None,
                   dt.datetime(2023, 12, 31, 23, 59, 59), None, None]


def test_contact_rules(spark):
    # made-up contact values for the rule test
    rows = [("Anna", "anna@mail.ru", "+71234567890", False, False, False),
            ("анна", "a.b-c_d@sub.mail.com", "+7123456789", False, False, True),
            ("Anna2", "a@@mail.ru", "81234567890", True, True, True),
            ("Anna ", "A@MAIL.RU", "+712345678901", True, False, True),
            ("Ёжик", "a@mail.123", None, True, False, False),
            (None, "a@mail", "+7 1234567890", False, True, True)]
    df = spark.createDataFrame(rows, "n string, e string, p string, bn boolean, be boolean, "
                                     "bp boolean")
    got = df.select(breaks_person_name(F.col("n")), breaks_email(F.col("e")),
                    breaks_phone(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [(r[3], r[4], r[5]) for r in rows]


def test_amount_and_product_rules(spark):
    rows = [("12.40", False), ("12,40", True), ("-1", True), ("", True), ("7", False),
            ("1.", True), ("0.000", False), (None, False), ("1.5\n", True)]
    df = spark.createDataFrame(rows, "a string, bad boolean")
    assert [r[0] for r in df.select(breaks_amount(F.col("a"))).collect()] == [r[1] for r in rows]
    names = [("400012", True), ("Milk 1 l", False), (" 400012 ", True), ("a+b", False),
             ("+_@.-", True), (None, False)]
    df = spark.createDataFrame(names, "s string, bad boolean")
    assert [r[0] for r in df.select(breaks_product_name(F.col("s"))).collect()] == \
        [r[1] for r in names]
