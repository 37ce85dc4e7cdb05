"""Approximate reports against their exact counterparts, within the stated error."""

from __future__ import annotations

import os

import pytest

from kestrel.jobs import retail, school
from tests.conftest import data_root
from tests.helpers import sql_frame
from kestrel.plans.retail import statements as retail_sql


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_approx_check_segments_near_exact(spark, table_set):
    d = os.path.join(data_root(), table_set)
    approx = retail.approx_check_segments(spark, d).toPandas().set_index("customer_id")
    exact = sql_frame(d, retail_sql.CUSTOMER_PROFILE_SQL + " ").set_index("customer_id")
    assert sorted(approx.index) == sorted(exact.index)
    n = len(exact)
    joined = approx.join(exact, rsuffix="_exact")
    for seg, value, desc in (("check_segment", "avg_check", True),
                             ("frequency_segment", "frequency", False)):
        ranks = exact.reset_index().sort_values(
            [value, "customer_id"], ascending=[not desc, True]).reset_index(drop=True)
        rank_of = {c: i + 1 for i, c in enumerate(ranks["customer_id"])}
        for cid, row in joined.iterrows():
            if row[seg] != row[seg + "_exact"]:
                r = rank_of[cid]
                assert min(abs(100 * r - 10 * n), abs(100 * r - 35 * n)) <= n, (cid, seg)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_approx_distinct_counts(spark, table_set):
    d = os.path.join(data_root(), table_set)
    got = {r["day"]: r["peers"] for r in school.approx_daily_campus_peers(spark, d).collect()}
    exact = sql_frame(d, """SELECT day, count(DISTINCT peer) AS peers FROM attendance
                            WHERE state = 1 AND time_s IS NOT NULL GROUP BY day""")
    assert len(got) == len(exact)
    for day, peers in zip(exact["day"], exact["peers"]):
        assert abs(got[day.date()] - peers) <= 0.02 * peers + 1e-9

    got = {r["group_id"]: r for r in retail.approx_group_buyers(spark, d).collect()}
    exact = sql_frame(d, retail_sql.BASE_CTES + """
        SELECT h.group_id, g.group_name, count(DISTINCT customer_id) AS buyers,
               count(DISTINCT txn_id) AS receipts
        FROM history h LEFT JOIN group_names g USING (group_id) GROUP BY h.group_id, g.group_name""")
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        g = got[row["group_id"]]
        assert g["group_name"] == row["group_name"]
        assert abs(g["buyers"] - row["buyers"]) <= 0.02 * row["buyers"]
        assert abs(g["receipts"] - row["receipts"]) <= 0.02 * row["receipts"]
