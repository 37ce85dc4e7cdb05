"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_with_repeated_ids(spark):
    # Made up for the test: a and b are near duplicates, c and d stand alone.
    a, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "acd")
    b = f"{a} more"
    rows = [(1, a), (2, b), (2, c), (3, d), (3, d), (4, a), (4, b), (5, None), (5, None), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(
        [(1, a), (2, c), (3, d), (5, None), (None, a), (None, a)], key=str)
