"""Approximate distinct counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^16 entries keep the relative standard error near 0.4%; fewer values are counted exactly.
SKETCH_SIZE = 16


def approx_distinct_counts(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Per ``keys``: for each output name -> value column, its number of distinct values.

    One pass over the rows; sketches merge map-side, so a group costs one
    sketch per task however many rows it has.
    """
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, SKETCH_SIZE)), F.lit(0)).cast("long").alias(name)
        for name, col in values.items()])
