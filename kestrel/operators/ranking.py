"""Exact global ranking without funnelling rows through one task.

A window with an ``orderBy`` but no ``partitionBy`` moves the whole table to a
single partition.  ``global_row_number`` instead range-partitions the rows on
the sort key (Spark samples the key to pick balanced boundaries, composite keys
included, so a hot leading value is still split by the later columns), numbers
rows inside each sorted range, and adds the number of rows in all earlier
ranges.  Only one row per range – a table bounded by the partition count – is
ever combined in one place.  Approximate boundaries affect balance only; the
numbers are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize


def global_row_number(df: DataFrame, order: list[Column], out_col: str = "row_number",
                      num_ranges: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order``.

    ``order`` must be a total order (end it with a unique key), otherwise the
    numbering of tied rows is arbitrary.  With ``total_col`` the row count of
    the whole frame is added too, so callers can compare a rank with a share
    of N without a second pass.
    """
    # Without a number of its own, adaptive execution joins neighbouring ranges
    # that are small, so that few rows make few tasks and files.
    ranged = (df.repartitionByRange(*([num_ranges] if num_ranges else []), *order)
                .sortWithinPartitions(*order)
                .withColumn("_range", F.spark_partition_id())
                # monotonically_increasing_id is (partition index << 33) + position
                # within the partition; rows are sorted, so the position is the
                # local row number.
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_range").cast("long"), 33)))
    # The range boundaries come from sampling the input, and the sizes and
    # the numbered rows are read twice; writing the numbered ranges once fixes
    # one partitioning for both reads and survives the loss of an executor.
    ranged = materialize(ranged, "ranked")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: a frame of at most n rows, so a single-partition
    # window and a broadcast are bounded by the partition count.
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_range")
                 .withColumn(out_col, F.col("_offset") + F.col("_local") + 1))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_range", "_local", "_offset", "_total")


def greatest_id(stored: DataFrame, id_col: str = "id") -> int:
    return stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0]


def next_ids(rows: DataFrame, stored: DataFrame, order: list[Column], id_col: str = "id",
             taken: int | None = None) -> DataFrame:
    """Add ``id_col`` to new rows: dense ids in ``order`` that continue those of ``stored``.

    The first id is the greatest stored one plus 1, or 1 if nothing is stored.
    Ids up to ``taken`` are left out too.
    """
    last = greatest_id(stored, id_col)
    if taken is not None:
        last = max(last, taken)
    return global_row_number(rows, order, "_n").withColumn(id_col, F.col("_n") + last).drop("_n")


def append_with_ids(stored: DataFrame, rows: DataFrame, order: list[Column], id_col: str = "id",
                    defaults: dict[str, object] | None = None) -> DataFrame:
    """``stored`` followed by new rows, which get the next ids in ``order``.

    A column that the new rows lack, or hold as null, takes its value in
    ``defaults``, and null without one.
    """
    numbered = next_ids(rows.drop(id_col), stored, order, id_col)
    def value(field):
        given = numbered[field.name] if field.name in numbered.columns else F.lit(None)
        return F.coalesce(given, F.lit((defaults or {}).get(field.name))).cast(field.dataType).alias(field.name)
    return stored.unionByName(numbered.select([value(field) for field in stored.schema]))
