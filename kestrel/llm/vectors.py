"""Vectors held in array columns, and groups of rows that pass a task one after another."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector has components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has components, all of them finite, as doubles of one length.

    A vector shorter than the longest counts as having zeros behind its end.
    """
    doubles = vectors.withColumn(vector, F.col(vector).cast("array<double>"))
    whole = doubles.where(is_usable(vector))
    longest = whole.agg(F.max(F.size(vector))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size(vector))
    return whole.withColumn(vector, F.concat(vector, missing))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def grouped(rows: DataFrame, keys: list[str], order: list[str | Column] = ()) -> DataFrame:
    """The rows with those of a key together, in ``order``, for use with :func:`groups`."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[pa.Table]]]:
    """Runs of rows with equal first ``n_keys`` columns, each as its key and one table or more.

    A run that goes on in the next batch of rows is handed on piece by piece,
    so a group of any size needs no more memory than a batch.
    """
    def pieces() -> Iterator[tuple[tuple, pa.Table]]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            changed = np.zeros(batch.num_rows - 1, bool)
            for k in range(n_keys):
                values = batch.column(k).to_numpy(zero_copy_only=False)
                changed |= values[1:] != values[:-1]
            borders = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            for a, b in zip(borders, borders[1:]):
                yield tuple(batch.column(k)[a].as_py() for k in range(n_keys)), table.slice(a, b - a)

    for key, found in groupby(pieces(), key=lambda piece: piece[0]):
        yield key, (table for _, table in found)
