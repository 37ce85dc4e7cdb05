"""Exact top-k search by inner product as a Voronoi join.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest
pivot.  Of each cell only a summary is kept: its radius and the distances of the
vectors nearest to the pivot.  From all summaries follows a score that the k best
of a query reach for certain, and for each cell a score that none of its vectors
can exceed.  A query is sent only to the cells that may hold one of its k best;
there it meets the vectors in blocks, and the best of all blocks are its answer.

The queries are copied, not the searched vectors, since they are far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.vectors import grouped, groups, matrix
from kestrel.operators.materialize import materialize

PIVOTS = 64
#: Vectors of a cell that a task holds at once.
BLOCK = 20_000
#: Queries that are scored at once.
SCORED = 256


def _pivots(data: DataFrame, count: int) -> np.ndarray:
    """``count`` distinct vectors, chosen by a hash."""
    found = data.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(count).toArrow()
    return matrix(found["vector"].combine_chunks())


def _with_cells(data: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (pivots ** 2).sum(axis=1)
        for batch in batches:
            vectors = matrix(batch.column(1))
            cell = np.argmin(norms - 2 * vectors @ pivots.T, axis=1)
            away = np.linalg.norm(vectors - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)],
                                             ["id", "vector", "cell", "away"])
    return data.mapInArrow(assign, "id long, vector array<double>, cell int, away double")


def _summaries(cells: DataFrame, k: int) -> list:
    """One row per cell: number of vectors, radius, and the k + 1 least distances."""
    near = (cells.select("cell", "away", F.row_number().over(Window.partitionBy("cell").orderBy("away")).alias("r"))
                 .where(F.col("r") <= k + 1).groupBy("cell").agg(F.collect_list("away").alias("near")))
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius")) \
                .join(near, "cell").collect()


def _visits(queries: DataFrame, pivots: np.ndarray, summaries: list, k: int) -> DataFrame:
    """Each query once for each cell that may hold one of its k best."""
    found = np.array([s["cell"] for s in summaries], np.int64)
    radius = np.array([s["radius"] for s in summaries])
    near_cell = np.repeat(np.arange(len(summaries)), [len(s["near"]) for s in summaries])
    near = np.array([d for s in summaries for d in s["near"]])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SCORED) for b in batches for at in range(0, b.num_rows, SCORED)):
            vectors = matrix(batch.column(1))
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            at_pivot = vectors @ pivots[found].T
            slack = 1e-9 * (1 + np.abs(at_pivot).max(initial=0) + (length * radius.max(initial=0)).max(initial=0))
            # One of the vectors counted on may be the query itself, hence k + 1.
            sure = at_pivot[:, near_cell] - length * near
            least = np.sort(sure, axis=1)[:, -(k + 1)] if sure.shape[1] > k else np.full(len(vectors), -np.inf)
            query, cell = np.nonzero(at_pivot + length * radius >= least[:, None] - slack)
            rows = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found[cell], pa.int32())],
                                             ["id", "vector", "cell"])
    return queries.mapInArrow(visit, "id long, vector array<double>, cell int")


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products; whole numbers are exact, also beyond the 53 bits of a double."""
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    if largest >= 2 ** 53 and not (queries % 1).any() and not (data % 1).any():
        return queries.astype(np.int64) @ data.astype(np.int64).T
    return queries @ data.T


def _best(k: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tables in groups(batches, 2):
            ids, vectors = [], []
            for table in tables:
                asked = table["asked"].to_numpy()
                held, queries = table.filter(pa.array(~asked)), table.filter(pa.array(asked))
                if held.num_rows:  # the vectors of a block come before its queries
                    ids.append(held["id"].to_numpy())
                    vectors.append(matrix(held["vector"].combine_chunks()))
                if not queries.num_rows or not ids:
                    continue
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for at in range(0, queries.num_rows, SCORED):
                    some = queries.slice(at, SCORED)
                    own = some["id"].to_numpy()
                    scores = _scores(matrix(some["vector"].combine_chunks()), vectors[0])
                    found = []
                    for query, row in zip(own.tolist(), scores):
                        others = np.flatnonzero(ids[0] != query)
                        if len(others) > k:  # all that reach the k-th score, for ties
                            others = others[row[others] >= np.partition(row[others], -k)[-k]]
                            others = others[np.lexsort((ids[0][others], -row[others]))[:k]]
                        found.append((np.full(len(others), query), ids[0][others], row[others]))
                    query, near, score = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near), pa.array(score).cast(kind)],
                                                     ["query_id", "id", "score"])
    return run


def top_k(queries: DataFrame, data: DataFrame, k: int, whole: bool = False, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the highest inner product.

    Both tables have id and vector (array of double, all of one length).  A
    vector with the query's id is never among its answers; ties go to the
    smaller id; a query with fewer than ``k`` others gets them all.  With
    ``whole`` the components are whole numbers, and so are the scores.
    """
    data = materialize(data.select("id", "vector"), "searched")
    chosen = _pivots(data, pivots)
    if not len(chosen):
        return data.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id",
                           F.lit(0).cast("long" if whole else "double").alias("score")).limit(0)
    cells = materialize(_with_cells(data, chosen), "cells")
    summaries = _summaries(cells, k)
    blocks = F.create_map(*[F.lit(int(x)) for s in summaries for x in (s["cell"], -(-s["size"] // BLOCK))])
    held = cells.select("cell", F.pmod(F.xxhash64("id"), blocks[F.col("cell")]).cast("int").alias("block"),
                        F.lit(False).alias("asked"), "id", "vector")
    asked = (_visits(queries.select("id", "vector"), chosen, summaries, k)
             .select("cell", F.explode(F.sequence(F.lit(0), (blocks[F.col("cell")] - 1).cast("int"))).alias("block"),
                     F.lit(True).alias("asked"), "id", "vector"))
    kind = ("long", pa.int64()) if whole else ("double", pa.float64())
    best = grouped(held.union(asked), ["cell", "block"], ["asked"]) \
        .mapInArrow(_best(k, kind[1]), f"query_id long, id long, score {kind[0]}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
