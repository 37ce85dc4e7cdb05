"""Near-duplicate vectors through binary codes from iterative quantisation.

A rotation is learned that turns the vectors so that the signs of their
coordinates are balanced and lose little; the signs are the code of a vector.
Several such codes are cut into substrings, one for each table.  Vectors that
agree in a substring meet in a bucket, and their cosine is taken from the
original vectors.  So what is found is exact, and only the search may miss
links.  The length of the substrings and the number of tables follow from the
number of vectors, the share of links to be found, and the angles that links have
as seen from the mean, where the codes are taken: the nearer vectors are to the
mean, the wider these are.

Equal vectors are one node, so copies are never paired.  Large buckets are cut into
blocks, and each pair of blocks is a cell that one task compares.  A cell gives
numbers of links and a spanning forest, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.vectors import grouped, groups, is_usable, matrix, usable
from kestrel.operators.components import connected_components
from kestrel.operators.materialize import materialize

#: Vectors that the rotations are learned on at most.
SAMPLE = 10_000
ROUNDS = 30
#: Share of the links just at the least cosine that the tables should find.
RECALL = 0.97
#: Vectors that share a bucket on average at least, if codes are even.
PER_BUCKET = 4
#: Comparisons that cost as much as one more table for a vector.
CARRY = 100
BLOCK = 1000


def link_angles(sample: np.ndarray, mean: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector the angle, as a share of pi, between links just at ``cosine`` once the mean is subtracted."""
    room = np.maximum(((sample - mean) ** 2).sum(axis=1), 1e-12)
    return np.arccos(np.clip(1 - (1 - cosine) / room, -1, 1)) / math.pi


def count_links(sample: np.ndarray, labels: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector those of the sample that it links with, itself included."""
    return np.concatenate([((sample[k:k + BLOCK] @ sample.T >= cosine) & (labels[k:k + BLOCK, None] == labels)).sum(axis=1)
                           for k in range(0, len(sample), BLOCK)])


def table_shape(rows: int, angles: np.ndarray, links: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """(bits of a substring, number of tables) that find ``recall`` of the links at the least cost.

    ``angles`` and ``links`` are those of a sample of the ``rows`` vectors.  With no
    bits, one table compares all vectors, which bounds the cost.
    """
    least, shape = CARRY + rows, (0, 1)
    for bits in range(1, max(6, round(math.log2(max(rows, 1) / PER_BUCKET))) + 1):
        missed, cost = 1 - (1 - angles) ** bits, CARRY + rows / 2 ** bits
        enough = lambda tables: np.average(missed ** tables, weights=links) <= 1 - recall
        low, high = 1, int(least / cost)
        if high < 1 or not enough(high):
            continue
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if enough(middle) else (middle + 1, high)
        if low * cost < least:
            least, shape = low * cost, (bits, low)
    return shape


def learn_rotation(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A rotation with little loss between turned vectors and their signs."""
    rotation = np.linalg.qr(random.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        turned = vectors @ rotation
        left, _, right = np.linalg.svd(np.where(turned >= 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def _keys(vectors: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """The key of each vector in each table."""
    codes = np.concatenate([(vectors - mean) @ r >= 0 for r in rotations], axis=1)
    codes = codes[:, :bits * tables].reshape(len(vectors), tables, bits)
    return codes @ (1 << np.arange(bits, dtype=np.int64))


def _with_keys(nodes: DataFrame, rows: int, cosine: float, seed: int) -> DataFrame:
    taken = nodes.select("label", "unit").orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toArrow()
    sample = matrix(taken["unit"].combine_chunks())
    random, mean = np.random.default_rng(seed), sample.mean(axis=0)
    bits, tables = table_shape(rows, link_angles(sample, mean, cosine), count_links(sample, taken["label"].to_numpy(), cosine))
    rotations = [learn_rotation(sample - mean, random) for _ in range(max(1, -(-bits * tables // sample.shape[1])))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(matrix(batch.column(3)), mean, rotations, bits, tables)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["node", "label", "copies", "unit", "keys"])
    return nodes.select("node", "label", "copies", "unit") \
                .mapInArrow(run, "node long, label long, copies long, unit array<double>, keys array<long>")


def _cells(keyed: DataFrame) -> DataFrame:
    """Each node once for every cell in which it meets others."""
    single = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = keyed.select("label", F.posexplode("keys").alias("table", "key")).groupBy("label", "table", "key") \
                 .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size")) \
                 .where("size > 1").drop("size")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (single.join(sizes, ["label", "table", "key"]).withColumn("block", block)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("label", "table", "key", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high"), "block", "node", "copies", "unit", "keys"))


def _cell_links(cosine: float):
    def forest(linked: np.ndarray) -> np.ndarray:
        """For each row the least row that links lead to."""
        least = np.arange(len(linked))
        while True:
            lower = np.minimum(least, np.where(linked, least, len(least)).min(axis=1))
            if (lower == least).all():
                return least
            least = lower

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for (_, table, _, low, high), parts in groups(batches, 5):
            rows = pa.concat_tables(parts)  # of at most two blocks
            if rows.num_rows < 2:
                continue
            unit, keys = matrix(rows["unit"].combine_chunks()), matrix(rows["keys"].combine_chunks())
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if low != high:
                block = rows["block"].to_numpy()
                linked &= block[:, None] != block
            at, other = np.nonzero(linked)
            if not len(at):
                continue
            # A link counts in the first table in which its ends meet.
            first = ~(keys[at, :table] == keys[other, :table]).any(axis=1)
            node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            links = np.bincount(at[first], copies[other[first]], len(node)).astype(np.int64)
            least = forest(linked)
            kept = (links > 0) | (least != np.arange(len(node)))
            found.append((node[kept], node[least][kept], links[kept]))
            size += int(kept.sum())
            if size > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "links"])
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "links"])
    return run


def _alone(rows: DataFrame) -> DataFrame:
    return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                       F.lit(True).alias("kept"))


def near_duplicates(vectors: DataFrame, cosine: float, seed: int = 3) -> DataFrame:
    """(id, n_links, component_id, kept) for vectors given as (id, label, vector).

    Vectors link if their labels are equal and their cosine is at least
    ``cosine``.  ``component_id`` is the least id that links lead to, the own
    included, and ``kept`` marks it.  Rows without label or usable vector
    (null, all zeros, or a component that is null or not finite) link with
    nothing.  Rows that repeat an id are vectors of their own.
    """
    rows = vectors.select("id", F.col("label").cast("long").alias("label"), "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = (usable(rows.where("label is not null"), "vector").withColumn("largest", largest).where("largest > 0")
              # Scaled first, so that no square leaves the range of a double.
              .withColumn("vector", F.transform("vector", lambda x: x / F.col("largest"))))
    members = materialize(scaled.withColumn("length", length)
                                .withColumn("unit", F.transform("vector", lambda x: x / F.col("length")))
                                .select("id", "label", F.xxhash64("label", "unit").alias("node"), "unit"), "unit_vectors")
    nodes = materialize(members.groupBy("node").agg(F.first("label").alias("label"), F.first("unit").alias("unit"),
                                                    F.count(F.lit(1)).alias("copies")), "vector_nodes")
    count = nodes.count()
    if not count:
        return _alone(rows)
    keyed = materialize(_with_keys(nodes, count, cosine, seed), "vector_codes")
    found = materialize(grouped(_cells(keyed), ["label", "table", "key", "low", "high"])
                        .mapInArrow(_cell_links(cosine), "a long, b long, links long"), "vector_links")
    links = found.groupBy(F.col("a").alias("n")).agg(F.sum("links").alias("links"))
    group = F.coalesce("component", "m.node")
    named = (members.select("id", "node").alias("m").join(nodes.select("node", "copies").alias("c"), F.expr("m.node = c.node"))
                    .join(links, F.expr("m.node = n"), "left")
                    .join(connected_components(found.select("a", "b")).alias("g"), F.expr("m.node = g.node"), "left")
                    .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), group.alias("group")))
    least = named.groupBy(F.col("group").alias("k")).agg(F.min("id").alias("component_id"))
    linked = named.join(least, F.expr("group = k")).select(
        "id", "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    compared = F.col("label").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0)
    return linked.union(_alone(rows.where(~F.coalesce(compared, F.lit(False)))))
