"""Exact near-duplicate groups of texts by the Jaccard similarity of their word shingles.

Two texts link if their sets of shingles share ``percent`` of their union.  Such a
pair also shares ``percent`` of either set, so a text most of whose shingles
stand nowhere else can't link, and is dropped before any pair is formed.

The rest goes into an index of shingles, rare ones first, where each set stands
only in the lists of its first shingles.  The lists are used through the
relations between sets:

* each set is first compared with the hub it shares most lists with, a set
  whose shingles are the most common ones; most copies of one text link there;
* a set takes over the answers of the sets it is linked with: those in one group
  already are never compared again, whatever lists they share;
* of the others, a list compares only blocks of like size, and skips pairs whose
  positions leave too few shingles for a link.

Equal sets are one node from the start, so copies are never paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.shingles import mixed, shingle_sets
from kestrel.operators.components import connected_components
from kestrel.operators.materialize import materialize, release_shuffles
from kestrel.session import shuffle_partitions

#: Shingles of one range of hashes, which one task compares.
RANGE_SHINGLES = 1_000_000
#: Shingles, and texts, of which a task asks at once.
ASKED_SHINGLES, ASKED_TEXTS = 250_000, 60_000
NOBODY = 0xFFFF


def _set_id(hashes: np.ndarray) -> int | None:
    if not len(hashes):
        return None
    return int(mixed(hashes.sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def with_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id) for all documents; equal sets share a set_id, empty ones have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _set_id(s)) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in rows], pa.int64()),
                                              pa.array([i for _, i in rows], pa.int64())],
                                             ["doc_id", "n_shingles", "set_id"])
    return docs.select(F.col("doc_id").cast("long"), "text") \
               .mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _questions(sets: list[np.ndarray], ids: list[int], n_ranges: int) -> Iterator[tuple]:
    """For each range of hashes, the shingles of these sets of which others have to tell.

    A shingle that several of these sets hold is known to be shared.  It is
    asked for once, without an owner, and its owners get it in range -1, so
    that a shingle of very many texts doesn't gather in one task.
    """
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    known = ~(new & np.concatenate([new[1:], [True]]))
    ids = np.array(ids, np.int64)

    def row(number: int, owner: np.ndarray, hashes: np.ndarray) -> tuple:
        present = np.unique(owner[owner != NOBODY])
        return number, ids[present].tobytes(), present.tobytes(), owner.tobytes(), hashes.tobytes()

    if known.any():
        yield -1, None, None, owner[known].tobytes(), hashes[known].tobytes()
    asked, owner = hashes[new], np.where(known, np.uint16(NOBODY), owner)[new]
    ranges = ((asked >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    borders = np.append(np.flatnonzero(np.diff(ranges, prepend=ranges[0] + np.uint64(1))), len(ranges))
    for a, b in zip(borders[:-1], borders[1:]):
        yield row(int(ranges[a]), owner[a:b], asked[a:b])


def _answers(asked: pa.Table) -> pa.Table:
    """Of one range, the shared shingles for each group of sets that asked.

    What a group knows by itself passes unchanged.
    """
    if asked.column("range")[0].as_py() < 0:
        return asked.select(["asker", "ids", "sizes", "owners", "hashes"])
    asked = asked.sort_by("asker")  # copies of a set then count where they do in all other ranges
    ids, owners, hashes, askers, at = [], [], [], [], 0
    for k, row in enumerate(zip(*(asked.column(c) for c in ("ids", "present", "owners", "hashes")))):
        own, present, owner, found = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, ("i8", "u2", "u2", "u8")))
        place = np.searchsorted(present, owner)
        owners.append(np.where(owner == NOBODY, -1, place + at))
        ids.append(own)
        hashes.append(found)
        askers.append(np.full(len(found), k))
        at += len(own)
    local = np.concatenate([np.frombuffer(v.as_buffer(), "u2") for v in asked.column("owners")])
    ids, owners, hashes, askers = map(np.concatenate, (ids, owners, hashes, askers))
    first = np.zeros(len(ids) + 1, bool)
    first[np.unique(ids, return_index=True)[1]] = True
    kept = np.flatnonzero((owners < 0) | first[owners])
    kept = kept[np.argsort(hashes[kept], kind="stable")]
    same = hashes[kept][1:] == hashes[kept][:-1]
    shared = np.zeros(len(hashes), bool)
    shared[kept[1:][same]] = shared[kept[:-1][same]] = True
    found = np.flatnonzero(shared & (owners >= 0))
    groups, starts = np.unique(askers[found], return_index=True)
    parts = [found[a:b] for a, b in zip(starts, [*starts[1:], len(found)])]
    nothing = pa.nulls(len(groups), pa.binary())
    return pa.table({"asker": asked.column("asker").take(pa.array(groups, pa.int64())), "ids": nothing, "sizes": nothing,
                     "owners": pa.array([local[p].tobytes() for p in parts], pa.binary()),
                     "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary())})


def _assembled(answers: pa.Table, percent: int) -> pa.Table:
    """The sets of one asker that share enough of their shingles."""
    names = {"ids": "i8", "sizes": "i4", "owners": "u2", "hashes": "u8"}
    columns = {c: np.concatenate([np.frombuffer(v.as_buffer(), t) for v in answers.column(c) if v.is_valid] or [np.zeros(0, t)])
               for c, t in names.items()}
    ids, sizes, owners, hashes = columns.values()
    counts = np.bincount(owners, minlength=len(ids))
    enough = np.flatnonzero(100 * counts >= percent * sizes.astype(np.int64))
    kept = np.isin(owners, enough)
    order = np.argsort(owners[kept], kind="stable")
    offsets = np.append(0, np.cumsum(counts[enough]))
    return pa.table({"set_id": ids[enough], "n": sizes[enough], "shared": pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(hashes[kept][order].view(np.int64)))})


def _shared_shingles(docs: DataFrame, n_ranges: int, percent: int) -> DataFrame:
    """(set_id, n, shared) of the sets that share enough of their shingles with any others."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets, their known shingles, and the questions about open ones."""
        seen, held, ids, size = set(), [], [], 0
        task = TaskContext.get().partitionId().to_bytes(8, "little")

        def questions() -> pa.RecordBatch:
            sizes, own = np.array([len(s) for s in held], np.int32).tobytes(), np.array(ids, np.int64).tobytes()
            # Named by its sets and their order, so that no other sets ever take its answers.
            asker = int.from_bytes(hashlib.blake2b(task + own, digest_size=8).digest(), "little", signed=True)
            rows = [(asker, -2, own, None, None, None, sizes)]
            rows += [(asker, *row, None) for row in _questions(held, ids, n_ranges)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for one in shingle_sets(batch.column(0)):
                set_id = _set_id(one)
                if set_id is None or set_id in seen:
                    continue
                seen.add(set_id)
                held.append(one)
                ids.append(set_id)
                size += len(one)
                if size >= ASKED_SHINGLES or len(ids) >= ASKED_TEXTS:
                    yield questions()
                    held, ids, size = [], [], 0
        if held:
            yield questions()

    schema = pa.schema([("asker", pa.int64()), ("range", pa.int32()), *((c, pa.binary()) for c in (
        "ids", "present", "owners", "hashes", "sizes"))])
    asked = docs.select("text").mapInArrow(ask, "asker long, range int, ids binary, present binary, owners binary, "
                                                "hashes binary, sizes binary")
    # Sets travel with their questions: a second reading could meet the texts in another order.
    found = (asked.withColumn("own", F.when(F.col("range") < 0, F.col("asker"))).groupBy("range", "own")
                  .applyInArrow(_answers, "asker long, ids binary, sizes binary, owners binary, hashes binary")
                  .groupBy("asker").applyInArrow(lambda rows: _assembled(rows, percent), "set_id long, n int, shared array<long>"))
    # Of the copies of a set, from several tasks, one has all its shared shingles.
    return found.groupBy("set_id").agg(F.first("n").alias("n"), F.max_by("shared", F.size("shared")).alias("shared"))


def _index(sets: DataFrame, need: Column) -> DataFrame:
    """The lists of the index: (list, set_id, n, place, weight, shingles), rare shingles placed first.

    Shingles that stand in exactly the same sets make one list, used at the
    place of the first of them.
    """
    single = sets.select("set_id", "n", F.explode("shared").alias("shingle"))
    # Shingles shared only with sets that were dropped stand nowhere else any more.
    count = single.groupBy(F.col("shingle").alias("s")).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # The shingles of no other set come first; a link needs one of the first n - need + 1.
    whole = Window.partitionBy("set_id")
    alone = F.col("n") - F.count("*").over(whole)
    entries = materialize(
        single.join(count, F.col("shingle") == F.col("s"))
              .withColumn("place", alone + F.row_number().over(whole.orderBy("texts", "shingle")) - 1)
              .withColumn("weight", F.sum("texts").over(whole) / F.col("n"))
              .where(F.col("place") <= F.col("n") - need)
              .select("set_id", "n", "shingle", F.col("place").cast("int").alias("place"), "weight"), "index_entries")
    members = [F.bit_xor(F.xxhash64(F.lit(k), "set_id")) for k in (1, 2)]
    lists = (entries.groupBy(F.col("shingle").alias("s")).agg(F.xxhash64(*members).alias("list"), F.count(F.lit(1)).alias("sets"))
                    .where("sets > 1").drop("sets"))
    return (entries.join(lists, F.col("shingle") == F.col("s")).groupBy("list", "set_id")
                   .agg(F.first("n").alias("n"), F.min("place").alias("place"), F.first("weight").alias("weight"),
                        F.count(F.lit(1)).alias("shingles")))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"s_{x}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
                 .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _hub_pairs(index: DataFrame) -> DataFrame:
    """Each set with the hub of most of its lists."""
    hubs = index.groupBy(F.col("list").alias("s")) \
                .agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("b"))
    votes = (index.join(hubs, F.col("list") == F.col("s")).where("set_id <> b")
                  .groupBy(F.col("set_id").alias("a"), "b").agg(F.sum("shingles").alias("lists")))
    return votes.groupBy("a").agg(F.max(F.struct("lists", "b"))["b"].alias("b"))


def _open_pairs(index: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs in a common list that are in different groups and may still link."""
    # Sets that can link differ in size by less than one block.
    block = F.floor(F.log("n") / F.log(F.lit(100.0 / percent)) + 1e-9)
    entries = (index.join(groups, F.col("set_id") == F.col("node"), "left")
                    .withColumn("component", F.coalesce("component", "set_id")).withColumn("block", block)
                    .select("list", "set_id", "n", "place", "component", "block"))
    mixed_lists = entries.groupBy(F.col("list").alias("s")) \
                         .agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 <> c2").select("s")
    entries = materialize(entries.join(mixed_lists, F.col("list") == F.col("s")).drop("s"), "open_lists")
    # First which groups meet in which blocks, then only their members.
    cells = entries.groupBy("list", "block", "component").agg(F.min("n").alias("least"), F.max(F.col("n") - F.col("place")).alias("room"))
    near = cells.select("list", F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("block"),
                        F.col("block").alias("block_a"), F.col("component").alias("component_a"),
                        F.col("least").alias("least_a"), F.col("room").alias("room_a"))
    order = ((F.col("component_a") < F.col("component"))
             | ((F.col("component_a") > F.col("component")) & (F.col("block_a") < F.col("block"))))
    # Whole groups are skipped if even their best places leave too few shingles.
    enough = (100 + percent) * F.least("room", "room_a") >= percent * (F.col("least") + F.col("least_a"))
    meeting = near.join(cells, ["list", "block"]).where(order & enough) \
                  .select("list", "block", "component", "block_a", "component_a")
    first = entries.select("list", F.col("block").alias("block_a"), F.col("component").alias("component_a"),
                           F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    n_a, n_b = F.col("n_a"), F.col("n")
    left = F.least(n_a - F.col("place_a"), n_b - F.col("place"))
    return (meeting.join(first, ["list", "block_a", "component_a"])
                   .join(entries, ["list", "block", "component"])
                   .where((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
                          & ((100 + percent) * left >= percent * (n_a + n_b)))
                   .select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each of the documents (doc_id, text).

    ``component_id`` is the least doc_id that links lead to, the document's own
    included.  Null and empty texts have no shingles and link with nothing.
    Rows that repeat a doc_id are texts of their own.  A component without any
    doc_id has a null component_id.  Equal 64-bit hashes count as equal shingles.
    ``docs`` is read twice and must give the same rows, in any order.
    """
    sized = materialize(with_sets(docs), "text_sets")
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    n_ranges = max(shuffle_partitions(docs.sparkSession), total // RANGE_SHINGLES + 1)
    need = F.ceil(F.col("n") * percent / 100).cast("int")
    sets = materialize(_shared_shingles(docs, n_ranges, percent), "shared_shingles")
    release_shuffles(docs.sparkSession)  # those of all shingles are the largest
    index = materialize(_index(sets, need), "shingle_index")
    release_shuffles(docs.sparkSession)
    copies = materialize(_linked(_hub_pairs(index), sets, percent), "hub_links")
    others = _linked(_open_pairs(index, connected_components(copies), percent), sets, percent)
    groups = connected_components(copies.union(others))
    named = (sized.join(groups, F.col("set_id") == F.col("node"), "left")
                  .withColumn("group", F.coalesce("component", "set_id")).select("doc_id", "n_shingles", "group"))
    least = named.where("group is not null").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("least"))
    return (named.join(least, F.col("group") == F.col("g"), "left")
                 .select("doc_id", "n_shingles",
                         F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")))
