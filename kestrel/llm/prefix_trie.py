"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A turn is known by a code, a hash of its role and text, so only codes are moved.
Conversations are sorted by their codes into ranges, and each range builds a
ternary search tree over small numbers that stand for its codes.  A node lies
within one range, unless it is an opening of the first or the last conversation
there.  Those few nodes are merged afterwards, in order, in one pass that holds a
single path; all others are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.rows import arrow_schema, batches
from kestrel.operators.materialize import materialize
from kestrel.session import shuffle_partitions

#: Turns of a range that are held in memory at once; a longer range is built in several trees.
HELD_TURNS = 500_000
CODE_BYTES = 16

#: Characters of a text that order turns with equal numbers and roles.
TIED_CHARS = 64

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: ``parent_part`` names a parent whose least conv_id is not known yet.
_TREE = NODE + (", parent_part long, part long, code binary, words long, ends string")
_MERGED = NODE + ", parent_part long, parts array<long>"


def turn_code(role: Column, text: Column) -> Column:
    """struct(code, words) of a turn; a null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    return F.struct(F.substring(digest, 1, CODE_BYTES).alias("code"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def coded_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's coded turns, ordered by turn, null first.

    Rows that share a turn number are all kept, in the order of role and of the
    text's start.
    """
    at = F.struct("turn", "role", F.substring("text", 1, TIED_CHARS)).alias("at")
    coded = turns.select("conv_id", at, turn_code(F.col("role"), F.col("text")).alias("coded"))
    return coded.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "coded"))), lambda x: x["coded"]).alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of numbers; a node is a position in its lists.

    Node 0 is the root, the empty sequence.  A node's children hang below
    ``child`` as a binary tree of ``less`` and ``more``.
    """

    def __init__(self):
        self.number, self.parent, self.depth = [-1], [-1], [0]
        self.less, self.more, self.child = [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> int:
        """The node at which a sequence ends; missing nodes are added behind all others."""
        number, less, more, child = self.number, self.less, self.more, self.child
        at = 0
        for wanted in sequence:
            links, key, node = child, at, child[at]
            while node >= 0 and number[node] != wanted:
                links, key = (less if wanted < number[node] else more), node
                node = links[key]
            if node < 0:
                node = links[key] = len(number)
                number.append(wanted)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for empty in (less, more, child):
                    empty.append(-1)
            at = node
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians(count: int) -> Iterator[int]:
    """0 .. count - 1, the middle before either half, so that sorted sequences make a balanced tree."""
    spans = [(0, count)]
    while spans:
        start, end = spans.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += (middle + 1, end), (start, middle)


def _joined(conv_ids: list[int]) -> str:
    return ",".join(map(str, conv_ids))


def tree_rows(conversations: pa.Table, first_part: int) -> Iterator[tuple]:
    """The nodes of sorted conversations (conv_id, turns) as rows of ``_TREE``.

    Openings of the first and the last conversation may go on in a neighbouring
    range.  They are numbered from ``first_part`` on, parents first, and count
    only what hangs below them besides other such openings.
    """
    conv_ids = conversations["conv_id"].to_pylist()
    turns = conversations["turns"].combine_chunks()
    codes, words = (turns.flatten().field(k) for k in (0, 1))
    found = codes.dictionary_encode()
    order = pc.sort_indices(found.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    numbers = rank[found.indices.to_numpy()]
    words_of = np.zeros(len(order) + 1, np.int64)  # the last one is for the root, number -1
    words_of[numbers] = words.to_numpy()
    sorted_codes = found.dictionary.take(order).to_pylist() + [b""]
    starts, numbers, words_of = turns.offsets.to_numpy() - turns.offsets[0].as_py(), numbers.tolist(), words_of.tolist()

    tree, end_of = SearchTree(), [0] * len(conv_ids)
    for k in medians(len(conv_ids)):
        end_of[k] = tree.insert(numbers[starts[k]:starts[k + 1]])
    ends: list[list[int]] = [[] for _ in tree.number]
    for node, conv_id in zip(end_of, conv_ids):
        ends[node].append(conv_id)
    part = {node: first_part + k for k, node in enumerate(dict.fromkeys(tree.path(end_of[0]) + tree.path(end_of[-1])))}

    least = [own[0] if own else None for own in ends]
    members = [len(own) for own in ends]
    children, leaves, saved = ([0] * len(ends) for _ in range(3))
    for node in range(len(ends) - 1, 0, -1):  # a parent stands before its children
        up = tree.parent[node]
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if node not in part:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * words_of[tree.number[node]]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node, own in enumerate(ends):
        up, number = tree.parent[node], tree.number[node]
        known = (least[node], tree.depth[node], None if up in part or up < 0 else least[up], members[node],
                 children[node], leaves[node], saved[node])
        if node in part:
            yield *known, None, part.get(up), part[node], sorted_codes[number], words_of[number], _joined(own)
        else:
            yield *known, hashlib.sha256(_joined(own).encode()).hexdigest(), part.get(up), None, None, None, None


class _Open:
    """A node whose parts are still arriving."""

    def __init__(self, row: dict, parent: _Open | None):
        self.row, self.parent, self.parts, self.ends, self.any_end = row, parent, [], hashlib.sha256(), False
        self.total = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
        self.least = row["conv_id"]

    def add(self, row: dict) -> None:
        self.parts.append(row["part"])
        self.least = min(self.least, row["conv_id"])
        for name in self.total:
            self.total[name] += row[name]
        if row["ends"]:
            self.ends.update(("," * self.any_end + row["ends"]).encode())
            self.any_end = True

    def close(self) -> tuple:
        total = self.total
        total["n_leaves"] = total["n_leaves"] or 1
        total["saved_tokens"] += (total["n_convs"] - 1) * self.row["words"]
        if self.parent:
            above = self.parent.total
            above["n_children"] += 1
            above["n_leaves"] += total["n_leaves"]
            above["saved_tokens"] += total["saved_tokens"]
        return (self.least, self.row["depth"], None, *total.values(), self.ends.hexdigest(),
                self.parent and self.parent.parts[0], self.parts)


def merged_rows(parts: Iterator[dict]) -> Iterator[tuple]:
    """Whole nodes from parts of ``_TREE`` in ascending order, as rows of ``_MERGED``."""
    path: list[_Open] = []
    for row in parts:
        depth = row["depth"]
        if len(path) <= depth or path[depth].row["code"] != row["code"]:
            while len(path) > depth:
                yield path.pop().close()
            path.append(_Open(row, path[-1] if path else None))
        path[depth].add(row)
    while path:
        yield path.pop().close()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations (conv_id, turns) of :func:`coded_turns`.

    A node is an opening that some conversations, its members, share; the root is
    the empty one.  Returns conv_id (the least member), depth (number of turns),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (words that need not be stored again
    when the subtree's turns are stored once), and ends_sha256 (digest of the
    decimal conv_ids, ascending and joined by commas, of members that end there).

    Conversations without turns end at the root.  Every row counts as a conversation
    of its own, also where conv_ids repeat; rows without conv_id are left out.
    Without conversations there are no nodes.  A conversation's codes are
    held together in memory, 16 bytes a turn, but not all conversations with one
    opening.
    """
    spark = conversations.sparkSession
    known = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce("turns", F.array()).alias("turns"))
    ranged = known.repartitionByRange(shuffle_partitions(spark), "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    tree_schema, merged_schema = map(arrow_schema, (_TREE, _MERGED))

    def build(sorted_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_part, held, size = TaskContext.get().partitionId() << 40, [], 0

        def built() -> Iterator[pa.RecordBatch]:
            return batches(tree_rows(pa.Table.from_batches(held), first_part), tree_schema)
        for batch in sorted_rows:
            held.append(batch)
            size += len(batch) + len(batch.column(1).flatten())
            if size >= HELD_TURNS:
                yield from built()
                # Two openings have at most as many nodes as the tree has turns, and two roots.
                first_part, held, size = first_part + size + 2, [], 0
        if held:
            yield from built()

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(merged_rows(row for batch in parts for row in batch.to_pylist()), merged_schema)

    trees = materialize(ranged.mapInArrow(build, _TREE), "trie_ranges")
    # At most two conversations' openings for each range.
    parts = trees.where("part is not null").repartition(1).sortWithinPartitions("part")
    merged = materialize(parts.mapInArrow(merge, _MERGED), "trie_borders")
    least = merged.select(F.explode("parts").alias("parent_part"), F.col("conv_id").alias("least"))
    nodes = trees.where("part is null").select(*merged.columns[:-1]).union(merged.drop("parts"))
    return nodes.join(least, "parent_part", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "least")).select(*merged.columns[:-2])
