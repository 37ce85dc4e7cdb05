"""Which tokens of two tokenizers cover the same text, and how often their ids meet.

Both tokenizers cut the bytes of a text.  Where both end a token, the text can be
cut for both, and the tokens between two such cuts form a group.  The cuts are
found by divide and conquer: look for a common end near the middle, go on with
both halves, and stop where an interval has none.

Neither tokenizer continues a token across a single space between two other
characters, so every such space starts a group.  Documents are handled in blocks,
and a block aligns each distinct word once.  It also lists each pair of ids that
it links once, with the number of its documents that do, so that counting pairs
over all documents moves few rows, however common a pair is.
"""

from __future__ import annotations

import base64
import functools
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm import files
from kestrel.llm.rows import arrow_schema
from kestrel.llm.segments import ranges
from kestrel.operators.materialize import materialize

#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters of the documents of a block, and of the words that are encoded at once.
BLOCK_CHARS, ENCODED_CHARS = 3_000_000, 1_000

_WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: A text in which some space doesn't start a word.
_ODD_SPACES = r"^ | $|[\s\pZ\x0b\x1c-\x1f\x85] | [\s\pZ\x0b\x1c-\x1f\x85]"
#: A word that ends in a blank, as the last word of a text may.
_BLANK_END = r"[\s\pZ\x0b\x1c-\x1f\x85]$"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: A pair of ids that ``docs`` documents of a block link.  Pairs are numbered from 0; number -1 names the block's file.
_PAIRS = "block long, at int, file string, a int, b int, docs long"
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups string")


def cuts(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """For each group in order, the numbers of tokens of A and B up to its end.

    Takes the ascending end offsets of all tokens; the last ones must be equal.
    """
    found, spans = [], [(0, len(ends_a), 0, len(ends_b))] if ends_a else []
    while spans:
        first_a, last_a, first_b, last_b = spans.pop()
        if last_a - first_a > 1 and last_b - first_b > 1:
            below = (first_a + last_a - 2) // 2
            above = below + 1
            # Ends before the interval's own, from the middle outwards.
            while below >= first_a or above < last_a - 1:
                for at in (below, above):
                    if first_a <= at < last_a - 1:
                        same = bisect_left(ends_b, ends_a[at], first_b, last_b - 1)
                        if ends_b[same] == ends_a[at]:
                            break
                else:
                    below, above = below - 1, above + 1
                    continue
                spans += (at + 1, last_a, same + 1, last_b), (first_a, at + 1, first_b, same + 1)
                break
            else:
                found.append((last_a, last_b))
        else:
            found.append((last_a, last_b))
    return found


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values (from 0 up) in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values up to each end, from the end before it."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where each text's words end, all words as positions, and the distinct words."""
    found = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, _ODD_SPACES))
                         .to_numpy(zero_copy_only=False))
    if len(odd):
        split = [_WORD_START.split(text) if text else [] for text in texts.take(pa.array(odd)).to_pylist()]
        source = np.arange(len(texts))
        source[odd] = len(texts) + np.arange(len(odd))
        found = pa.concat_arrays([found, pa.array(split, found.type)]).take(pa.array(source))
    words = found.flatten().dictionary_encode()
    return (np.cumsum(found.value_lengths().to_numpy().astype(np.int64)),
            words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist())


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, rank_file: str, piece_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        self.ids = max(len(self.bytes_a), len(pieces))
        self.listed = pa.array([f"{k}{sign}" for sign in (",", "|", ";", "") for k in range(self.ids)])

    def encode(self, words: list[str]) -> tuple[list[int], list[int], list[int]]:
        """The ids of both tokenizers for words in a row, and which words one of them changes.

        Changed words, which have no ids, are found by halving the row.
        """
        text = " ".join(words)
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if b"".join([self.bytes_a[k] for k in a]) == (" " + text).encode() == b"".join([self.bytes_b[k] for k in b]):
            return a, b, []
        if len(words) == 1:
            return [], [], [0]
        half = len(words) // 2
        first, second = self.encode(words[:half]), self.encode(words[half:])
        return first[0] + second[0], first[1] + second[1], first[2] + [half + k for k in second[2]]

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for the words in a row, groups as in :func:`cuts`, each group's word, and changed words.

        A blank at a word's end would join the space before the next word, so such a word is the last of those
        that are encoded at once.
        """
        listed = pa.array(words, pa.string())
        sizes = pc.binary_length(listed).to_numpy().astype(np.int64) + 1
        first = np.diff(np.cumsum(sizes) // ENCODED_CHARS, prepend=-1) != 0
        first[1:] |= pc.match_substring_regex(listed, _BLANK_END).to_numpy(zero_copy_only=False)[:-1]
        starts = np.flatnonzero(first).tolist()
        found, at = [], np.zeros(2, np.int64)
        for start, end in zip(starts, [*starts[1:], len(words)]):
            a, b, changed = self.encode(words[start:end])
            a, b, changed = np.array(a, np.int64), np.array(b, np.int64), np.array(changed, np.int64)
            ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
            groups = np.array(cuts(ends_a.tolist(), ends_b.tolist()), np.int64).reshape(-1, 2)
            # Changed words are empty, so an end is that of the first word that reaches it.
            reached = sizes[start:end].copy()
            reached[changed] = 0
            word = np.searchsorted(np.cumsum(reached), ends_a[groups[:, 0] - 1])
            found.append((a.astype(np.int32), b.astype(np.int32), groups + at, word + start, changed + start))
            at = at + (len(a), len(b))
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip((none, none, none.reshape(0, 2), none, none), *found))

    def block(self, doc_ids: pa.Array, texts: pa.Array) -> tuple[pa.RecordBatch, tuple[np.ndarray, ...]]:
        """All about a block but its pairs, as one row of lists, and the pairs' a, b and number of documents.

        A document whose text a tokenizer changes has no words.
        """
        doc_ends, words, distinct = words_of(texts)
        a, b, groups, word, changed = self.align(distinct)
        doc = np.repeat(np.arange(len(texts)), np.diff(doc_ends, prepend=0))
        if len(changed):
            whole = np.ones(len(texts), bool)
            whole[doc[np.isin(words, changed)]] = False
            doc, words = doc[whole[doc]], words[whole[doc]]
            doc_ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
        group_a, group_b = groups.T
        sizes_a, sizes_b = np.diff(group_a, prepend=0), np.diff(group_b, prepend=0)
        per_word = lambda values: np.bincount(word, values, len(distinct)).astype(np.int64)

        # Links between the distinct ids of each group, with how many tokens have them.
        held = []
        for ids, in_group in ((a, sizes_a), (b, sizes_b)):
            coded = np.sort(np.repeat(np.arange(len(word)), in_group) << 32 | ids)
            first = np.flatnonzero(np.diff(coded, prepend=-1))
            held.append((coded[first] >> 32, coded[first] & 0xFFFFFFFF, np.diff(first, append=len(coded))))
        (of_a, id_a, times_a), (of_b, id_b, times_b) = held
        many = np.bincount(of_b, minlength=len(word))
        other = ranges((np.cumsum(many) - many)[of_a], many[of_a])
        pairs, links = np.unique(np.repeat(id_a, many[of_a]) << 32 | id_b[other], return_inverse=True)
        lengths = np.bincount(np.repeat(word[of_a], many[of_a]), minlength=len(distinct))
        link_ends = np.cumsum(lengths)

        # Every document counts once for each pair that it links.
        in_doc = _distinct(doc << 32 | words)
        at = in_doc & 0xFFFFFFFF
        linked = _distinct(np.repeat(in_doc >> 32, lengths[at]) << 32 | links[ranges((link_ends - lengths)[at], lengths[at])])
        docs = np.bincount(linked & 0xFFFFFFFF, minlength=len(pairs))
        columns = {
            "doc_ids": doc_ids, "doc_ends": doc_ends, "words": words, "n_a": per_word(sizes_a), "n_b": per_word(sizes_b),
            "n_groups": per_word(None), "n_links": per_word(sizes_a * sizes_b),
            "groups": self._listed(a, b, group_a, group_b, word, len(distinct)), "link_ends": link_ends, "links": links,
            "times": np.repeat(times_a, many[of_a]) * times_b[other]}
        row = {name: _lists([len(values)], pa.array(values)) for name, values in columns.items()}
        return pa.RecordBatch.from_pydict(row), (pairs >> 32, pairs & 0xFFFFFFFF, docs)

    def _listed(self, a, b, group_a, group_b, word, n_words: int) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each word."""
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[group_a - 1], sign_b[group_b - 1] = 1, np.where(np.diff(word, append=-1), 3, 2)
        coded = np.empty(len(a) + len(b), np.int64)
        before_a = np.concatenate([[0], group_b[:-1]]) if len(group_b) else group_b
        coded[np.arange(len(a)) + np.repeat(before_a, np.diff(group_a, prepend=0))] = sign_a * self.ids + a
        coded[np.arange(len(b)) + np.repeat(group_a, np.diff(group_b, prepend=0))] = sign_b * self.ids + b
        ends = np.cumsum(np.bincount(word, np.diff(group_a + group_b, prepend=0), n_words)).astype(np.int64)
        return pc.binary_join(_lists(ends, self.listed.take(pa.array(coded))), "")


@functools.cache
def aligner(rank_file: str, piece_file: str) -> Aligner:
    return Aligner(rank_file, piece_file)


def _documents(block: pa.RecordBatch, counts: np.ndarray, best: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Rows of ``_ALIGNED`` from a block and the counts of its pairs."""
    value = {name: block[name].values for name in block.schema.names}
    ends, words, links, times, link_ends = (value[name].to_numpy() for name in (
        "doc_ends", "words", "links", "times", "link_ends"))
    of_word = [value[name].to_numpy() for name in ("n_a", "n_b", "n_groups", "n_links")] + [
        _sums(of_pair[links] * times, link_ends) for of_pair in (best, counts)]
    groups = pc.binary_join(_lists(ends, value["groups"].take(value["words"])), ";")
    return pa.RecordBatch.from_arrays([value["doc_ids"], *(pa.array(_sums(v[words], ends), pa.int64()) for v in of_word),
                                       groups], schema=schema)


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of two tokenizers in the documents (doc_id, text).

    A has the byte-level vocabulary of ``rank_file`` (a token in base64 and its
    rank per line), B is the SentencePiece model ``piece_file``.  A sees a space before the text, as B does by itself.  Returns for each row
    doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B token
    in one group), n_best (links whose pair of ids is the most common one of its
    A id), count_sum (over links, how many documents link their pair of ids), and
    groups: the ids as ``a1,a2|b1;a3|b2,b3``.

    A pair is most common if no other pair of its A id is linked in more
    documents.  Texts that are null or empty, or that a tokenizer doesn't give
    back unchanged, have no tokens.  Rows that repeat count each.
    """
    folder = files.shared_folder(docs.sparkSession, "aligned")
    pair_schema, aligned_schema = arrow_schema(_PAIRS), arrow_schema(_ALIGNED)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, number, held, size = aligner(rank_file, piece_file), TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            row, pairs = found.block(*(rows[k].combine_chunks() for k in (0, 1)))
            file, stream = files.create(folder, ".arrow")
            with stream, pa.ipc.new_stream(stream, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(row)
            n = len(pairs[0])
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, number)), pa.array(np.arange(-1, n, dtype=np.int32)),
                pa.array([file] + [None] * n, pa.string()),
                *(pa.array(np.concatenate([[0], values]), f.type) for values, f in zip(pairs, list(pair_schema)[3:]))],
                schema=pair_schema)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            part = (size + np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64))) // BLOCK_CHARS
            batch = pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])
            start = 0
            # The document that reaches a block's size is its last.
            for end in (np.flatnonzero(np.diff(part, prepend=0)) + 1).tolist():
                held.append(batch.slice(start, end - start))
                yield block()
                number, held, start = number + 1, [], end
            held.append(batch.slice(start))
            size = sum(pc.sum(pc.utf8_length(b.column(1))).as_py() or 0 for b in held)
        if sum(map(len, held)):
            yield block()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks follow each other, each with its file before the counts of its pairs."""
        file, held = None, []

        def documents() -> pa.RecordBatch:
            counted = pa.Table.from_batches(held)
            with files.open_ranges(file) as stream, pa.ipc.open_stream(stream) as reader:
                return _documents(reader.read_next_batch(), counted["count"].to_numpy(), counted["best"].to_numpy(), aligned_schema)
        for batch in batches:
            firsts = np.flatnonzero(batch["at"].to_numpy() < 0).tolist()
            for start, end in zip([0, *firsts], [*firsts, len(batch)]):
                if start in firsts and end > start:
                    if file:
                        yield documents()
                    file, held = batch["file"][start].as_py(), []
                    start += 1
                held.append(batch.select(["count", "best"]).slice(start, end - start))
        if file:
            yield documents()

    pairs = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _PAIRS), "aligned_pairs")
    linked = pairs.where("at >= 0")
    counts = linked.groupBy("a", "b").agg(F.sum("docs").alias("count")) \
                   .withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("long"))
    counted = linked.join(counts, ["a", "b"]).select("block", "at", F.lit(None).cast("string").alias("file"), "count", "best")
    heads = pairs.where("at < 0").select("block", "at", "file", F.lit(0).cast("long"), F.lit(0).cast("long"))
    return counted.union(heads).repartition("block").sortWithinPartitions("block", "at").mapInArrow(collect, _ALIGNED)
