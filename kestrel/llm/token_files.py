"""Token ids of all documents in binary files, in ascending order of doc_id.

Each file is a shard of documents with a grammar of its own (see ``grammar``):

* ``TOKENS1\\n`` and the length of a JSON header, as an unsigned 64-bit integer,
* the header: type, position and size of each array,
* the arrays: ids of the documents, their numbers of tokens and of symbols, the
  rules, the expansion lengths, and the symbols.

All numbers are little-endian.  The table of files says how many ids come before
each file, which gives every document its place in the whole sequence.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import files
from kestrel.llm.grammar import Grammar, compress, expand_range
from kestrel.llm.segments import SegmentTable, id_lists
from kestrel.llm.zips import read_at
from kestrel.operators.materialize import materialize
from kestrel.session import shuffle_partitions

MAGIC = b"TOKENS1\n"
#: A shard is closed after this many ids.
SHARD_TOKENS = 2_000_000
#: Ids of whole documents that are decoded at once.
READ_TOKENS = 1_000_000
#: Documents that are encoded at once.
ENCODED_DOCS = 500
#: Runs of letters whose ids are kept; more of them start a new table.
MAX_RUNS = 100_000
#: Letters of which most words consist: those of ASCII and Latin-1.
LETTERS = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha()]


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class WordCodec:
    """Encodes with a tokenizers file, loaded once per Python process.

    Where the tokenizer drops white space, so that no token reaches across it,
    each distinct word is encoded once.  Words of plain letters go straight to
    the tokenizer's model, in the form its other steps would give them.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        probe = "Be, 'tis 12 \n\n (re)ad -- it's  é́ x "
        self.by_word = self._ids([probe])[0] == [i for ids in self._ids(_words(probe)) for i in ids]
        self.forms = {ord(c): form for c in LETTERS if (form := self._form(c))}
        self.plain = re.compile(f"([{''.join(map(chr, self.forms)) or '^'}]+)([,.]?)")
        self.runs: dict[str, list[int]] = {}
        self.table = SegmentTable(self._word_ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _form(self, letter: str) -> str | None:
        """What the model gets for a letter, if a run of letters stays in one piece."""
        steps = self.tokenizer
        split = lambda text: [p for p, _ in steps.pre_tokenizer.pre_tokenize_str(
            steps.normalizer.normalize_str(text) if steps.normalizer else text)]
        one, run = split(letter), split(f"a{letter}{letter}z")
        return one[0] if len(one) == 1 and run == [f"a{one[0] * 2}z"] else None

    def _run_ids(self, run: str) -> list[int]:
        form = run.translate(self.forms)
        if (ids := self.runs.get(form)) is None:
            ids = self.runs[form] = [token.id for token in self.tokenizer.model.tokenize(form)]
        return ids

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        if len(self.runs) > MAX_RUNS:
            self.runs.clear()
        found, rest = [], []
        signs = {"": [], ",": self._ids([","])[0], ".": self._ids(["."])[0]}
        for word in words:
            plain = self.plain.fullmatch(word)
            found.append(self._run_ids(plain[1]) + signs[plain[2]] if plain else None)
            if not plain:
                rest.append(word)
        others = iter(self._ids(rest))
        return [next(others) if ids is None else ids for ids in found]

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.by_word:
            return id_lists(texts, _words, self.table)
        return pa.array(self._ids([t.as_py() or "" for t in texts]), pa.list_(pa.int32()))


@functools.cache
def codec(tokenizer_file: str) -> WordCodec:
    return WordCodec(tokenizer_file)


def _write(folder: str, doc_ids: list, ids: list[np.ndarray], end_id: int) -> str:
    """One file with the documents' ids, each followed by ``end_id``."""
    n_tokens = np.array([len(x) + 1 for x in ids], np.int64)
    flat = np.concatenate([part for x in ids for part in (x, [end_id])])
    symbols, grammar = compress(flat, end_id)
    covered = np.concatenate([[0], np.cumsum(grammar.symbol_lengths(symbols))])
    borders = np.searchsorted(covered, np.concatenate([[0], np.cumsum(n_tokens)]))
    wide = "<u2" if grammar.first + len(grammar.rules) <= 1 << 16 else "<u4"
    arrays = {"has_id": np.array([d is not None for d in doc_ids], "u1"),
              "doc_id": np.array([d or 0 for d in doc_ids], "<i8"), "n_tokens": n_tokens.astype("<i8"),
              "n_symbols": np.diff(borders).astype("<i8"), "rules": grammar.rules.astype("<u4"),
              "lengths": grammar.lengths.astype("<u4"), "symbols": symbols.astype(wide)}
    header, at = {"first": grammar.first}, 0
    for name, values in arrays.items():
        header[name] = [values.dtype.str, at, values.size]
        at += values.nbytes
    head = json.dumps(header).encode()
    uri, stream = files.create(folder, ".tokens")
    with stream:
        stream.write(MAGIC + len(head).to_bytes(8, "little") + head)
        for values in arrays.values():
            stream.write(values.tobytes())
    return uri


class TokenFile:
    """A file of token ids that is read by ranges."""

    def __init__(self, uri: str):
        self.file = files.open_ranges(uri)
        start = read_at(self.file, 0, len(MAGIC) + 8)
        if start[:len(MAGIC)] != MAGIC:
            raise ValueError(f"{uri} is no file of tokens")
        size = int.from_bytes(start[len(MAGIC):], "little")
        self.header = json.loads(read_at(self.file, len(start), size))
        self.data = len(start) + size
        known = self._array("has_id")
        self.doc_ids = [int(d) if k else None for d, k in zip(self._array("doc_id"), known)]
        self.ends = np.cumsum(self._array("n_tokens"))
        self.symbol_ends = np.cumsum(self._array("n_symbols"))
        self.grammar = Grammar(self.header["first"], self._array("rules").astype(np.int64).reshape(-1, 2),
                               self._array("lengths").astype(np.int64))

    def _array(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        kind, at, size = self.header[name]
        stop, width = size if stop is None else stop, np.dtype(kind).itemsize
        return np.frombuffer(read_at(self.file, self.data + at + start * width, (stop - start) * width), kind)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the symbols of the documents that hold them."""
        if start >= stop:
            return np.zeros(0, np.int64)
        a, b = np.searchsorted(self.ends, [start, stop - 1], "right")
        first = int(self.symbol_ends[a - 1]) if a else 0
        before = int(self.ends[a - 1]) if a else 0
        symbols = self._array("symbols", first, int(self.symbol_ends[b])).astype(np.int64)
        return expand_range(self.grammar, symbols, start - before, stop - before)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode (doc_id, text) and write the ids; returns the table of written files.

    The table has file, start (ids in all files before it) and n_tokens.  Null
    and empty texts have only the end id.  Documents without an id come first;
    documents that share an id follow in the order of their texts.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "part": pa.array([part], pa.int32()),
                "file": [_write(folder, doc_ids, ids, end_id)], "n_tokens": [size]})

        for batch in (b.slice(at, ENCODED_DOCS) for b in batches
                      for at in range(0, b.num_rows, ENCODED_DOCS)):
            lists = codec(tokenizer_file).encode(batch.column(1))
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            for doc_id, one in zip(batch.column(0).to_pylist(), np.split(flat, ends[:-1])):
                doc_ids.append(doc_id)
                ids.append(one)
                size += len(one) + 1
                if size >= SHARD_TOKENS:
                    yield closed()
                    part, doc_ids, ids, size = part + 1, [], [], 0
        if doc_ids:
            yield closed()

    ordered = (docs.select("doc_id", "text")
                   .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
                   .sortWithinPartitions("doc_id", "text"))
    written = materialize(ordered.mapInArrow(write, "shard int, part int, file string, n_tokens long"),
                          "token_files")
    # One row per file of millions of ids.
    return written.select("file", (F.sum("n_tokens").over(Window.orderBy("shard", "part"))
                                   - F.col("n_tokens")).alias("start"), "n_tokens")


def read_tokens(written: DataFrame) -> DataFrame:
    """All documents of the files: doc_id, start (ids before it), ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(*(c.to_pylist() for c in batch.columns)):
                source = TokenFile(uri)
                ends = np.concatenate([[0], source.ends])
                a = 0
                while a < len(source.doc_ids):
                    b = max(a + 1, int(np.searchsorted(ends, ends[a] + READ_TOKENS)) - 1)
                    ids = source.tokens(int(ends[a]), int(ends[b])).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(source.doc_ids[a:b], pa.int64()),
                        "start": pa.array(base + ends[a:b]),
                        "ids": pa.ListArray.from_arrays(pa.array(ends[a:b + 1] - ends[a], pa.int32()), pa.array(ids))})
                    a = b

    spread = written.select("file", "start").repartition(shuffle_partitions(written.sparkSession))
    return spread.mapInArrow(read, "doc_id long, start long, ids array<int>")


def crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("long")
    def checksum(rows: pa.Array) -> pa.Array:
        flat, ends = rows.flatten().to_numpy().astype("<u4"), np.cumsum(rows.value_lengths().to_numpy())
        return pa.array([zlib.crc32(one) for one in np.split(flat, ends[:-1])], pa.int64())
    return checksum(ids)
