"""Per-document averages of word vectors, with each distinct word computed once."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import segments

#: Words whose vectors are gathered at once.
GATHERED_WORDS = 10_000
#: New words whose vectors are computed at once.
NEW_WORDS = 10_000
#: A table of words that takes more memory than this starts afresh, which changes no result.
TABLE_BYTES = 160 << 20
#: What the text of a word and its number take, besides their place in the table.
WORD_BYTES = 100


class WordVectors(dict):
    """Maps each word to its number; ``vectors`` computes the rows of new words.

    Most words of a large corpus are rare and have a vector of zeros; they share
    row 0, so that memory is taken by the others alone.
    """

    def __init__(self, vectors: Callable[[list[str]], np.ndarray], width: int,
                 split: Callable[[str], list[str]] = str.split):
        super().__init__()
        self.vectors, self.width, self.split = vectors, width, split
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.row_of = np.zeros(0, np.int32)
        self.rows = np.zeros((1, self.width), np.float32)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def size(self) -> int:
        """Bytes that the table takes at most while it grows, which copies its rows."""
        return sys.getsizeof(self) + WORD_BYTES * len(self) + 2 * (self.row_of.nbytes + self.rows.nbytes)

    def _add_new(self) -> None:
        rows, row_of, size = [self.rows], [self.row_of], len(self.rows)
        for at in range(0, len(self.new), NEW_WORDS):
            found = self.vectors(self.new[at:at + NEW_WORDS]).astype(np.float32, copy=False)
            known = found.any(axis=1)
            row_of.append(np.where(known, size - 1 + np.cumsum(known), 0).astype(np.int32))
            rows.append(found[known])
            size += len(rows[-1])
        self.rows, self.row_of, self.new = np.concatenate(rows), np.concatenate(row_of), []

    def sums(self, texts: list[str]) -> np.ndarray:
        """For each text, the sum of its words' rows."""
        if self.size() > TABLE_BYTES:
            self.reset()
        words, counts = [], []
        for text in texts:
            found = self.split(text)
            words += found
            counts.append(len(found))
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._add_new()
        owner = np.repeat(np.arange(len(texts)), counts)
        total = np.zeros((len(texts), self.width))
        for at in range(0, len(codes), GATHERED_WORDS):
            texts_here, first = np.unique(owner[at:at + GATHERED_WORDS], return_index=True)
            rows = self.rows[self.row_of[codes[at:at + GATHERED_WORDS]]]
            total[texts_here] += np.add.reduceat(rows, first, axis=0, dtype=np.float64)
        return total


def text_sums(texts: pa.Array, table: WordVectors) -> np.ndarray:
    """Sums for all texts of an Arrow array; null is an empty text."""
    parts = [table.sums(held) for held in segments.slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, table.width))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    left_out: tuple[int, int] | None) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``most`` labelled documents, chosen by a hash of doc_id.

    With ``left_out`` (divisor, remainder), documents whose CRC-32 of doc_id as
    text leaves that remainder are never taken.  Documents without id, text or
    label are of no use here.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().distinct()
    if left_out:
        known = known.where(~held_out(F.col("doc_id"), *left_out))
    # The narrow side is chosen first, so that only the texts of the sample are moved.
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi") \
                  .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna() \
               .select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return rows["text"].to_pylist(), rows["label"].to_numpy().astype(np.float64)


def held_out(doc_id, divisor: int, remainder: int):
    """Whether the CRC-32 of doc_id as text leaves ``remainder``; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor == remainder, F.lit(False))
