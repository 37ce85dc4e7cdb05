"""Fingerprints of documents from the middle of the vocabulary, made with many small lexicons.

Words that stand in very many documents say little about any of them, and very
rare ones are often typing errors.  The lexicon holds the words between: those
whose inverse document frequency lies within a band.  A document's terms are its
distinct words of the lexicon, in sorted order.  Hashing all of them would tell
equal documents only, so the terms are also hashed within random subsets of the
lexicon: a change to a document leaves those subsets alone in which no changed
term lies, and the share of equal hashes tells how many terms two documents have
in common.

Subsets of one size suit documents of one length, so there are subsets with
1/2, 1/4, 1/8, ... of the lexicon, and a fingerprint holds the hashes for the two
sizes that leave it about one term per subset.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least and greatest share of documents that hold a word of the lexicon.  The lexicon
#: has at most (mean number of distinct words in a document) / least entries.
BAND = (0.0003, 0.1)
#: Random subsets of each size; a power of two.
SUBSETS = 64
#: Bytes of text whose words are looked up at once, and counts that a task holds.
TEXT_BYTES, HELD_COUNTS = 2_000_000, 1_000_000
#: A fingerprint's bytes: a hash of all terms, the size of the subsets, their hashes.
WHOLE, HASHES = 8, 9
LENGTH = HASHES + 2 * SUBSETS


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts (null: empty) in slices of about ``TEXT_BYTES``."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text with each of its distinct words, as positions in ``texts`` and in the words given third.

    A word is a string between white space in lower case, with nothing but its
    letters and digits.
    """
    strings = pc.utf8_split_whitespace(texts)
    found = strings.flatten().dictionary_encode()
    words = pc.replace_substring_regex(pc.utf8_lower(found.dictionary), r"[^\pL\pN]+", "").dictionary_encode()
    code = words.indices.to_numpy()[found.indices.to_numpy()]
    pairs = np.sort(pc.list_parent_indices(strings).to_numpy().astype(np.int64) << 32 | code)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    text, code = pairs >> 32, pairs & 0xFFFFFFFF
    some = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[code]
    return text[some], code[some], words.dictionary


class Lexicon:
    """Sorted terms, each with a random number for every way to split the lexicon into subsets."""

    def __init__(self, terms: pa.Array):
        self.terms = terms.take(pc.sort_indices(terms))
        digests = b"".join(blake2b(term.encode(), digest_size=8).digest() for term in self.terms.to_pylist())
        self.keys = np.frombuffer(digests, np.uint64)
        self.factors = np.random.default_rng(3).integers(0, 1 << 63, SUBSETS, np.uint64) * np.uint64(2) + np.uint64(1)

    def _hashes(self, text: np.ndarray, key: np.ndarray, size: np.ndarray, count: int) -> np.ndarray:
        """Hashes (1 to 255, or 0 without a term) of each text's terms in ``SUBSETS`` subsets.

        A text of size s takes subsets with 1/2^s of the lexicon.  One split of
        the lexicon has 2^s of them, so short texts need several splits.
        """
        splits = np.maximum(SUBSETS >> size, 1)[text]
        ends = np.cumsum(splits)
        split = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - splits, splits)
        text, key = np.repeat(text, splits), np.repeat(key, splits)
        bits = size[text].astype(np.uint64)
        subset = ((key * self.factors[split]) >> (np.uint64(64) - bits)).astype(np.int64) + (split << size[text])
        kept = subset < SUBSETS
        place, key = (text * SUBSETS + subset)[kept], key[kept]
        order = np.argsort(place, kind="stable")
        place, key = place[order], key[order]
        found = np.zeros(count * SUBSETS, np.uint8)
        if len(place):
            first = np.flatnonzero(np.diff(place, prepend=-1))
            rank = np.arange(len(place)) - np.repeat(first, np.diff(first, append=len(place)))
            # The terms are sorted, so equal sets give equal sums.
            total = np.add.reduceat(key * self.factors[rank % SUBSETS], first)
            found[place[first]] = (total >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
        return found.reshape(count, SUBSETS)

    def fingerprints(self, texts: pa.Array) -> list[str]:
        text, code, words = distinct_words(texts)
        row = pc.fill_null(pc.index_in(words, value_set=self.terms), -1).to_numpy()[code]
        text, row = text[row >= 0], row[row >= 0]
        order = np.lexsort((row, text))
        text, key = text[order], self.keys[row[order]]
        numbers = np.bincount(text, minlength=len(texts))
        size = np.frexp(numbers)[1].astype(np.int64)
        out = np.zeros((len(texts), LENGTH), np.uint8)
        out[:, WHOLE] = size
        for part in (0, 1):
            start = HASHES + part * SUBSETS
            out[:, start:start + SUBSETS] = self._hashes(text, key, np.maximum(size, 1) + part, len(texts))
        ends = np.cumsum(numbers)
        for k, (start, end) in enumerate(zip((ends - numbers).tolist(), ends.tolist())):
            terms = key[start:end].tobytes() or " ".join((texts[k].as_py()).split()).encode()
            out[k, :WHOLE] = np.frombuffer(blake2b(terms, digest_size=WHOLE).digest(), np.uint8)
        return [row.tobytes().hex() for row in out]


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> Lexicon:
    """The words that a share of ``docs`` within ``band`` holds, counted over all documents."""
    def merged(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("term").aggregate([("docs", "sum")]).rename_columns(["term", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for texts in _parts(batch.column(0)):
                _, code, words = distinct_words(texts)
                # "" is no word, so it can count the documents.
                held.append(pa.table({
                    "term": pa.concat_arrays([words, pa.array([""])]),
                    "docs": np.append(np.bincount(code, minlength=len(words)), len(texts))}))
                if sum(map(len, held)) > HELD_COUNTS:
                    held = [merged(held)]
                if len(held[0]) > HELD_COUNTS / 2:
                    yield from held.pop(0).to_batches()
        if held:
            yield from merged(held).to_batches()

    counted = docs.select(text).mapInArrow(count, "term string, docs long") \
                  .groupBy("term").agg(F.sum("docs").alias("docs")).persist()
    try:
        total = counted.where("term = ''").agg(F.sum("docs")).first()[0] or 0
        kept = counted.where((F.col("term") != "") & (F.col("docs") >= band[0] * total)
                             & (F.col("docs") <= band[1] * total) & (F.col("docs") > 0))
        return Lexicon(kept.select("term").toArrow()["term"].combine_chunks())
    finally:
        counted.unpersist()


def with_fingerprint(docs: DataFrame, known: Lexicon, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text, replacing a column of that name.

    Texts with the same terms have equal fingerprints.  A text without terms is
    hashed whole; null is an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([f for part in _parts(texts) for f in shared.value.fingerprints(part)], pa.string())
    return docs.withColumn(column, fingerprint(docs[text]))


def _shares(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of terms in common, from the hashes of equal subsets (a row for each pair of texts).

    With n terms in either text and d of them in only one, a subset that holds
    a term with chance q is equal with chance (1 - q)^d and empty with (1 - q)^n.
    """
    equal = (one == other).mean(axis=1)
    empty = ((one == 0) & (other == 0)).mean(axis=1)
    least = 0.5 / SUBSETS
    changed = np.log(np.maximum(equal, least)) / np.minimum(np.log(np.maximum(empty, least)), -least)
    jaccard = np.clip(1 - changed, 0, 1) * (equal > empty)
    return 2 * jaccard / (1 + jaccard)


def likenesses(one: list[str], other: list[str]) -> np.ndarray:
    rows = [np.frombuffer(bytes.fromhex("".join(f)), np.uint8).reshape(-1, LENGTH) for f in (one, other)]
    sizes = [row[:, WHOLE].astype(np.int64) for row in rows]
    hashes = [row[:, HASHES:].reshape(-1, 2, SUBSETS) for row in rows]
    near = np.flatnonzero(np.abs(sizes[0] - sizes[1]) <= 1)
    common = np.maximum(*sizes)
    found = np.zeros(len(one))
    found[near] = _shares(*(h[near, (common - size)[near]] for h, size in zip(hashes, sizes)))
    found[(rows[0][:, :WHOLE] == rows[1][:, :WHOLE]).all(axis=1)] = 1
    return found


def likeness(one: Column, other: Column) -> Column:
    """Share of terms that two fingerprinted texts have in common, from 0 to 1.

    It is 1 for equal fingerprints, 0 where the numbers of terms are too far
    apart to share a size of subsets, and null if a fingerprint is null.
    """
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        known = pc.and_(a.is_valid(), b.is_valid())
        found = pa.array(likenesses(a.filter(known).to_pylist(), b.filter(known).to_pylist()))
        return pc.replace_with_mask(pa.nulls(len(a), pa.float64()), known, found)
    return compare(one, other)
