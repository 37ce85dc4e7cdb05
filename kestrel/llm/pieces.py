"""SentencePiece encoding and decoding of whole texts.

The pieces of the vocabulary never continue across the white-space marker, so a
text falls into marked words (one or more markers and what follows them) that
are encoded on their own.  Each task keeps a table of the distinct marked words
it has met, encodes each of them once, and joins the ids back by position.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.segments import SegmentTable, id_lists

MARKER = "▁"
_MARKED_WORD = re.compile(" ( *[^ ]*)")


def _words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " in text or text[0] == " ":
        return _MARKED_WORD.findall(" " + text)
    return text.split(" ")


class PieceCodec:
    """Encodes and decodes with one model file, loaded once per Python process."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        blank = self.model.piece_to_id(MARKER)
        # A word that was only its marker would be taken for an empty text.
        self.table = SegmentTable(lambda words: [
            ids if word else [blank] for word, ids in zip(words, self.model.encode(words))])
        self.by_word = (not any(MARKER in p.lstrip(MARKER) for p in pieces)
                        and self.model.normalize("  a ﬁ ") == f"{MARKER * 3}a{MARKER}ﬁ{MARKER}")

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.by_word:
            return id_lists(texts, _words, self.table)
        return pa.array(self.model.encode([t.as_py() or "" for t in texts]), pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat, lengths = ids.flatten().to_numpy(), ids.fill_null([]).value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        return pa.array((self.model.decode(flat[end - length:end].tolist())
                         for end, length in zip(ends, lengths)), pa.string())


@functools.cache
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """The ids of a text (array of int), the same that the library gives for it whole.

    Null and empty texts have no ids.  ``model_file`` must be readable under
    that path on every executor.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return codec(model_file).encode(texts)
    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of ids; null and no ids give an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return codec(model_file).decode(rows)
    return decode(ids)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` to the documents, replacing a column of that name."""
    return docs.withColumn("piece_ids", encoded(docs[text], model_file))
