"""Formatting conversations as training text with a loss mask on the tokens.

A turn is rendered as ``<turn>role<text>text</turn>``.  The three marks are tokens
of their own, so no token reaches across the border of a text.  A text that
holds something like a mark gets a backslash inside it (``<\\/turn>``), one more
than it had, which is undone when the text is read.

A conversation is rendered whole and encoded once with offsets; the tokens
whose span meets a span to be learned are found by binary search in the sorted
spans.  Only conversations beyond ``PART_CHARS`` characters are cut, between
turns, which changes no token and bounds the memory of a task.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = MARKS = "<turn>", "<text>", "</turn>"
PART_CHARS = 2_000_000
#: Characters of text in a batch of rows that is handed on.
BATCH_CHARS = 4_000_000

_MARK_LIKE = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_ESCAPED = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")
_RENDERED = re.compile("<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)


def escaped(text: str) -> str:
    return _MARK_LIKE.sub(r"<\\\1\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, list[int], list[int]]:
    """The text of (role, text) turns, and where the texts of role ``learned`` start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == learned and body:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text."""
    return [(unescaped(role), unescaped(body)) for role, body in _RENDERED.findall(text)]


def token_mask(offsets: np.ndarray, starts: list[int], ends: list[int]) -> np.ndarray:
    """Which tokens, given as rows of (start, end), meet one of the sorted spans."""
    if not starts:
        return np.zeros(len(offsets), bool)
    # The first span that ends behind the token's start is the only one to look at.
    span = np.searchsorted(ends, offsets[:, 0], "right")
    return np.append(starts, np.iinfo(np.int64).max)[span] < offsets[:, 1]


@functools.cache
def tokenizer(file: str) -> Tokenizer:
    """The tokenizer of a file with the marks added; its own special strings are plain text."""
    found = Tokenizer.from_file(file)
    found.encode_special_tokens = True
    found.add_tokens([AddedToken(mark, normalized=False) for mark in MARKS])
    return found


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, part, turns) with all turns of a conversation but for very long ones."""
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        part, held, size = 0, [], 0
        for _, _, role, text in own:
            if size > PART_CHARS:
                yield conv_id, part, held
                part, held, size = part + 1, [], 0
            held.append((role or "", text or ""))
            size += len(text or "")
        yield conv_id, part, held


def format_conversations(turns: DataFrame, tokenizer_file: str, learned: str = "assistant") -> DataFrame:
    """Render and encode conversations given as rows of (conv_id, turn, role, text).

    Returns conv_id, part (0, but for cut conversations), formatted (the text),
    ids, and loss (true for tokens of texts by role ``learned``).  Parts of a
    conversation lie in one partition, in order.  A null role or text is
    empty; rows without conv_id form one conversation; rows that share a turn
    number are all kept, in the order of role and text.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                        ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, size = tokenizer(tokenizer_file).encode, [], 0
        for conv_id, part, held in _parts(_turns(batches)):
            text, starts, ends = render(held, learned)
            found = encode(text, add_special_tokens=False)
            mask = token_mask(np.array(found.offsets, np.int64).reshape(-1, 2), starts, ends)
            rows.append((conv_id, part, text, found.ids, mask))
            size += len(text)
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
                    .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, part int, formatted string, ids array<int>, "
                                   "loss array<boolean>")


def learned_texts(ids: list[int], loss: list[bool], decode) -> list[str]:
    """The texts under the loss mask, one for each run of masked tokens."""
    runs = groupby(zip(ids, loss), key=lambda token: token[1])
    return [unescaped(decode([i for i, _ in run], skip_special_tokens=False))
            for masked, run in runs if masked]


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per conversation, what its formatted text and its masked tokens say when read back.

    Takes the frame of :func:`format_conversations` itself, whose parts are in
    order.  Turns are parsed from the text; learned texts are decoded from
    the ids under the mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(tokenizer_file).decode
        for conv_id, parts in groupby(_turns(batches), key=lambda row: row[0]):
            all_turns, all_learned = hashlib.sha256(), hashlib.sha256()
            n_turns = n_learned = n_chars = 0
            for _, _, text, ids, loss in parts:
                turns = turns_of(text)
                for turn in turns:
                    all_turns.update("{}\n{}\n".format(*turn).encode())
                for learned in learned_texts(ids, loss, decode):
                    all_learned.update(learned.encode())
                    n_learned += len(learned)
                n_turns, n_chars = n_turns + len(turns), n_chars + len(text)
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id], pa.int64()), "n_turns": [n_turns],
                "turns_sha256": [all_turns.hexdigest()], "loss_chars": [n_learned],
                "loss_sha256": [all_learned.hexdigest()], "formatted_chars": [n_chars]})

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
