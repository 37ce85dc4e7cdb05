"""Encoding distinct segments of text once and joining their ids by position.

Where tokens never cross the borders of certain segments (marked words), the ids
of a text are the ids of its segments in a row.  A task then encodes each
distinct segment once and builds the ids of all texts by array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: A table that has grown beyond this many segments starts afresh, which bounds
#: its memory and changes no result.
MAX_SEGMENTS = 300_000
#: Characters of text that are looked up at once.
SLICE_CHARS = 1_000_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class SegmentTable(dict):
    """Maps each segment to its row; rows hold the ids that ``encode`` gave."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encode = encode
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def __missing__(self, segment: str) -> int:
        row = self[segment] = len(self)
        self.new.append(segment)
        return row

    def lookup(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the segments in order, and the number of ids of each segment."""
        if len(self) > MAX_SEGMENTS:
            self.reset()
        rows = np.fromiter(map(self.__getitem__, segments), np.int64, len(segments))
        if self.new:
            found = self.encode(self.new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, flat])
            self.new = []
        lengths = self.lengths[rows]
        return self.ids[ranges(self.starts[rows], lengths)], lengths


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of about ``SLICE_CHARS`` characters."""
    held, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def id_lists(texts: pa.Array, split: Callable[[str], list[str]], table: SegmentTable) -> pa.Array:
    """The ids of each text as an Arrow list array."""
    parts = []
    for held in slices(texts):
        segments, counts = [], []
        for text in held:
            found = split(text)
            segments += found
            counts.append(len(found))
        ids, lengths = table.lookup(segments)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
