"""Sets of word shingles as sorted 64-bit hashes, computed on whole Arrow buffers.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A
text's set holds its distinct runs of ``SIZE`` words; a text with fewer words has
the whole of it as its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
#: Bytes of text that are hashed at once; a longer text is hashed alone.
SLICE_BYTES = 500_000

_RANDOM = np.random.default_rng(20)
_odd = lambda n: _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
#: A random number for each byte, the same for both cases of a letter and 0 for white space.
_BYTES = _odd(256)
_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
_BASE = int(_odd(1)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _odd(SIZE)
_LENGTHS = np.concatenate([_odd(SIZE), np.zeros(1, np.uint64)])


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = values ^ values >> np.uint64(30)
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def _word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between the borders of texts, and the number of words up to each border."""
    values = _BYTES[data]
    solid = np.concatenate([[False], values != 0, [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = True
    starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
    ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(data)))])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mixed(hashes), np.searchsorted(starts, borders)


def _text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of each text, as ascending distinct unsigned 64-bit hashes."""
    for data, borders in _text_slices(texts):
        words, ends = _word_hashes(data, borders)
        whole = len(words) - SIZE + 1
        runs = sum((words[k:k + whole] * _PLACES[k] for k in range(SIZE)), np.uint64(0)) if whole > 0 else words[:0]
        runs = mixed(runs)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a >= SIZE:
                one = np.sort(runs[a:b - SIZE + 1])
                yield one[np.concatenate([[True], one[1:] != one[:-1]])]
            elif b > a:
                yield mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + _LENGTHS[b - a])
            else:
                yield words[:0]
