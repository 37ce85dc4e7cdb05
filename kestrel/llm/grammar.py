"""Re-Pair compression of token ids with decoding from any position.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again.  Each rule stands for its pair, and its expansion length tells how many
ids it covers, so a reader can step over symbols without expanding them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BIN_BITS = 20
SLICE = 1 << 20
PAIRS_PER_ROUND = 2048
#: A pair must save more than its rule takes.
LEAST_COUNT = 8


class Grammar(NamedTuple):
    """``rules[k]`` is what symbol ``first + k`` stands for; ``lengths[k]`` its number of ids."""
    first: int
    rules: np.ndarray
    lengths: np.ndarray

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        table = np.concatenate([[1], self.lengths])
        return table[np.maximum(symbols - self.first + 1, 0)]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        symbols = symbols.astype(np.int64)
        while len(at := np.flatnonzero(symbols >= self.first)):
            widths = np.ones(len(symbols), np.int64)
            widths[at] = 2
            starts = np.cumsum(widths) - widths
            wider = np.empty(int(widths.sum()), np.int64)
            wider[starts] = symbols
            pairs = self.rules[symbols[at] - self.first]
            wider[starts[at]], wider[starts[at] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wider
        return symbols


def _binned(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each pair, and the number of pairs in each bin.

    A bin may count several pairs, so it never counts less than any of them.
    """
    bins, counts = np.empty(len(symbols) - 1, np.int32), np.zeros(1 << BIN_BITS, np.int64)
    for at in range(0, len(bins), SLICE):
        keys = _keys(symbols, slice(at, min(at + SLICE, len(bins)))).view(np.uint64)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys >>= np.uint64(64 - BIN_BITS)
        bins[at:at + SLICE] = keys
        counts += np.bincount(keys.view(np.int64), minlength=1 << BIN_BITS)
    return bins, counts


def _keys(symbols: np.ndarray, at) -> np.ndarray:
    """Pairs as single numbers, for a slice or an array of positions."""
    after = slice(at.start + 1, at.stop + 1) if isinstance(at, slice) else at + 1
    return (symbols[at].astype(np.int64) << 32) | symbols[after]


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, Grammar]:
    """The symbols for ``ids`` and their grammar.

    No rule holds ``end_id``, so each document has symbols of its own.  Pairs are
    replaced until none is frequent or the symbols run out.
    """
    symbols = ids.astype(np.int32)
    first = following = int(symbols.max(initial=0)) + 1
    # Two bytes a symbol are kept where the ids themselves fit.
    room = (1 << 16 if first < 1 << 16 else 1 << 31) - first
    rules, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    while (most := min(PAIRS_PER_ROUND, room - len(rules))) > 0 and len(symbols) > 1:
        bins, counts = _binned(symbols)
        ends = np.flatnonzero(symbols == end_id)
        closed = np.union1d(ends[ends > 0] - 1, ends[ends < len(bins)])
        counts -= np.bincount(bins[closed], minlength=1 << BIN_BITS)
        # The fullest bins first; all of them if those hold no frequent pair.
        for least in (max(LEAST_COUNT, int(np.partition(counts, -most)[-most])), LEAST_COUNT):
            candidate = (counts >= least)[bins]
            candidate[closed] = False
            at = np.flatnonzero(candidate)
            keys, which, found = np.unique(_keys(symbols, at), return_inverse=True, return_counts=True)
            top = np.argsort(-found, kind="stable")[:most]
            top = top[found[top] >= LEAST_COUNT]
            if len(top):
                break
        else:
            break
        symbol_of = np.zeros(len(keys), np.int32)
        symbol_of[top] = following + np.arange(len(top))
        new = symbol_of[which]
        at, new = at[new > 0], new[new > 0]
        # Of pairs that overlap, every second one from the left is replaced.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        taken = (order - run) % 2 == 0
        at, new = at[taken], new[taken]
        grammar = Grammar(first, rules, lengths)
        pairs = np.stack([keys[top] >> 32, keys[top] & 0xFFFFFFFF], axis=1)
        lengths = np.concatenate([lengths, grammar.symbol_lengths(pairs).sum(axis=1)])
        rules = np.concatenate([rules, pairs])
        following += len(top)
        symbols[at] = new
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
    return symbols, Grammar(first, rules, lengths)


def expand_range(grammar: Grammar, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a sequence, expanding only the symbols that hold them."""
    ends = np.cumsum(grammar.symbol_lengths(symbols))
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return grammar.expand(symbols[a:b])[start - before:stop - before]
